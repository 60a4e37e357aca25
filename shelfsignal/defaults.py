"""Default values shared across queries."""

HEAD_OFFICE_TIMEZONE = "America/Toronto"
