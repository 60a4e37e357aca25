"""Data quality: reusable checks, declarative test suites, and the audits built from them."""
