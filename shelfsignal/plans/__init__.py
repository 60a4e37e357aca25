"""Jobs that orchestrate sources, operators and storage to build and maintain the marts."""
