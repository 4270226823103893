"""Read, validate and write tables and files."""
