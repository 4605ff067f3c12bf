"""Read extracts and publish tables and files."""
