"""End-to-end jobs over a folder of input tables, and the storage layer."""
