"""Data sources and sinks: schemas, stored tables, the catalog, databases and text files."""
