"""Data sources and sinks: table definitions, the store, a database and a web service."""
