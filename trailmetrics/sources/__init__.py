"""Table readers, log parsers, database connectors and writers."""
