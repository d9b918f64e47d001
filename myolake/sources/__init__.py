"""I/O for input tables, stored tables, files, databases, topics and the report bucket."""
