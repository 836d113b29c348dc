"""Jobs that chain readers, operators and writers, and the named queries over a folder of tables."""
