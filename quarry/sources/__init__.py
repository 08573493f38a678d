"""Readers: the input tables with declared schemas, files, images, catalog and JDBC."""
