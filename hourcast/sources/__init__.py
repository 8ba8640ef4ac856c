"""Readers and writers: landed tables, CSV exports and the model store."""
