"""Stored-table schemas, readers, payload parsing and stores."""
