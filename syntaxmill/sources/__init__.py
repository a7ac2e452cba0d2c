"""Readers and writers for tables, files, remote documents and result stores."""
