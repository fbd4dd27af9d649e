"""Readers and writers for landing tables, pages, API responses, catalogs, metadata, folders and HTTP."""
