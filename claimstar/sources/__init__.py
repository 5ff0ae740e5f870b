"""Schemas, typed reads of the extract, and the versioned warehouse store."""
