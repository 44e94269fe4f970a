"""Aggregate reports over validated data and the upload log."""
