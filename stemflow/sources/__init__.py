"""Readers for the raw source tables, workbook uploads and delimited files."""
