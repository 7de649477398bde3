"""Readers and writers for the archive's tables, dumps and derived datasets."""
