"""Readers for visit files, message feeds and directories of Parquet tables."""
