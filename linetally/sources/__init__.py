"""Readers for text directories, Parquet line tables, tables of raw files and SequenceFiles."""
