"""Readers and writers for feeds, directories, word lists and job outputs."""
