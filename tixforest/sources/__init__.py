"""Readers and writers: yearly extracts, CSV, LibSVM, value dictionaries and model bundles."""
