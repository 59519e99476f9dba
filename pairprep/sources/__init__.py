"""Readers and writers: named tables, raw text files, the dictionary, sinks."""

from pairprep.sources.dictionary import dictionary_mapping, load_abbreviations
from pairprep.sources.sinks import create_table, overwrite_table
from pairprep.sources.tables import read_table

__all__ = [
    "create_table",
    "dictionary_mapping",
    "load_abbreviations",
    "overwrite_table",
    "read_table",
]
