"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that runs it over the tables of a
folder. Nothing outside this subpackage imports it.
"""
