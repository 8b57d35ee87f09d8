"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`adtrail.llm.jobs` applies them to the tables of a data folder.
"""
