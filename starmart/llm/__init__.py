"""Operators that prepare text corpora for language-model training: scoring,
duplicate removal, decontamination, chat formatting and tokenisation.

Each operator takes DataFrames and column names and returns a DataFrame;
``queries`` applies them to the tables of a folder."""
