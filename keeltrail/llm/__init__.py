"""Operators for preparing text corpora: filtering, near duplicates, decontamination,
tokenization, scoring and extraction. Every operator takes DataFrames and returns
one; the ``*_query`` functions apply an operator to a folder of tables."""
