"""Operators for preparing text corpora: tokens, filters, near duplicates, search and packing.

Every operator takes DataFrames and returns DataFrames; it selects the columns
it needs by name, so further columns of any name pass by or are ignored.  Null
text counts as empty text.  Intermediate tables are written as Parquet in the
folder that ``spark.checkpoint.dir`` names.
"""
