"""Training-data operators: cleaning, scoring, deduplicating, mixing and packing a text corpus.

Every operator takes and returns DataFrames; the functions at the end of each
module run it over a folder of tables.
"""
