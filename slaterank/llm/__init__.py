"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and the job that applies it to a folder of
tables: document sketches, vector and shingle near-duplicates, sharding,
pseudonyms, packing, source mixing, quality scores, language and main text.
"""
