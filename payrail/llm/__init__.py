"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to DataFrames, and a function of
(spark, folder) that applies it to the tables of a folder. Rows are identified by ``doc_id``;
rows that share a ``doc_id`` are treated as parts of one document.
"""
