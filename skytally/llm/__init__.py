"""Operators for preparing text corpora: deduplication, decontamination, scoring, encoding and search.

Every operator takes DataFrames, does its heavy work in Spark tasks over
Arrow batches and returns a DataFrame.  Results that several steps read are
written once to the shared folder named in `spark.checkpoint.dir`.
"""
