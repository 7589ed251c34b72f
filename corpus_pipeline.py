"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the documents that the stage before kept and decides on all
of them.  `run` applies the stages in turn and writes each result, so a
failure later on repeats no earlier stage.

Decisions are about rows: two rows with one doc_id are judged apart, and a row
without doc_id is a document like any other.  Every stage takes null, empty and
very long texts, and gives an empty table for an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.ngram_join import jaccard_components
from skytally.llm.quality import quality_scores
from skytally.llm.secrets import redact_secrets
from skytally.llm.spaced_seeds import benchmark_overlaps
from skytally.llm.store import saved
from skytally.llm.subwords import encode


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows as `record` with a number of their own, `row`, and their texts under that number as `doc_id`.

    Saved first, so that a row keeps its number however often it is read.
    """
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("record")), "numbered")
    return rows, rows.select(F.col("row").alias("doc_id"), "record.text")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labels of their doc_ids."""
    rows, texts = numbered(docs)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(F.col("doc_id").alias("labelled"), "quality")
    known = rows.join(labels, F.col("record.doc_id") == F.col("labelled")).select(F.col("row").alias("doc_id"), "quality")
    good = quality_scores(texts, known).where("predicted = 1").select(F.col("doc_id").alias("row"))
    return rows.join(good, "row", "left_semi").select("record.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates; texts without words are nobody's duplicates."""
    rows, texts = numbered(docs)
    first = jaccard_components(texts).where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").select("record.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    rows, texts = numbered(docs)
    leaks = benchmark_overlaps(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("row")), "row", "left_anti").select("record.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and `n_chars` counted anew."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`doc_id` and `ids`: the byte-level BPE ids of every document."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", hide_secrets),
    ("byte-level BPE encoding and decoding", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
