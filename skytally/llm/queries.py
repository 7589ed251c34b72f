"""The corpus operators applied to whole tables in a folder of Parquet files.

Each function takes a session and the folder that holds `documents.parquet`,
`embeddings.parquet`, `labels.parquet` and `benchmark.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.class_model import class_model_scores
from skytally.llm.exact_top_k import exact_top_k
from skytally.llm.ngram_join import jaccard_components
from skytally.llm.quality import quality_scores
from skytally.llm.ranked_search import ranked_search
from skytally.llm.secrets import find_secrets
from skytally.llm.shards import read_shards, write_shards
from skytally.llm.spaced_seeds import benchmark_overlaps
from skytally.llm.store import shared_folder
from skytally.llm.subwords import decode, encode
from skytally.llm.token_files import read_token_files, write_token_files
from skytally.llm.token_alignment import align_tokenizers
from skytally.llm.toxicity import toxicity_scores


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(divisor: int) -> str:
    """SQL for a document's fold: the crc32 of its id as text, modulo `divisor`."""
    return f"crc32(coalesce(cast(doc_id as string), '')) % {divisor}"


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest integer inner products of every 20th vector with all others."""
    return exact_top_k(_read(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and check each document's ids by crc32."""
    path = shared_folder(spark, "tokens")
    write_token_files(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned on two of three folds."""
    scores = quality_scores(
        _read(spark, folder, "documents"), _read(spark, folder, "labels"), f"{_fold(3)} <> 1"
    )
    return scores.select("doc_id", F.expr(f"{_fold(3)} = 1").alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, with both places."""
    return benchmark_overlaps(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group it belongs to by shared five-word shingles."""
    return jaccard_components(_read(spark, folder, "documents"))


def subword_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again and give digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = decode(encode(_read(spark, folder, "documents"), ranks), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word counts and under the class model."""
    return class_model_scores(_read(spark, folder, "documents"), f"{_fold(7)} = 2")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""

    def places(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(_read(spark, folder, "documents")).select(
        "doc_id",
        F.size(places(["assign"])).cast("long").alias("n_assign"),
        F.size(places(["access"])).cast("long").alias("n_access"),
        F.size(places(["hex"])).cast("long").alias("n_hex"),
        F.sha2(listed(places(["assign", "access", "hex"])), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned on four of five folds."""
    scores = toxicity_scores(
        _read(spark, folder, "documents"), _read(spark, folder, "labels"), f"{_fold(5)} <> 0"
    )
    return scores.select("doc_id", F.expr(f"{_fold(5)} = 0").alias("held_out"), "score", "predicted")


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as 16 shuffled shards of equal length, read them back and tell where each one lies."""
    path = shared_folder(spark, "shards")
    schema = write_shards(_read(spark, folder, "documents"), path)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path, schema).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer overlap in every document."""
    return align_tokenizers(
        _read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
