"""Exact deduplication that stays balanced when a third of all rows are copies of one text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import checkpoint_table

SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def find_copies(
    docs: DataFrame,
    salts: int = 16,
    digest: Callable[[Column], Column] = lambda text: F.sha2(text, 256),
) -> DataFrame:
    """Return every row of ``docs`` with the row that stands for its text.

    Each task first combines equal texts it reads; their winners meet by digest and salt, and the
    winners of the salts by digest alone. The whole normalised text is part of the key at each stage,
    so texts that only share a digest stay apart. ``salts`` bounds the rows of a text in the last stage.

    Added columns: text_sha256 (the digest), keep_id (least doc_id of equal texts), group_size and
    kept. Columns of these names are replaced. A null doc_id is never the least unless the group has no
    other; of repeated rows with the least doc_id each is kept, as they can't be told apart.
    """
    own = ["text_sha256", "keep_id", "group_size", "kept"]
    docs = docs.drop(*own)
    text = normalised(F.col("text"))
    keyed = docs.select("doc_id", text.alias("_text"), digest(text).alias("text_sha256"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt"))
    salted = keyed.groupBy("text_sha256", "_salt", "_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    combined = salted.groupBy("text_sha256", "_text").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = checkpoint_table(combined.select("text_sha256", F.xxhash64("_text").alias("_check"), "keep_id", "group_size"), "equal-texts")

    clashing = checkpoint_table(winners.groupBy("text_sha256").count().where("count > 1").select("text_sha256"), "shared-digests")
    marked = docs.withColumn("text_sha256", digest(text))
    if clashing.isEmpty():
        found = marked.join(winners.drop("_check"), "text_sha256")
    else:
        by_text = combined.join(clashing, "text_sha256", "left_semi")
        alone = winners.drop("_check").join(clashing, "text_sha256", "left_anti")
        found = marked.join(alone, "text_sha256").unionByName(
            marked.withColumn("_text", text).join(by_text, ["text_sha256", "_text"]).drop("_text")
        )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))).select(*docs.columns, *own)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, the size of its group and the digest of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
