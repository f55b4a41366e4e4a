"""From raw documents to packed training sequences.

Each stage gets the rows that the one before kept and returns the columns of documents; the last one
returns the place of every piece of text in the training sequences. ``run`` writes each result to the
shared folder of the session before the next stage reads it.

Null and empty texts fall to the quality rules, and repeated rows to exact deduplication. Empty tables pass
through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessio.llm import exact, groups, mixing, near, packing, quality_rules
from sessio.sources.storage import checkpoint_table


#: Successive parts of training whose documents may share sequences.
STRETCHES = 64


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge_quality(docs).where("kept").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, the one with the least doc_id."""
    return exact.find_copies(docs).where("kept").dropDuplicates(["text_sha256", "keep_id"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the least doc_id."""
    found = near.find_near_copies(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return groups.without(docs, "doc_id", checkpoint_table(found.where("not kept").select("doc_id"), "near-copies"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring sources to their target weights, in training order; a document comes once for each use."""
    return mixing.in_training_order(mixing.mix_sources(docs)).select(docs.columns)


def in_stretches(docs: DataFrame, n: int = STRETCHES) -> DataFrame:
    """Rows of a table that was written in order, with ``stretch``: which of ``n`` equal parts each lies in.

    The order is that of the table's files and of the rows in them.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    placed = docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count("*").alias("_n"))
    everything = Window.orderBy("_file")
    before = files.select("_file", (F.sum("_n").over(everything) - F.col("_n")).alias("_before"), F.sum("_n").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"))
    part = F.floor((F.col("_before") + F.col("_row")) * n / F.col("_total")).cast("int")
    return placed.join(F.broadcast(before), "_file").select(*docs.columns, part.alias("stretch"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens that follow the order of ``docs``, a written table."""
    return packing.pack(in_stretches(docs.select("doc_id", "text")), stretch="stretch").drop("stretch")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = checkpoint_table(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
