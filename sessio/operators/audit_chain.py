"""Hash chain over run records, so that later changes of the log show.

Each rule version has a chain of its own. A record's hash covers all its fields, its number in the chain
and the hash of the record before it. Whoever alters, inserts or removes a record would have to hash every
later record of the version again. Records cut off the end of a chain leave no trace in it; keep the last
hash of each version elsewhere to notice that too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAIN_FIELDS = (
    T.StructField("nro_elo", T.LongType()),
    T.StructField("hash_anterior", T.StringType()),
    T.StructField("hash_registro", T.StringType()),
)
CHAIN_COLUMNS = tuple(f.name for f in CHAIN_FIELDS)


def content_hash(runs: DataFrame) -> Column:
    """SHA-256 of all fields but those of the chain; the same in every session time zone."""

    def as_text(field: T.StructField) -> Column:
        value = F.col(field.name)
        return (F.unix_micros(value) if isinstance(field.dataType, T.TimestampType) else value).cast("string")

    fields = sorted((f for f in runs.schema if f.name not in CHAIN_COLUMNS), key=lambda f: f.name)
    # As JSON, so that neither nulls nor separators inside a text can make two records look alike.
    return F.sha2(F.to_json(F.struct(*[as_text(f).alias(f.name) for f in fields])), 256)


def link_runs(runs: DataFrame, logged: DataFrame | None = None) -> DataFrame:
    """``runs`` with CHAIN_COLUMNS, in order of time and id after the last record of their version in ``logged``."""
    new = runs.drop(*CHAIN_COLUMNS).withColumn("_content", content_hash(runs))
    if logged is None:
        new = new.withColumns({"_last": F.lit(0).cast("long"), "_before": F.lit("")})
    else:
        ends = logged.groupBy(F.col("versao_regra").alias("_version")).agg(
            F.max("nro_elo").alias("_last"), F.max_by("hash_registro", "nro_elo").alias("_before")
        )
        new = new.join(ends, F.col("versao_regra").eqNullSafe(F.col("_version")), "left").drop("_version")
        new = new.fillna({"_last": 0, "_before": ""})

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        version, number, before = object(), 0, ""
        for batch in batches:
            links = []
            for row in batch.select(["versao_regra", "_content", "_last", "_before"]).to_pylist():
                if row["versao_regra"] != version:
                    version, number, before = row["versao_regra"], row["_last"], row["_before"]
                number += 1
                own = hashlib.sha256(f"{number} {before} {row['_content']}".encode()).hexdigest()
                links.append((number, before, own))
                before = own
            columns = zip(*links, strict=True) if links else ([], [], [])
            kept = batch.select(names)
            yield pa.record_batch(
                [*kept.columns, *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))],
                [*names, *CHAIN_COLUMNS],
            )

    names = [f.name for f in runs.schema if f.name not in CHAIN_COLUMNS]
    schema = T.StructType([*(runs.schema[name] for name in names), *CHAIN_FIELDS])
    return new.repartition("versao_regra").sortWithinPartitions("versao_regra", "dt_execucao", "id_execucao").mapInArrow(link, schema)


def verify_chain(logged: DataFrame) -> DataFrame:
    """Per record of a linked log: whether its own hash and its link to the record before it still hold.

    ``quebra`` is true where either fails. An altered record fails by its own hash, and so does the link of
    the record after it; where one was removed, the next record's link fails; a record without a hash, or
    one that shares its number with another, fails as well.
    """
    own = F.sha2(F.concat_ws(" ", F.col("nro_elo").cast("string"), "hash_anterior", content_hash(logged)), 256)
    now = logged.select("id_execucao", "dt_execucao", "versao_regra", *CHAIN_COLUMNS, own.alias("_own"))
    before = now.groupBy(F.col("versao_regra").alias("_version"), (F.col("nro_elo") + 1).alias("_next")).agg(
        F.min("_own").alias("_before"), F.count("*").alias("_n")
    )
    same = now.groupBy(F.col("versao_regra").alias("_same_version"), F.col("nro_elo").alias("_number")).agg(F.count("*").alias("_shared"))
    linked = now.join(before, F.col("versao_regra").eqNullSafe(F.col("_version")) & (F.col("nro_elo") == F.col("_next")), "left")
    linked = linked.join(same, F.col("versao_regra").eqNullSafe(F.col("_same_version")) & (F.col("nro_elo") == F.col("_number")), "left")
    first = (F.col("nro_elo") == 1) & (F.col("hash_anterior") == "")
    follows = (F.col("_n") == 1) & (F.col("hash_anterior") == F.col("_before"))
    false = F.lit(False)
    return linked.select(
        "id_execucao", "dt_execucao",
        F.coalesce(F.col("hash_registro") == F.col("_own"), false).alias("registro_ok"),
        (F.coalesce(first | follows, false) & F.coalesce(F.col("_shared") == 1, false)).alias("elo_ok"),
    ).withColumn("quebra", ~(F.col("registro_ok") & F.col("elo_ok")))
