"""Stored snapshots of a result, compared by digests so that only what differs is read.

A snapshot is partitioned by version and month. Beside its rows lies one digest for each version, month and court.
Two snapshots are compared by these first; months without a difference are never opened. In the others, rows are
matched by key and compared by the same digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

GROUP = ("versao_regra", "mes", "id_orgao_julgador")
FOLDERS = GROUP[:2]


def _digest(columns: list[str]) -> tuple[Column, Column]:
    """Two hashes of a row; nulls count by their place."""
    filled = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.xxhash64(*filled), F.xxhash64(F.lit(1), *filled)


def store_snapshot(rows: DataFrame, path: str, ignore: tuple[str, ...] = ()) -> None:
    """Write ``rows`` with GROUP columns to the new folder ``path``; columns in ``ignore`` may differ unnoticed."""
    rows.repartition(*FOLDERS).write.partitionBy(*FOLDERS).parquet(f"{path}/rows")
    one, two = _digest([c for c in sorted(rows.columns) if c not in ignore])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    stored.groupBy(*GROUP).agg(F.count("*").alias("n"), F.bit_xor(one).alias("one"), F.bit_xor(two).alias("two")).write.parquet(f"{path}/digests")


def differing_groups(spark: SparkSession, old: str, new: str) -> DataFrame:
    """GROUP columns of what is in only one of two stored snapshots or differs between them."""
    a, b = (spark.read.parquet(f"{path}/digests").select(*GROUP, F.struct("n", "one", "two").alias(name)) for path, name in ((old, "a"), (new, "b")))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in GROUP]
    joined = a.alias("a").join(b.alias("b"), same, "full_outer").where(~F.col("a.a").eqNullSafe(F.col("b.b")))
    return joined.select(*[F.coalesce(f"a.{c}", f"b.{c}").alias(c) for c in GROUP])


def compare_snapshots(spark: SparkSession, old: str, new: str, key: str, schema: StructType, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Rows new, removed and changed in each group that differs between two stored snapshots of ``schema``."""
    groups = differing_groups(spark, old, new).persist()
    # At most one folder for each version and month.
    folders = [tuple(r) for r in groups.select(*FOLDERS).distinct().collect()]
    touched = F.lit(False)
    for version, month in folders:
        touched = touched | ((F.col("versao_regra") == version) & (F.col("mes") == month))

    def rows(path: str, name: str) -> DataFrame:
        part = spark.read.schema(schema).parquet(f"{path}/rows").where(touched).join(groups, list(GROUP), "left_semi")
        digest = F.struct(*_digest([c for c in sorted(part.columns) if c not in ignore]))
        return part.select("versao_regra", key, F.struct(*GROUP).alias(f"{name}_group"), digest.alias(name))

    both = rows(old, "old").join(rows(new, "new"), ["versao_regra", key], "full_outer")
    added, removed = F.col("old").isNull(), F.col("new").isNull()
    both = both.select(F.coalesce("new_group", "old_group").alias("g"), added.alias("added"), removed.alias("removed"), (~added & ~removed & (F.col("old") != F.col("new"))).alias("changed"))
    both = both.where("added or removed or changed")
    return both.groupBy(*[F.col(f"g.{c}").alias(c) for c in GROUP]).agg(
        F.count_if("added").alias("qtd_novas"), F.count_if("removed").alias("qtd_removidas"), F.count_if("changed").alias("qtd_alteradas")
    )
