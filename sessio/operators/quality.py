"""Data-quality checks: declared constraints, dangling references, typed loads, profiles.

Each check is one pass of conditional counts (map-side partial aggregation)
plus, where a key must be unique, one shuffle on that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import flag_true
from ..sources.schemas import TABLES

RUN_ORIGINS = ("MANUAL", "CRON", "REPROCESSAMENTO")
RUN_STATUSES = ("SUCESSO", "FALHA", "PARCIAL")


def run_log_violations(runs: DataFrame) -> DataFrame:
    """Run-log rows with the list of constraints each breaks (rows breaking none are dropped).

    A check whose inputs are NULL passes, except the not-null and key checks.
    """
    dup = runs.groupBy("id_execucao").agg(F.count(F.lit(1)).alias("_n"))
    r = runs.join(dup, "id_execucao", "left")
    balance = (
        F.col("qtd_classificadas_efetiva") + F.col("qtd_classificadas_adiada") != F.col("qtd_audiencias_processadas")
    )
    checks: list[tuple[str, Column]] = [
        ("nn_versao_regra", F.col("versao_regra").isNull()),
        ("nn_dt_execucao", F.col("dt_execucao").isNull()),
        ("enum_origem", ~F.col("origem_execucao").isin(*RUN_ORIGINS)),
        ("enum_status", ~F.col("status").isin(*RUN_STATUSES)),
        ("pk_id_execucao", F.col("id_execucao").isNull() | (F.col("_n") > 1)),
        ("check_volume", balance),
    ]
    names = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return r.withColumn("violacoes", names).drop("_n").where(F.size("violacoes") > 0)


RUN_LOG_CONSTRAINTS = ("nn_versao_regra", "nn_dt_execucao", "enum_origem", "enum_status", "pk_id_execucao", "check_volume")


def check_constraints(violations: DataFrame) -> DataFrame:
    """One row per declared constraint with its violation count (0 when none)."""
    spark = violations.sparkSession
    names = spark.createDataFrame([(n,) for n in RUN_LOG_CONSTRAINTS], "restricao string")
    counts = violations.select(F.explode("violacoes").alias("restricao")).groupBy("restricao").agg(
        F.count(F.lit(1)).alias("qtd_violacoes")
    )
    return names.join(counts, "restricao", "left").select(
        "restricao", F.coalesce(F.col("qtd_violacoes"), F.lit(0)).cast("long").alias("qtd_violacoes")
    )


def orphan_counts(rows: DataFrame, references: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """(referencia, qtd_orfaos, qtd_nulos) for every reference of one table, in one pass over it.

    ``references`` maps a name to the referring column of ``rows`` and a one-column DataFrame of the keys
    that exist. Rows are counted by value before they meet the keys, so a frequent value stays one row.
    NULL references are counted apart; a table without rows gives zeros.
    """
    used = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(c).cast("long").alias("key")) for n, (c, _) in references.items()]))
    counts = rows.select(used.alias("ref")).groupBy("ref.name", "ref.key").agg(F.count("*").alias("n"))
    keys = [t.toDF("key").select(F.lit(n).alias("name"), F.col("key").cast("long"), F.lit(True).alias("found")) for n, (_, t) in references.items()]
    joined = counts.join(reduce(DataFrame.unionByName, keys).distinct(), ["name", "key"], "left")
    total = lambda name, test: F.coalesce(F.sum(F.when((F.col("name") == name) & test, F.col("n"))), F.lit(0))
    missing, null = F.col("key").isNotNull() & F.col("found").isNull(), F.col("key").isNull()
    found = [F.struct(F.lit(n).alias("referencia"), total(n, missing).alias("qtd_orfaos"), total(n, null).alias("qtd_nulos")) for n in references]
    return joined.agg(F.array(*found).alias("found")).select(F.inline("found"))


def typed_load_rejects(df: DataFrame, table: str) -> DataFrame:
    """Rows of a source that break its rules, with the reason.

    A NULL key or filled column rejects the row; in keyed tables, a row that
    repeats a key with values different from the key's first version (in
    value order, so the choice is deterministic) is rejected. Exact repeats of an
    unkeyed table are kept (evidence counts by existence).
    """
    spec = TABLES[table]
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.filled]
    out = df
    if spec.key:
        row = F.struct(*[F.col(c) for c in df.columns])
        first = df.groupBy(spec.key).agg(F.min(row).alias("_first"))
        out = df.join(first, spec.key, "left")
        reasons.append(F.when(~row.eqNullSafe(F.col("_first")), F.lit(f"conflicting_key:{spec.key}")))
    out = out.withColumn("motivo", F.array_compact(F.array(*reasons)))
    cols = [c for c in df.columns]
    return out.where(F.size("motivo") > 0).select(*cols, F.concat_ws(";", "motivo").alias("motivo"))


def normalize_flags(df: DataFrame, table: str) -> DataFrame:
    """Flag texts of a source read as booleans ('S'/'true'; only 'S' for hearing suspension)."""
    only_s = {"in_suspende_audiencia"}
    flags = {c: flag_true(c, ("S",)) if c in only_s else flag_true(c) for c in (*TABLES[table].flags, *only_s) if c in df.columns}
    return df.withColumns(flags) if flags else df


def population_profile(population: DataFrame) -> DataFrame:
    """Volume, distinct types, sorted type list, period and NULLs in key columns of a population.

    The type list is bounded by the number of hearing types.
    """
    return population.agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count_distinct("id_tipo_audiencia").alias("qtd_tipos"),
        F.array_sort(F.collect_set("id_tipo_audiencia")).alias("tipos"),
        F.min("dt_inicio").alias("dt_min"),
        F.max("dt_inicio").alias("dt_max"),
        F.count(F.when(F.col("dt_fim").isNull(), 1)).alias("nulos_fim"),
        F.count(F.when(F.col("id_sala_fisica").isNull(), 1)).alias("nulos_sala"),
    )
