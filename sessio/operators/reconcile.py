"""Reconciliation between two classification results (e.g. rule v1 against v2).

Every comparison is a full outer join on the hearing id (one shuffle) followed
by small aggregates; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import category, pct_half_up, ratio_pct

ID = "id_processo_audiencia"
NEW, REMOVED, SAME, CHANGED = "Novo em v2", "Removido em v2", "Igual", "Mudou"


def matched(a: DataFrame, b: DataFrame) -> DataFrame:
    """Full outer match on the hearing id: (id, status_v1, status_v2, in_v1, in_v2)."""
    left = a.select(ID, F.col("status").alias("status_v1"), F.lit(True).alias("in_v1"))
    right = b.select(ID, F.col("status").alias("status_v2"), F.lit(True).alias("in_v2"))
    m = left.join(right, ID, "full_outer")
    return m.select(
        ID, "status_v1", "status_v2",
        F.coalesce("in_v1", F.lit(False)).alias("in_v1"), F.coalesce("in_v2", F.lit(False)).alias("in_v2"),
    )


def delta_kind(m: DataFrame) -> DataFrame:
    kind = (
        F.when(~F.col("in_v1"), NEW)
        .when(~F.col("in_v2"), REMOVED)
        .when(F.col("status_v1").eqNullSafe(F.col("status_v2")), SAME)
        .otherwise(CHANGED)
    )
    return m.withColumn("tipo_delta", kind)


def diff_versions(a: DataFrame, b: DataFrame) -> DataFrame:
    """Hearings new, removed, same or changed between two results, with counts and shares."""
    d = delta_kind(matched(a, b)).groupBy("tipo_delta").agg(F.count(F.lit(1)).alias("qtd"))
    # The window spans at most four aggregated rows.
    total = F.sum("qtd").over(Window.partitionBy(F.lit(1)))
    return d.select("tipo_delta", "qtd", pct_half_up(F.col("qtd"), total).alias("pct"))


def transition_matrix(a: DataFrame, b: DataFrame) -> DataFrame:
    """Counts of (old, new) status pairs that differ null-safely, missing sides as NULL."""
    m = matched(a, b).where(~F.col("status_v1").eqNullSafe(F.col("status_v2")))
    return m.groupBy("status_v1", "status_v2").agg(F.count(F.lit(1)).alias("qtd"))


def stack_results(named: dict[str, DataFrame]) -> DataFrame:
    """Labelled union of several results: (versao, id, status), nothing removed."""
    out = None
    for name, df in named.items():
        part = df.select(F.lit(name).alias("versao"), ID, "status")
        out = part if out is None else out.unionByName(part)
    return out


def compare_versions(named: dict[str, DataFrame]) -> DataFrame:
    """Total, effective count and effective rate per result."""
    s = stack_results(named)
    g = s.groupBy("versao").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("status") == codes.EFETIVA, 1)).alias("qtd_efetiva"),
    )
    return g.select("versao", "total", "qtd_efetiva", pct_half_up(F.col("qtd_efetiva"), F.col("total")).alias("pct_efetiva"))


def _side_counts(m: DataFrame) -> DataFrame:
    """One aggregate over the full match: rows and effective rows of each side, and unchanged rows."""
    return m.agg(
        F.count(F.when(F.col("in_v1"), 1)).alias("qtd_v1"),
        F.count(F.when(F.col("status_v1") == codes.EFETIVA, 1)).alias("ef_v1"),
        F.count(F.when(F.col("in_v2"), 1)).alias("qtd_v2"),
        F.count(F.when(F.col("status_v2") == codes.EFETIVA, 1)).alias("ef_v2"),
        F.count(F.lit(1)).alias("n_all"),
        F.count(F.when(F.col("in_v1") & F.col("in_v2") & F.col("status_v1").eqNullSafe(F.col("status_v2")), 1)).alias("n_same"),
    )


def integrity_audit(a: DataFrame, b: DataFrame, volume_tolerance: float = 0.005, rate_tolerance: float = 2.0) -> DataFrame:
    """One row: a volume gap over ``volume_tolerance`` of v1 is critical, else a rate gap over
    ``rate_tolerance`` points alerts."""
    j = _side_counts(matched(a, b))
    pct1 = pct_half_up(F.col("ef_v1"), F.col("qtd_v1"))
    pct2 = pct_half_up(F.col("ef_v2"), F.col("qtd_v2"))
    gap_rows = F.abs(F.col("qtd_v2") - F.col("qtd_v1"))
    gap_pct = (pct2 - pct1).cast("decimal(5,2)")
    res = (
        F.when(gap_rows.cast("decimal(20,4)") > F.col("qtd_v1").cast("decimal(20,4)") * F.lit(volume_tolerance), "CRITICO")
        .when(F.abs(gap_pct) > rate_tolerance, "ALERTA")
        .otherwise("OK")
    )
    return j.select(
        "qtd_v1", "qtd_v2", pct1.alias("pct_v1"), pct2.alias("pct_v2"),
        pct_half_up(gap_rows, F.col("qtd_v1"), 2, 12).alias("gap_volume_pct"),
        gap_pct.alias("gap_pct"), res.alias("resultado"),
    )


def release_gate(a: DataFrame, b: DataFrame) -> DataFrame:
    """Go / no-go for result ``b`` against result ``a``.

    Volume 98–102 %, effective rate within 5 points, over 90 % of all
    hearings unchanged. NULL ratios fail their check.
    """
    j = _side_counts(matched(a, b))
    n1, n2 = F.col("qtd_v1"), F.col("qtd_v2")
    # Each figure is one quotient of whole numbers, so that limits met exactly are met.
    t = j.select(
        ratio_pct(n2, n1).alias("volume_pct"), ratio_pct(F.col("ef_v2") * n1 - F.col("ef_v1") * n2, n1 * n2).alias("rate_gap"),
        ratio_pct(F.col("n_same"), F.col("n_all")).alias("unchanged_pct"),
    )
    t = t.select(
        "*",
        F.coalesce(F.col("volume_pct").between(98, 102), F.lit(False)).alias("volume_ok"),
        F.coalesce(F.abs("rate_gap") <= 5, F.lit(False)).alias("rate_ok"),
        F.coalesce(F.col("unchanged_pct") > 90, F.lit(False)).alias("unchanged_ok"),
    )
    go = F.col("volume_ok") & F.col("rate_ok") & F.col("unchanged_ok")
    return t.withColumn("decisao", F.when(go, "GO").otherwise("NO-GO"))


def changed(a: DataFrame, b: DataFrame, hearing_types: DataFrame) -> DataFrame:
    """Hearings in both results with different status, with category, direction and v2 rule."""
    left = a.select(ID, F.col("status").alias("status_v1"))
    right = b.select(ID, F.col("status").alias("status_v2"), "dt_audiencia", "regra")
    m = left.join(right, ID).where(F.col("status_v1") != F.col("status_v2"))
    m = m.join(hearing_types.select(ID, "id_tipo_audiencia"), ID, "left")
    return m.select(
        ID, "dt_audiencia", category("id_tipo_audiencia").alias("categoria"), "status_v1", "status_v2",
        F.concat_ws("->", "status_v1", "status_v2").alias("direcao"), "regra",
    )


def sample_changes(changes: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recent changed hearings (ties by higher id)."""
    return changes.orderBy(F.col("dt_audiencia").desc(), F.col(ID).desc()).limit(n)


def changes_by_category(changes: DataFrame) -> DataFrame:
    return changes.groupBy("categoria", "direcao").agg(F.count(F.lit(1)).alias("qtd"))


def review_sample(changes: DataFrame, k: int = 20, seed: str = "1") -> DataFrame:
    """Up to ``k`` changed hearings of each category and direction, the same ones every time.

    Hearings are drawn by the least hashes of ``seed`` and their id. Spark keeps ``k`` of a group in each task before it
    brings them together, so no group is ever sorted as a whole.
    """
    drawn = F.md5(F.concat(F.lit(f"{seed}:"), F.col(ID).cast("string")))
    group = ["categoria", "direcao"]
    order = F.row_number().over(Window.partitionBy(*group).orderBy("_drawn", ID))
    sample = changes.withColumn("_drawn", drawn).withColumn("ordem", order).where(F.col("ordem") <= k)
    sizes = changes.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.count("*").alias("qtd_grupo"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return sample.join(sizes, same).select(ID, *group, "regra", "ordem", "qtd_grupo")


#: Levels of the drill-down, each with the column that splits the one before.
LEVELS = {"total": None, "categoria": "categoria_regra", "variante": "variante", "orgao": "id_orgao_julgador", "mes": "mes"}


def outcome_totals(results: DataFrame) -> DataFrame:
    """Hearings and effective rate at every level of the drill-down.

    Hearings are first counted at the finest level; the levels above add up those counts.
    """
    columns = [c for c in LEVELS.values() if c]
    finest = results.groupBy(*columns).agg(F.count("*").alias("n"), F.count_if(F.col("status") == codes.EFETIVA).alias("e"))
    names = list(LEVELS)
    level = F.coalesce(*[F.when(F.grouping(column) == 1, name) for name, column in zip(names, columns)], F.lit(names[-1]))
    rolled = finest.rollup(*columns).agg(level.alias("nivel"), F.sum("n").alias("qtd"), F.sum("e").alias("qtd_efetiva"))
    return rolled.where("qtd is not null").select("nivel", *columns, "qtd", "qtd_efetiva", pct_half_up(F.col("qtd_efetiva"), F.col("qtd")).alias("pct_efetiva"))
