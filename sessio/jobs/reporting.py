"""Reports over the classified fact and comparisons between rule versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import pct_half_up
from ..operators import reconcile as rc
from ..operators.rules import flags01, rule_outcomes
from ..operators.snapshots import compare_snapshots, store_snapshot
from ..plans import revisions
from ..plans.catalog import catalog_seed
from ..plans.hearings import ID, HearingRun, RunParams
from ..plans.load import fact_rows, high_watermark as _high_watermark
from ..sources.schemas import FLAG_COLUMNS
from ..sources.storage import checkpoint_table, fresh_path, materialize
from ..sources.tables import Sources
from .classification import _fingerprint, _run

VERSION = "2.0"


def _fact(spark: SparkSession, data_dir: str) -> tuple[HearingRun, DataFrame]:
    run = _run(spark, data_dir)
    return run, fact_rows(run, VERSION)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published hearing time (status not 'Programada'), or 2000-01-01 when empty."""
    return _high_watermark(_run(spark, data_dir).published_v2)


def run_summary(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2000, 1, 1)) -> DataFrame:
    """Processed, effective and postponed fact rows of the version since an instant."""
    _, f = _fact(spark, data_dir)
    f = f.where(F.col("dt_audiencia") >= F.lit(since).cast("timestamp_ntz"))
    return f.agg(
        F.count(F.lit(1)).alias("qtd_processadas"),
        F.count(F.when(F.col("classificacao") == codes.EFETIVA, 1)).alias("qtd_efetiva"),
        F.count(F.when(F.col("classificacao") == codes.ADIADA, 1)).alias("qtd_adiada"),
    )


def outcome_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hearings, outcome counts and effective rate per catalog category and variant."""
    run, f = _fact(spark, data_dir)
    cat = F.broadcast(catalog_seed(run.src).select("id_tipo_audiencia", "categoria_regra", "variante"))
    j = f.withColumn("id_tipo_audiencia", F.col("id_tipo_audiencia").cast("int")).join(cat, "id_tipo_audiencia")
    g = j.groupBy("categoria_regra", "variante").agg(
        F.count_distinct(ID).alias("qtd_audiencias"),
        F.count(F.when(F.col("classificacao") == codes.EFETIVA, 1)).alias("qtd_efetiva"),
        F.count(F.when(F.col("classificacao") == codes.ADIADA, 1)).alias("qtd_adiada"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return g.select(
        "categoria_regra", "variante", "qtd_audiencias", "qtd_efetiva", "qtd_adiada",
        pct_half_up(F.col("qtd_efetiva"), F.col("_rows")).alias("pct_efetiva"),
    )


def signal_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows per combination of the nine flags, with the effective count."""
    _, f = _fact(spark, data_dir)
    return f.groupBy(flags01(FLAG_COLUMNS).alias("flags01")).agg(
        F.count(F.lit(1)).alias("qtd"),
        F.count(F.when(F.col("classificacao") == codes.EFETIVA, 1)).alias("qtd_efetiva"),
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows decided by each rule (default included) with the rule's fixed outcome."""
    run, f = _fact(spark, data_dir)
    outcomes = spark.createDataFrame(
        rule_outcomes(run.p.rules, ("default", codes.ADIADA)), "regra string, status string"
    )
    g = f.groupBy(F.col("motivo_classificacao").alias("regra")).agg(F.count(F.lit(1)).alias("qtd"))
    return g.join(F.broadcast(outcomes), "regra").select("regra", "status", "qtd")


def outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each outcome's count and share of the version's fact rows."""
    _, f = _fact(spark, data_dir)
    g = f.groupBy("classificacao").agg(F.count(F.lit(1)).alias("qtd"))
    # The window spans at most two aggregated rows.
    total = F.sum("qtd").over(Window.partitionBy(F.lit(1)))
    return g.select("classificacao", "qtd", pct_half_up(F.col("qtd"), total).alias("pct"))


def effective_rate_by_court_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective rate of published hearings per court and month of the hearing."""
    p = _run(spark, data_dir).published_v2
    g = p.groupBy("id_orgao_julgador", F.date_format("dt_audiencia", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("qtd"), F.count(F.when(F.col("status") == codes.EFETIVA, 1)).alias("qtd_efetiva")
    )
    return g.select("id_orgao_julgador", "mes", "qtd", "qtd_efetiva", pct_half_up(F.col("qtd_efetiva"), F.col("qtd")).alias("pct_efetiva"))


def outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective rate in total and by category, variant, court and month, each level within the one before."""
    run = _run(spark, data_dir)
    types = run.population.select(ID, F.col("id_tipo_audiencia").cast("int").alias("id_tipo_audiencia"))
    catalog = catalog_seed(run.src).select("id_tipo_audiencia", "categoria_regra", "variante")
    rows = run.published_v2.join(types, ID).join(catalog, "id_tipo_audiencia", "left")
    return rc.outcome_totals(rows.withColumn("mes", F.date_format("dt_audiencia", "yyyy-MM")))


def hearing_outcome_by_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings decided by each rule per judge and month, beside the judge's rate and courts in that month."""
    run = _run(spark, data_dir)
    judges = run.src.hearings.select(ID, "id_pessoa_realizador")
    p = run.published_v2.join(judges, ID).withColumn("mes", F.date_format("dt_audiencia", "yyyy-MM"))
    g = p.groupBy("id_pessoa_realizador", "mes", "regra").agg(
        F.count("*").alias("qtd_regra"), F.count_if(F.col("status") == codes.EFETIVA).alias("_effective"),
        F.collect_set("id_orgao_julgador").alias("_courts"),
    )
    # A judge's month has at most one row for each rule.
    month = Window.partitionBy("id_pessoa_realizador", "mes")
    g = g.withColumns({"qtd": F.sum("qtd_regra").over(month), "qtd_efetiva": F.sum("_effective").over(month)})
    courts = F.array_sort(F.array_distinct(F.flatten(F.collect_list("_courts").over(month))))
    return g.select(
        "id_pessoa_realizador", "mes", "regra", "qtd_regra", "qtd", "qtd_efetiva",
        pct_half_up(F.col("qtd_efetiva"), F.col("qtd")).alias("pct_efetiva"), courts.alias("orgaos"),
    )


def hearing_panel_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hearings panel's table, written anew: labelled hearings and those still to be held."""
    run = _run(spark, data_dir)
    return materialize(run.published_v2.drop("regra", "limite_3du").unionByName(run.scheduled), fresh_path(spark, "painel_audiencias"))


def seed_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed (or reseed) the 37-row hearing type catalog and return it."""
    from ..plans.catalog import upsert_catalog

    src = Sources(spark, data_dir)
    path = fresh_path(spark, "mapeamento_tipos_audiencia")
    seed = catalog_seed(src)
    upsert_catalog(spark, path, seed)
    out = upsert_catalog(spark, path, seed)
    return out.select("id_tipo_audiencia", "categoria_regra", "descricao", "variante")


# ---- v1 against v2 ------------------------------------------------------------------
def _both(spark: SparkSession, data_dir: str, materialized: bool = False) -> tuple[HearingRun, DataFrame, DataFrame]:
    run = _run(spark, data_dir)
    a, b = run.published_v1, run.published_v2
    if materialized:
        a = materialize(a.select(ID, "status"), fresh_path(spark, "resultado_v1"))
        b = materialize(b.select(ID, "status"), fresh_path(spark, "resultado_v2"))
    return run, a, b


def stacked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 and v2 results in one labelled table."""
    _, a, b = _both(spark, data_dir)
    return rc.stack_results({"v1": a, "v2": b})


def diff_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings new, removed, same or changed from v1 to v2."""
    _, a, b = _both(spark, data_dir)
    return rc.diff_versions(a, b)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old → new outcome pairs that differ, missing sides included."""
    _, a, b = _both(spark, data_dir)
    return rc.transition_matrix(a, b)


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, effective count and rate of each result."""
    _, a, b = _both(spark, data_dir)
    return rc.compare_versions({"v1": a, "v2": b})


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and rate gaps between v1 and v2 with a verdict."""
    _, a, b = _both(spark, data_dir)
    return rc.integrity_audit(a, b)


def version_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Go / no-go for releasing v2 against v1, on materialized copies of both results."""
    _, a, b = _both(spark, data_dir, materialized=True)
    return rc.release_gate(a, b)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    run, a, b = _both(spark, data_dir)
    return rc.changed(a, b, run.src.hearings)


def sample_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most recent hearings whose outcome changed from v1 to v2."""
    return rc.sample_changes(_changes(spark, data_dir), 100)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty changed hearings of each category and direction to review by hand, the same ones every time."""
    return rc.review_sample(_changes(spark, data_dir), k=20, seed="1")


def changes_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed hearings per category and direction."""
    return rc.changes_by_category(_changes(spark, data_dir))


def change_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hearings that v1 and v2 label differently, with later bookings and follow-up documents."""
    return revisions.change_evidence(_run(spark, data_dir))


def rule_variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each open rule question would change if it were decided the other way, per category."""
    return revisions.rule_variant_impact(_run(spark, data_dir))


def calendar_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings whose deadline the revised court calendar moves, with their outcome before and after."""
    return revisions.calendar_change_impact(Sources(spark, data_dir), RunParams(), revised="calendar_rules")


def postponement_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long cases take to a verdict, by class and number of postponed hearings."""
    return revisions.postponement_cost(_run(spark, data_dir))


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published labels that later evidence has overturned since the hearing's window closed."""
    return revisions.label_revisions(_run(spark, data_dir))


def detect_silent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings whose signal fingerprint changed between two runs of the same version."""
    src = Sources(spark, data_dir)
    old = _fingerprint(HearingRun(src, RunParams(as_of=dt.date(2025, 12, 1))))
    new = _fingerprint(HearingRun(src, RunParams(as_of=dt.date(2026, 1, 10))))
    j = old.select(ID, F.col("flags01").alias("flags01_old")).join(new.select(ID, F.col("flags01").alias("flags01_new")), ID)
    return j.where(F.col("flags01_old") != F.col("flags01_new"))


def partitions_to_refresh(spark: SparkSession, data_dir: str, earlier: dt.date = dt.date(2025, 12, 1), later: dt.date = dt.date(2026, 1, 10)) -> DataFrame:
    """Months and courts whose stored results differ between two run dates, with the hearings that do."""
    paths, schema = [], None
    last = HearingRun(Sources(spark, data_dir), RunParams(as_of=max(earlier, later)))
    last.signals, last.signals_v1 = checkpoint_table(last.signals, "signals-v2"), checkpoint_table(last.signals_v1, "signals-v1")
    for as_of in (earlier, later):
        run = last.as_of(as_of)
        both = run.published_v2.withColumn("versao_regra", F.lit(VERSION)).unionByName(run.published_v1.withColumn("versao_regra", F.lit("1.0")), allowMissingColumns=True)
        rows = both.withColumn("mes", F.date_format("dt_audiencia", "yyyy-MM"))
        paths.append(fresh_path(spark, "retrato"))
        store_snapshot(rows, paths[-1], ignore=("dta_ref",))
        schema = rows.schema
    return compare_snapshots(spark, *paths, ID, schema, ignore=("dta_ref",))


def missed_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearings a same-day watermark load skipped forever.

    An earlier load (run date 2025-06-30) set the watermark; hearings published
    now whose start day is on or before the watermark day but which the
    earlier load never published are lost to the incremental load.
    """
    src = Sources(spark, data_dir)
    loaded = checkpoint_table(HearingRun(src, RunParams(as_of=dt.date(2025, 6, 30))).published_v2, "earlier-load")
    wm = _high_watermark(loaded).first()[0]
    now = HearingRun(src, RunParams(as_of=dt.date(2026, 1, 10))).published_v2
    lost = now.join(loaded.select(ID), ID, "left_anti").where(F.to_date("dt_audiencia") <= F.lit(wm.date()))
    return lost.select(ID, "dt_audiencia", "id_orgao_julgador", "limite_3du", F.lit(wm).cast("timestamp_ntz").alias("watermark"))


# ---- expert exams ---------------------------------------------------------------------
def decode_exam_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exam status code with its panel label and row count."""
    from ..plans.exams import decode_exam_status as _decode

    return _decode(Sources(spark, data_dir))


def open_exam_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open expert exams for the monitoring panel, as of the run date."""
    from ..plans.exams import open_exam_panel as _panel

    return _panel(Sources(spark, data_dir), dt.date(2026, 1, 10))


def hearings_awaiting_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled hearings whose case still waits for an expert report, as of the run date."""
    from ..plans.exams import hearings_awaiting_exam as _awaiting

    return _awaiting(_run(spark, data_dir))
