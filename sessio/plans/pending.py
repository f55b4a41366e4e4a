"""How long hearings wait for their label over many load runs, and which ones the loads would miss."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from ..operators.monitor import successes
from ..sources.storage import checkpoint_table
from ..sources.tables import Sources
from .hearings import ID, HearingRun, RunParams


def run_days(src: Sources, version: str) -> tuple[DataFrame, dt.date, dt.date]:
    """Successful run days of ``version``: for each day between the first and the last the next and the last one, numbered.

    A version without runs is treated as if it had run on 1970-01-01 alone.
    """
    runs = successes(src.run_log).where(F.col("versao_regra") == version).select(utc_date(F.col("dt_execucao")).alias("r")).distinct()
    first, last = runs.agg(F.min("r"), F.max("r")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    numbered = runs.withColumn("n", F.row_number().over(Window.orderBy("r")))
    span = src.spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")).join(numbered, F.col("day") == F.col("r"), "left")
    run = F.when(F.col("r").isNotNull(), F.struct("r", "n"))
    near = span.select(
        "day",
        F.first(run, ignorenulls=True).over(Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)).alias("next_run"),
        F.last(run, ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("last_run"),
    )
    return near, first, last


def stale_pending(src: Sources, version: str = "2.0", days: int = 60) -> DataFrame:
    """Hearings pending on successful run days of ``version`` that lie more than ``days`` apart.

    A hearing is pending from four days after its end, when it becomes eligible, through its deadline, or
    without end if it has none. Both ends are looked up in a table of days that knows the run day next to
    each, so hearings are never paired with runs. All tables are read as they are now.
    """
    near, first, last = run_days(src, version)
    load = HearingRun(src, RunParams(as_of=last, calendar="calendar_rules"))
    waiting = load.population.join(load.deadlines.select(ID, "limite_3du"), ID).select(
        ID, "id_orgao_julgador", F.to_date("dt_inicio").alias("dia_inicio"),
        F.greatest(F.date_add(F.to_date("dt_fim"), 4), F.lit(first)).alias("_from"),
        F.least(F.coalesce("limite_3du", F.lit(last)), F.lit(last)).alias("_to"),
    )
    found = (
        waiting.where(F.col("_from") <= F.col("_to"))
        .join(near.select(F.col("day").alias("_from"), "next_run"), "_from")
        .join(near.select(F.col("day").alias("_to"), "last_run"), "_to")
    )
    return found.where(F.date_diff("last_run.r", "next_run.r") > days).select(
        ID, "id_orgao_julgador", "dia_inicio",
        F.col("next_run.r").alias("primeira_execucao"), F.col("last_run.r").alias("ultima_execucao"),
        (F.col("last_run.n") - F.col("next_run.n") + 1).cast("long").alias("qtd_execucoes"),
    )


def daily_load_replay(src: Sources, version: str = "2.0") -> DataFrame:
    """When each hearing would have been published by daily loads on the run days of ``version``, or lost.

    A load takes hearings of days after the latest one already loaded. The latest hearing that is ready by some run
    day has always been loaded, so the watermark of a run day is the latest start among hearings ready before it,
    and one pass over the run days gives all watermarks. All tables are read as they are now.
    """
    near, first, last = run_days(src, version)
    load = HearingRun(src, RunParams(as_of=last))
    ready = F.greatest(F.date_add(F.to_date("dt_fim"), 4), F.date_add("limite_3du", 1), F.lit(first))
    published = load.anchors.where(load.closed).select(ID, F.col("dt_inicio").alias("dt_audiencia"), "id_orgao_julgador", "limite_3du", ready.alias("day"))
    timed = published.join(near.select("day", F.col("next_run.r").alias("dia_pronta")), "day").drop("day")
    timed = checkpoint_table(timed, "ready-hearings")
    before = Window.orderBy("dia_pronta").rowsBetween(Window.unboundedPreceding, -1)
    latest = timed.groupBy("dia_pronta").agg(F.max(F.to_date("dt_audiencia")).alias("latest")).select("dia_pronta", F.max("latest").over(before).alias("watermark"))
    lost = F.coalesce(F.to_date("dt_audiencia") <= F.col("watermark"), F.lit(False))
    return timed.join(latest, "dia_pronta").select(
        ID, "dt_audiencia", "id_orgao_julgador", "limite_3du", "dia_pronta", F.when(~lost, F.col("dia_pronta")).alias("dia_carga"), lost.alias("perdida")
    )
