"""The records behind each label: what made a hearing's rule fire, and what followed the hearing at once."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..operators.temporal import first_in_windows
from ..sources.storage import checkpoint_table
from .hearings import CASE, ID, HearingRun, follow_up_documents, open_exams, verdict_events

#: What each rule asks for. Rule 2 needs one of its two, all others need all of theirs.
NEEDS = {
    "0": ("jurisdiction",), "1": ("next",), "2": ("next", "later_verdict"),
    "3a": ("next", "measure", "closing"), "3b": ("next", "judgment"), "3c": ("next",), "3d": ("next",),
    "4": ("measure", "closing"), "4a": ("measure", "judgment"), "4b": ("judgment",), "4c": ("closing",), "4d": ("next",),
}
NEEDS_ONE = ("2",)
#: Kinds of record that meet each need, with the columns where their window begins and ends.
RECORDED, BOOKED, LATER = ("w_lo", "w_hi"), ("after_start", "b_hi"), ("after_start", "no_end")
MET_BY = {
    "jurisdiction": (("jurisdiction", RECORDED),),
    "measure": (("document", RECORDED), ("exam", RECORDED)),
    "closing": (("closing", BOOKED),),
    "judgment": (("verdict", RECORDED), ("judgment", BOOKED)),
    "later_verdict": (("verdict", LATER),),
}
NO_END = dt.datetime(9999, 1, 1)


def _record(kind: str, record_id: str) -> Column:
    """Name of the record's table and its id; records of one instant are taken in this order."""
    return F.struct(F.lit(kind).alias("tipo"), F.col(record_id).cast("long").alias("id")).alias("tie")


def _records(run: HearingRun) -> DataFrame:
    """Every record that can meet a need, by case and kind: key, ts and tie."""
    src = run.src
    key = lambda kind, case=CASE: F.struct(F.col(case).alias("case"), F.lit(kind).alias("kind")).alias("key")
    events = src.docket_events
    exams = src.expert_exams if run.p.exam_mode == "booked" else open_exams(src, run.p.as_of)
    booked = src.hearings.where("dt_marcacao is not null")
    parts = [
        events.where(F.col("id_evento").isin(*codes.JURISDICTION_EVENTS)).select(key("jurisdiction", "id_processo"), F.col("dt_atualizacao").alias("ts"), _record("evento", "id_evento")),
        verdict_events(events).select(key("verdict", "id_processo"), F.col("dt_atualizacao").alias("ts"), _record("evento", "id_evento")),
        follow_up_documents(src).select(key("document"), F.col("dt_criacao_expediente").alias("ts"), _record("documento", "id_processo_expediente")),
        exams.select(key("exam"), F.col("dt_marcacao").alias("ts"), _record("pericia", "id_proc_parte_exp_ultimo")),
    ]
    for kind, types in (("closing", codes.ENCERRAMENTO), ("judgment", codes.JUDGMENT_BOOKING_TYPES)):
        parts.append(booked.where(F.col("id_tipo_audiencia").isin(*types)).select(key(kind), F.col("dt_marcacao").alias("ts"), _record("audiencia", ID)))
    return reduce(DataFrame.unionByName, parts)


def rite() -> Column:
    """Procedural rite of a hearing by its type."""
    return F.when(F.col("id_tipo_audiencia").isin(*codes.RITE_SUMMARY), "Sumário").when(F.col("id_tipo_audiencia").isin(*codes.RITE_EXPEDITED), "Sumaríssimo").otherwise("Ordinário")


def deciding_evidence(run: HearingRun) -> DataFrame:
    """For each published hearing the record that decided its rule, and the hearing's rite.

    Every need of the rule is met by its earliest record. The latest of these completed the rule, so it decided;
    a rule that needs one of several is decided by the earliest. Each hearing asks only for what its own rule
    needs, and one as-of join finds all of it.
    """
    decided = checkpoint_table(run.decided.where(run.closed).select(ID, CASE, "id_tipo_audiencia", "regra", "dt_inicio", "w_lo", "w_hi", "b_hi"), "decided-hearings")
    asked = F.create_map(*[x for rule, needs in NEEDS.items() for x in (F.lit(rule), F.array(*map(F.lit, needs)))])
    asking = decided.withColumns({"after_start": F.col("dt_inicio") + F.expr("interval 1 microsecond"), "no_end": F.lit(NO_END).cast("timestamp_ntz")})
    asking = asking.select("*", F.explode(F.try_element_at(asked, F.col("regra"))).alias("need"))
    lookups = F.explode(F.coalesce(*[
        F.when(F.col("need") == need, F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(lo).alias("lo"), F.col(hi).alias("hi")) for kind, (lo, hi) in met_by]))
        for need, met_by in MET_BY.items()
    ])).alias("w")
    windows = asking.where("need <> 'next'").select(ID, "need", CASE, lookups).select(
        F.struct(ID, "need", "w.kind").alias("id"), F.struct(F.col(CASE).alias("case"), "w.kind").alias("key"), "w.lo", "w.hi"
    )
    record = F.struct(F.col("first_ts").alias("ts"), F.col("first_tie.tipo").alias("tipo"), F.col("first_tie.id").alias("id"))
    found = first_in_windows(windows, _records(run)).where("first_ts is not null").select(f"id.{ID}", "id.need", record.alias("record"))
    booking = F.struct(F.col("dt_marcacao").alias("ts"), F.lit("audiencia").alias("tipo"), F.col("id_proxima").alias("id"))
    following = asking.where("need = 'next'").select(ID, "need").join(run.next_booking, ID).select(ID, "need", booking.alias("record"))
    met = found.unionByName(following).groupBy(ID, "need").agg(F.min("record").alias("record"))

    one = F.col("regra").isin(*NEEDS_ONE)
    last = F.max("record.ts").alias("last")
    records = met.groupBy(ID).agg(F.min("record").alias("earliest"), last, F.collect_list("record").alias("all"))
    # At most one record for each need.
    latest = F.array_min(F.filter("all", lambda r: r["ts"] == F.col("last")))
    return decided.join(records, ID, "left").withColumn("record", F.when(one, F.col("earliest")).otherwise(latest)).select(
        ID, rite().alias("rito"), "regra", F.col("record.tipo").alias("tipo_evidencia"),
        F.col("record.id").alias("id_evidencia"), F.col("record.ts").alias("dt_evidencia"),
    )


def immediate_outcome(run: HearingRun, margin_hours: int = 2) -> DataFrame:
    """For each eligible hearing, what its case got between its start and ``margin_hours`` after its end.

    Counts later bookings, follow-up documents and verdict events, and tells time and kind of the first.
    """
    src = run.src
    kinds = {
        "audiencia": src.hearings.where("dt_marcacao is not null").select(CASE, F.col("dt_marcacao").alias("ts")),
        "documento": follow_up_documents(src).select(CASE, F.col("dt_criacao_expediente").alias("ts")),
        "evento": verdict_events(src.docket_events).select(F.col("id_processo").alias(CASE), F.col("dt_atualizacao").alias("ts")),
    }
    # Only bookings made after the start are later bookings, so they have a window of their own.
    key = lambda kind: F.struct(F.col(CASE).alias("case"), F.lit(kind == "audiencia").alias("booking")).alias("key")
    events = reduce(DataFrame.unionByName, [rows.select(key(kind), "ts", F.lit(kind).alias("tie")) for kind, rows in kinds.items()])
    hearings = run.eligible_v2.select(ID, CASE, "dt_inicio", (F.col("dt_fim") + F.make_dt_interval(hours=F.lit(margin_hours))).alias("hi"))
    hearings = checkpoint_table(hearings, "outcome-windows")
    starts = F.explode(F.array(
        F.struct(F.lit(False).alias("booking"), F.col("dt_inicio").alias("lo")),
        F.struct(F.lit(True).alias("booking"), (F.col("dt_inicio") + F.expr("interval 1 microsecond")).alias("lo")),
    )).alias("w")
    windows = hearings.select(ID, CASE, "hi", starts).select(F.struct(ID, "w.booking").alias("id"), F.struct(F.col(CASE).alias("case"), "w.booking").alias("key"), "w.lo", "hi")
    first = F.min(F.when(F.col("first_ts").isNotNull(), F.struct("first_ts", "first_tie"))).alias("first")
    return first_in_windows(windows, events).groupBy(f"id.{ID}").agg(F.sum("n").alias("n"), first).select(
        ID, F.col("n").alias("qtd_evidencias"), F.col("first.first_ts").alias("dt_primeira"), F.col("first.first_tie").alias("tipo_primeira")
    )
