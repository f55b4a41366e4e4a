"""What changes a hearing's label: another rule version, other rule choices, another calendar, or later evidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import as_ntz, category, pct_half_up, plus_seconds
from ..operators.rules import apply_rules, with_una_verdict_rule
from ..operators.temporal import TimeWindow, window_flags_by_day
from ..sources.storage import checkpoint_table
from ..sources.tables import Sources
from .hearings import CASE, ID, HearingRun, RunParams, follow_up_documents, open_exams, verdict_events


def recorded_by_day(anchors: DataFrame, rows: DataFrame, ts: str, value: Column) -> DataFrame:
    """Per anchor and window day the aggregate ``value`` of its case's ``rows``: id, limite_3du and value.

    The window runs from the hearing's day to 23:59:59 of its deadline. Rows are aggregated by case and day
    before they meet the anchors, so a busy case never pairs all its hearings with all its rows.
    """
    after_end = F.col(ts) > plus_seconds(as_ntz(F.to_date(ts)), 86_399)
    days = rows.groupBy(CASE, F.to_date(ts).alias("dia"), after_end.alias("after_end")).agg(value.alias("value"))
    spans = anchors.where("limite_3du is not null").select(
        ID, CASE, "limite_3du", F.explode(F.sequence(F.to_date("dt_inicio"), F.col("limite_3du"))).alias("dia")
    )
    return spans.join(days, [CASE, "dia"]).where(~F.col("after_end") | (F.col("dia") < F.col("limite_3du"))).select(ID, "limite_3du", "value")


def change_evidence(run: HearingRun) -> DataFrame:
    """Every hearing that v1 and v2 label differently, with the later bookings and documents that explain it."""
    old = run.published_v1.select(ID, F.col("status").alias("status_v1"))
    new = run.published_v2.select(ID, "nr_processo", "dt_audiencia", F.col("status").alias("status_v2"), "regra")
    changed = checkpoint_table(old.join(new, ID).where("status_v1 <> status_v2"), "changed-hearings")
    anchors = run.anchors.join(changed.select(ID), ID, "left_semi")
    documents = recorded_by_day(anchors, follow_up_documents(run.src), "dt_criacao_expediente", F.count("*"))
    return (
        changed.join(run.population.select(ID, "id_tipo_audiencia"), ID)
        .join(run.next_booking_rec, ID)
        .join(documents.groupBy(ID).agg(F.sum("value").alias("n")), ID, "left")
        .select(
            ID, "nr_processo", "id_tipo_audiencia", category("id_tipo_audiencia").alias("categoria"), "dt_audiencia",
            "status_v1", "status_v2", "regra", F.col("n_after").alias("qtd_subsequentes"),
            F.col("nxt.id_tipo_audiencia").alias("id_tipo_proxima"), F.col("nxt.ts").alias("dt_marcacao_proxima"),
            F.coalesce("n", F.lit(0)).cast("long").alias("qtd_diligencias"),
        )
    )


def rule_variant_impact(run: HearingRun) -> DataFrame:
    """Hearings that flip, and the effective rate, if an open rule question were decided the other way.

    The signals are computed once; each variant only applies its rules to them again.
    """
    booked = run.variant(exam_mode="booked").window_signals("exam").withColumnRenamed("exam", "booked_exam")
    signals = run.signals.where(run.closed).join(booked, ID)
    base = checkpoint_table(apply_rules(signals, run.p.rules, ("default", codes.ADIADA)).withColumnRenamed("status", "base").drop("regra"), "rated-signals")
    variants = {
        "una_veredito": (base, with_una_verdict_rule(run.p.rules, True)),
        "una_veredito_sem_473": (base, with_una_verdict_rule(run.p.rules, False)),
        "pericia_marcada": (base.withColumn("measure", F.col("doc") | F.col("booked_exam")), run.p.rules),
    }
    rated = None
    for name, (rows, rules) in variants.items():
        part = apply_rules(rows, rules, ("default", codes.ADIADA)).select(F.lit(name).alias("variante"), "categoria", "base", "status")
        rated = part if rated is None else rated.unionByName(part)
    was, is_now = F.col("base") == codes.EFETIVA, F.col("status") == codes.EFETIVA
    flips = rated.groupBy("variante", "categoria").agg(
        F.count("*").alias("qtd"),
        F.count_if(~was & is_now).alias("qtd_para_efetiva"), F.count_if(was & ~is_now).alias("qtd_para_adiada"),
        F.count_if(was).alias("_base"), F.count_if(is_now).alias("_variant"),
    )
    return flips.select(
        "variante", "categoria", "qtd", "qtd_para_efetiva", "qtd_para_adiada",
        pct_half_up(F.col("_base"), F.col("qtd")).alias("pct_base"), pct_half_up(F.col("_variant"), F.col("qtd")).alias("pct_variante"),
    )


def label_revisions(run: HearingRun) -> DataFrame:
    """Each published label beside the one that the same rules gave on the day after the hearing's window closed.

    That day knows only what was booked and recorded before it, and an exam needs a deadline that was still
    valid then. Everything else, exam status included, is read as it is now, since its past isn't kept.
    """
    now = checkpoint_table(run.decided.where(run.closed), "rated-hearings")
    exams = open_exams(run.src, None)
    deadlines = recorded_by_day(now, exams, "dt_marcacao", F.max("dt_prazo_legal_parte"))
    valid = deadlines.groupBy(ID).agg(F.max(F.col("value") >= as_ntz(F.col("limite_3du"))).alias("_exam"))

    ends = now.select(ID, CASE, "b_lo", (as_ntz(F.date_add("limite_3du", 1)) - F.expr("interval 1 microsecond")).alias("_end"))
    verdict = window_flags_by_day(ends, ID, CASE, run.docket, {"_verdict": (("verdict", "verdict473"), TimeWindow("b_lo", "_end", lo_strict=True))})

    booked = run.next_booking_rec.select(ID, F.to_date("nxt.ts").alias("_booked"))
    known = F.coalesce(F.col("_booked") <= F.col("limite_3du"), F.lit(False))
    then = now.join(valid, ID, "left").join(verdict, ID).join(booked, ID).withColumnsRenamed({"status": "status_atual", "regra": "regra_atual"})
    then = then.withColumns({
        "measure": F.col("doc") | F.coalesce("_exam", F.lit(False)),
        "later_verdict": F.col("_verdict"),
        **{signal: F.col(signal) & known for signal in ("has_next", "same_category", "split")},
    })
    return apply_rules(then, run.p.rules, ("default", codes.ADIADA)).select(
        ID, "limite_3du", F.col("status").alias("status_inicial"), F.col("regra").alias("regra_inicial"), "status_atual", "regra_atual",
        (F.col("status") != F.col("status_atual")).alias("revisado"),
    )


def calendar_change_impact(src: Sources, params: RunParams, revised: str = "calendar_rules") -> DataFrame:
    """Hearings whose deadline another table of holiday rules moves, with their label under both.

    Deadlines are found for all hearings, but only those that move are classified, from the history of their cases.
    """
    runs = [HearingRun(src, params), HearingRun(src, params.with_(calendar=revised))]
    runs[1].population = runs[0].population
    now, new = (run.deadlines.select(ID, "id_orgao_julgador", F.col("limite_3du").alias(name)) for run, name in zip(runs, ("limite_atual", "limite_novo")))
    moved = now.join(new.drop("id_orgao_julgador"), ID).where(~F.col("limite_atual").eqNullSafe(F.col("limite_novo")))
    moved = found = checkpoint_table(moved, "moved-deadlines")
    population = checkpoint_table(runs[0].population.join(moved.select(ID), ID, "left_semi"), "moved-hearings")
    for run, names in zip(runs, (("status_atual", "regra_atual"), ("status_novo", "regra_nova"))):
        part = HearingRun(src, run.p, anchor_ids=moved)
        part.population = population
        found = found.join(part.decided.where(part.closed).select(ID, *[F.col(c).alias(name) for c, name in zip(("status", "regra"), names)]), ID, "left")
    old, after = F.col("status_atual"), F.col("status_novo")
    effect = F.when(old.isNotNull() & after.isNull(), "retida").when(old.isNull() & after.isNotNull(), "liberada").when(old != after, "muda").otherwise("igual")
    return found.withColumn("efeito", effect)


def postponement_cost(run: HearingRun) -> DataFrame:
    """Per case class and number of postponed hearings: cases, those with a verdict, and the median days to it.

    A case starts with its first published hearing. Its verdict is the first one from then on, and only
    hearings postponed before it count.
    """
    labelled = checkpoint_table(run.published_v2.select(F.col("id_processo").alias(CASE), "dt_audiencia", "status"), "labelled-hearings")
    starts = labelled.groupBy(CASE).agg(F.min("dt_audiencia").alias("start"))
    verdicts = verdict_events(run.src.docket_events).where("kind <> 'conclusos'")
    verdicts = verdicts.withColumnRenamed("id_processo", CASE).join(starts, CASE).where("dt_atualizacao >= start").groupBy(CASE).agg(F.min("dt_atualizacao").alias("verdict"))
    postponed = (F.col("status") == codes.ADIADA) & (F.col("verdict").isNull() | (F.col("dt_audiencia") < F.col("verdict")))
    cases = labelled.join(verdicts, CASE, "left").groupBy(CASE).agg(
        F.min("dt_audiencia").alias("start"), F.max("verdict").alias("verdict"), F.count_if(postponed).alias("qtd_adiadas")
    )
    classes = run.src.cases.select(F.col("id_processo").alias(CASE), "id_classe_judicial")
    days = F.date_diff(F.to_date("verdict"), F.to_date("start"))
    return cases.join(classes, CASE).groupBy("id_classe_judicial", "qtd_adiadas").agg(
        F.count("*").alias("qtd_processos"), F.count("verdict").alias("qtd_sentenca"), F.median(days).alias("mediana_dias")
    )
