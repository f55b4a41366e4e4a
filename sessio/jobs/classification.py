"""Hearing classification jobs over a folder of source tables.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
file or folder per source table, and returns a lazy DataFrame. Defaults: the
watermark is 2000-01-01 (everything) and the run date 2026-01-10.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import split_modality_cols
from ..operators.rules import flags01, signal_hash
from ..plans import hearings as hp
from ..plans import evidence
from ..plans.chains import redesignation_chains as _chains
from ..plans.hearings import ELIGIBLE_COLUMNS, ENRICHED_COLUMNS, ID, HearingRun, RunParams
from ..sources.schemas import FLAG_COLUMNS
from ..sources.storage import fresh_path, materialize
from ..sources.tables import Sources

AS_OF = dt.date(2026, 1, 10)
WATERMARK = dt.date(2000, 1, 1)


def _run(spark: SparkSession, data_dir: str, **params) -> HearingRun:
    return HearingRun(Sources(spark, data_dir), RunParams(**params))


# ---- populations and lookups --------------------------------------------------------
def eligible_hearings_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held hearings of the fifteen evaluated types in distributed cases, ended by as_of - 4."""
    return _run(spark, data_dir).eligible_v2.select(*ELIGIBLE_COLUMNS)


def eligible_hearings_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held hearings of any known type but 4 in distributed cases, ended by as_of - 6."""
    return _run(spark, data_dir).eligible_v1.select(*ELIGIBLE_COLUMNS)


def enrich_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hearing with case, court, municipality, judge, type, class and active phase."""
    src = Sources(spark, data_dir)
    return hp.enrich_hearings(src, active_case_only=False).select(*ENRICHED_COLUMNS)


def court_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each court with its trimmed name and municipality."""
    return hp.court_municipality(Sources(spark, data_dir))


def split_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hearing type labels without the videoconference suffix, with the modality."""
    return hp.split_modality(Sources(spark, data_dir))


def categorize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hearing's rule category."""
    return hp.categorize_types(Sources(spark, data_dir).hearings)


def verdict_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docket events that mark a verdict or a case sent for verdict, once each."""
    return hp.verdict_events(Sources(spark, data_dir).docket_events)


def follow_up_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued documents of follow-up types (Ofício, Carta Precatória, Mandado)."""
    return hp.follow_up_documents(Sources(spark, data_dir))


# ---- temporal joins -----------------------------------------------------------------
def next_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward as-of join: the first hearing of the case booked strictly after each anchor."""
    return _run(spark, data_dir).next_booking


def subsequent_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every later booking of each anchor's case, numbered by booking time."""
    return _run(spark, data_dir).subsequent_bookings


def successor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor: number of later bookings, next type, with or without a successor."""
    r = _run(spark, data_dir).next_booking_rec
    return r.select(
        ID,
        F.col("n_after").alias("qtd_subsequentes"),
        F.col("nxt.id_tipo_audiencia").alias("id_tipo_proxima"),
        F.when(F.col("n_after") > 0, "com_subsequente").otherwise("sem_subsequente").alias("perfil"),
    )


def redesignation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor: the last hearing of its chain of same-category rebookings and the steps."""
    return _chains(_run(spark, data_dir))


# ---- signals ------------------------------------------------------------------------
def _signal(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Whether any of the named window signals is raised; only their sources are read."""
    found = _run(spark, data_dir).window_signals(*names)
    return found.select(ID, F.greatest(F.lit(False), *names).alias("flag"))


def jurisdiction_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lack-of-jurisdiction event in the window [d, L 23:59:59]."""
    return _signal(spark, data_dir, "jurisdiction")


def document_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up document issued in the window."""
    return _signal(spark, data_dir, "doc")


def expert_exam_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open expert exam with a valid deadline booked in the window."""
    return _signal(spark, data_dir, "exam")


def closing_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing-of-evidence hearing booked in (t, L 00:00]."""
    return _signal(spark, data_dir, "closing")


def judgment_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict event in the window, or judgment/conciliation hearing booked in (t, L 00:00]."""
    return _signal(spark, data_dir, "judg_event", "judg_booking")


def later_verdict_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict event of the case at any time strictly after the hearing's start."""
    return _run(spark, data_dir).later_verdict().select(ID, F.col("later_verdict").alias("flag"))


def hearing_signal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine stored signal flags per anchor."""
    return _run(spark, data_dir).fact_flags


def _fingerprint(run: HearingRun) -> DataFrame:
    return run.fact_flags.select(
        ID, flags01(FLAG_COLUMNS).alias("flags01"), signal_hash(FLAG_COLUMNS).alias("hash_condicoes_sinal")
    )


def signal_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine flags as '1'/'0' text and the MD5 of their 't'/'f' form."""
    return _fingerprint(_run(spark, data_dir))


# ---- classification -----------------------------------------------------------------
def classify_hearings_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published v2 outcomes with rule and deadline; the result table is written and reread."""
    pub = _run(spark, data_dir).published_v2
    return materialize(pub, fresh_path(spark, "audiencias_v2"))


def classify_hearings_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """v1 outcomes: Efetiva when a closing signal lands within five calendar days."""
    return _run(spark, data_dir).published_v1


def held_back_hearings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors not yet labelled: no deadline within the horizon, or window still open."""
    return _run(spark, data_dir).held_back


def una_verdict_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative rules: a UNA with no successor but verdict evidence is Efetiva (rule 3e)."""
    return _run(spark, data_dir, una_verdict_rule=True).published_v2.select(ID, "status", "regra")


def booked_exam_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative run: any exam booked in the window counts as a measure."""
    return _run(spark, data_dir, exam_mode="booked").published_v2.select(ID, "status", "regra")


def explained_fact(spark: SparkSession, data_dir: str, version: str = "2.0") -> DataFrame:
    """Explainable fact row per published hearing: category, rite, rule, outcome, evidence count."""
    run = _run(spark, data_dir)
    d = run.decided.where(run.closed).select("*", *hp.fact_flag_columns())
    n = sum(F.col(f).cast("int") for f in FLAG_COLUMNS)
    _, modality = split_modality_cols("ds_tipo_audiencia")
    return d.select(
        ID, "id_tipo_audiencia", "categoria", modality.alias("modalidade"), "regra", "status", "limite_3du",
        n.cast("int").alias("n_sinais"), F.lit(version).alias("versao_regra"), F.lit(run.p.as_of).alias("dta_ref"),
    )


def deciding_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each published hearing the booking, document, event or exam that decided its rule, and its rite."""
    return evidence.deciding_evidence(_run(spark, data_dir))


def immediate_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each eligible hearing's case got between the start and two hours after the end."""
    return evidence.immediate_outcome(_run(spark, data_dir), margin_hours=2)


def materialize_result(spark: SparkSession, data_dir: str, name: str = "v2") -> DataFrame:
    """Save a named classification result and return the saved copy."""
    run = _run(spark, data_dir)
    res = run.published_v2 if name == "v2" else run.published_v1
    saved = materialize(res.select(ID, "status"), fresh_path(spark, f"resultado_{name}"), name)
    return saved.select("resultado", ID, "status")
