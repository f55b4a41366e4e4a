"""Hearing outcome classification: population, deadline, evidence, ordered rules.

A held hearing is *Efetiva* (effective) or *Adiada* (postponed) depending on
what its case did next: the next booking, and the evidence recorded between
the hearing day and its third business day ``L``.

Plan shape (one per run):

1. Population: held hearings of the evaluated types, filtered at the scan
   (status, type, start after the watermark day, end by ``as_of`` minus a
   margin), enriched by broadcast joins to the fixed-size lookups and one
   shuffle join to the cases.
2. Deadline ``L``: computed once per distinct (court, day) by
   :func:`~sessio.operators.calendar.nth_business_day` and joined back.
3. Evidence: every source that the asked signals need is read once, filtered to
   the codes that matter and reduced to (case, day, kind) before the single
   equi-join on (case, day) with the anchors' window days; the next booking
   comes from a forward as-of join.
4. Rules: one ``CASE WHEN`` chain, first match wins, returning (rule, outcome).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import (
    as_ntz,
    category,
    flag_true,
    ilike_any_prefix,
    lit_date,
    plus_seconds,
    split_modality_cols,
)
from ..operators.calendar import court_scopes, nth_business_day
from ..operators.rules import Rule, apply_rules, v2_rules
from ..operators.temporal import TimeWindow, all_after, evidence_by_day, first_after, window_flags, with_window_flags
from ..sources.schemas import FLAG_COLUMNS
from ..sources.storage import checkpoint_table
from ..sources.tables import Sources

ID = "id_processo_audiencia"
CASE = "id_processo_trf"

# The published v2 result stated directly in SQL (DuckDB dialect, default
# parameters), kept beside this module as an independent check of the plan.
CLASSIFY_HEARINGS_V2_SQL = files(__package__).joinpath("classify_hearings_v2.sql").read_text(encoding="utf-8")


@dataclass(frozen=True)
class RunParams:
    """Parameters of one classification run.

    ``watermark``: hearings must start on a day after it (date or instant).
    ``as_of``: the run date; replaces "today" everywhere.
    ``exam_mode``: 'open' counts only exams still open with a valid deadline
    (status read as it is now); 'booked' counts any exam booked in the window.
    ``count_473``: whether settlement code 473 counts as verdict evidence in
    the extra UNA rule of the alternative rule set. ``calendar``: source table
    of the holiday rules.
    """

    watermark: dt.date | dt.datetime = dt.date(2000, 1, 1)
    as_of: dt.date = dt.date(2026, 1, 10)
    n_business: int = 3
    horizon: int = 60
    state: int = codes.DEFAULT_STATE
    wrap_new_year: bool = False
    exam_mode: str = "open"
    una_verdict_rule: bool = False
    count_473: bool = True
    calendar: str = "holiday_rules"
    rules: tuple[Rule, ...] = field(default_factory=v2_rules)

    def with_(self, **kw) -> RunParams:
        return replace(self, **kw)


def _start_after_watermark(watermark: dt.date | dt.datetime) -> Column:
    """``dt_inicio`` on a day after the watermark's day, as a bare column bound (pushdown)."""
    wm_day = watermark.date() if isinstance(watermark, dt.datetime) else watermark
    first = dt.datetime.combine(wm_day + dt.timedelta(days=1), dt.time())
    return F.col("dt_inicio") >= F.lit(first).cast("timestamp_ntz")


def _ended_by(as_of: dt.date, margin_days: int) -> Column:
    """End date on or before ``as_of - margin_days`` (NULL end excluded)."""
    bound = dt.datetime.combine(as_of - dt.timedelta(days=margin_days - 1), dt.time())
    return F.col("dt_fim") < F.lit(bound).cast("timestamp_ntz")


def categorize_types(hearings: DataFrame) -> DataFrame:
    """Every hearing with its rule category (NULL outside every rule)."""
    return hearings.select(ID, "id_tipo_audiencia", category("id_tipo_audiencia").alias("categoria"))


def split_modality(src: Sources) -> DataFrame:
    """Hearing type labels without the videoconference suffix, with the modality."""
    label, modality = split_modality_cols("descricao")
    return src.lookup_domain("tipo_audiencia").select("id", label.alias("tipo_audiencia"), modality.alias("modalidade"))


def court_municipality(src: Sources) -> DataFrame:
    """Each court with its trimmed name and municipality (NULL where the address chain breaks)."""
    return court_scopes(src.rooms)


def enrich_hearings(src: Sources, hearings: DataFrame | None = None, active_case_only: bool = True) -> DataFrame:
    """Attach case, court, municipality, judge, type, class and phase labels.

    Inner joins: a hearing with no known type, case, room, judge, class or
    active phase is dropped. The court comes from the room. Lookups and rooms are
    fixed-size and broadcast; Spark joins staff by its size, and the case table,
    which grows with the data, by a shuffle on the case id.
    """
    h = src.hearings if hearings is None else hearings
    types = src.lookup_domain("tipo_audiencia").select(
        F.col("id").alias("id_tipo_audiencia"), F.col("descricao").alias("ds_tipo_audiencia")
    )
    rooms = F.broadcast(src.rooms.select("id_sala_fisica", "id_orgao_julgador", "id_municipio"))
    judges = src.staff.select(F.col("id_usuario").alias("id_pessoa_realizador"), F.col("ds_nome").alias("magistrado"))
    classes = src.lookup_domain("classe_judicial").select(
        F.col("id").alias("id_classe_judicial"), F.col("descricao").alias("ds_classe_judicial")
    )
    phases = (
        src.lookup_domain("agrupamento_fase")
        .where(F.col("in_ativo") == "S")
        .select(F.col("id").alias("id_agrupamento_fase"), F.col("descricao").alias("fase"))
    )
    cases = src.cases.select(
        F.col("id_processo").alias(CASE), "nr_processo", "id_agrupamento_fase", "id_classe_judicial", "cd_processo_status"
    )
    if active_case_only:
        cases = cases.where(F.col("cd_processo_status") == codes.CASE_DISTRIBUTED)
    out = (
        h.join(types, "id_tipo_audiencia")
        .join(rooms, "id_sala_fisica")
        .join(judges, "id_pessoa_realizador")
        .join(cases, CASE)
        .join(classes, "id_classe_judicial")
        .join(phases, "id_agrupamento_fase")
    )
    return out.withColumn("id_processo", F.col(CASE))


#: Window of docket events, documents and exams, and window of bookings, by the anchors' columns.
RECORDED = TimeWindow("w_lo", "w_hi")
BOOKED = TimeWindow("b_lo", "b_hi", lo_strict=True)
#: Each signal of a window: the kinds of evidence that raise it, and the window.
WINDOW_SIGNALS = {
    "jurisdiction": (("jur",), RECORDED),
    "doc": (("doc",), RECORDED),
    "exam": (("exam",), RECORDED),
    "closing": (("closing_bk",), BOOKED),
    "judg_event": (("verdict", "verdict473"), RECORDED),
    "judg_event_no473": (("verdict",), RECORDED),
    "judg_booking": (("judg_bk",), BOOKED),
}
#: Docket event codes of each kind of evidence.
DOCKET_KINDS = {
    "jur": codes.JURISDICTION_EVENTS,
    "verdict473": (codes.SETTLEMENT_DOUBT,),
    "verdict": tuple(
        c for c in (*codes.VERDICT_MERITS, *codes.VERDICT_NO_MERITS, codes.SENT_FOR_VERDICT) if c != codes.SETTLEMENT_DOUBT
    ),
}
#: Hearing types whose booking is evidence.
BOOKING_KINDS = {"closing_bk": codes.ENCERRAMENTO, "judg_bk": codes.JUDGMENT_BOOKING_TYPES}

#: Days before the run date by which a hearing must have ended.
V1_MARGIN, V2_MARGIN = 6, 4

ENRICHED_COLUMNS = (
    ID, "id_processo", "nr_processo", "id_orgao_julgador", "id_municipio", "ds_tipo_audiencia",
    "ds_classe_judicial", "fase", "magistrado", "cd_processo_status",
)
ELIGIBLE_COLUMNS = (ID, CASE, "id_tipo_audiencia", "dt_inicio", "dt_fim")
POPULATION_COLUMNS = (
    ID, CASE, "id_tipo_audiencia", "id_sala_fisica", "dt_inicio", "dt_fim", "id_processo", "nr_processo",
    "id_orgao_julgador", "id_municipio", "ds_tipo_audiencia", "ds_classe_judicial", "magistrado", "fase",
)


def _says_verdict() -> Column:
    return F.coalesce(F.col("ds_texto_final_externo").ilike(f"%{codes.SENT_FOR_VERDICT_TEXT}%"), F.lit(False))


def _kind_of(column: str, kinds: dict[str, tuple[int, ...]]) -> Column:
    return F.coalesce(*[F.when(F.col(column).isin(*values), kind) for kind, values in kinds.items()])


def verdict_events(events: DataFrame) -> DataFrame:
    """Distinct docket events marking a verdict (with or without merits) or a case sent for verdict."""
    merits = F.col("id_evento").isin(*codes.VERDICT_MERITS)
    no_merits = F.col("id_evento").isin(*codes.VERDICT_NO_MERITS)
    sent = (F.col("id_evento") == codes.SENT_FOR_VERDICT) & _says_verdict()
    kind = F.when(merits, "merito").when(no_merits, "sem_merito").when(sent, "conclusos")
    return (
        events.where(merits | no_merits | sent)
        .select("id_processo", "dt_atualizacao", "id_evento", kind.alias("kind"))
        .distinct()
    )


def follow_up_documents(src: Sources) -> DataFrame:
    """Issued documents whose type label starts with a follow-up prefix (inactive types count)."""
    types = src.lookup_domain("tipo_documento").where(ilike_any_prefix("descricao", codes.FOLLOW_UP_PREFIXES))
    return src.issued_documents.join(
        types.select(F.col("id").alias("id_tipo_processo_documento"), F.col("descricao").alias("ds_tipo_processo_documento")),
        "id_tipo_processo_documento",
    ).select("id_processo_expediente", CASE, "dt_criacao_expediente", "ds_tipo_processo_documento")


def open_exams(src: Sources, as_of: dt.date | None, exams: DataFrame | None = None) -> DataFrame:
    """Expert exams (all, or ``exams``) still open whose latest party deadline is valid at ``as_of`` (None: any).

    Open status (exact codes), deadline at or after ``as_of`` minus one day,
    deadline document issued by the exam unit, and an expert holding a primary
    identity document. Status and deadline are read as they are now.
    """
    deadlines = src.party_deadlines
    if as_of:
        deadline_from = dt.datetime.combine(as_of - dt.timedelta(days=1), dt.time())
        deadlines = deadlines.where(F.col("dt_prazo_legal_parte") >= F.lit(deadline_from).cast("timestamp_ntz"))
    deadlines = deadlines.select(
        F.col("id_processo_parte_expediente").alias("id_proc_parte_exp_ultimo"), "id_processo_expediente", "dt_prazo_legal_parte"
    )
    docs = src.issued_documents.where(F.col("ds_origem_expediente") == codes.EXAM_ORIGIN).select("id_processo_expediente")
    experts = src.person_documents.where(F.col("in_principal") == "S").select(F.col("id_pessoa").alias("id_pessoa_perito"))
    exams = src.expert_exams if exams is None else exams
    return (
        exams.where(F.col("cd_status_pericia").isin(*codes.OPEN_EXAM_STATUS))
        .join(deadlines, "id_proc_parte_exp_ultimo")
        .join(docs, "id_processo_expediente", "left_semi")
        .join(experts, "id_pessoa_perito", "left_semi")
        .select(CASE, "dt_marcacao", "dt_prazo_legal_parte", "id_proc_parte_exp_ultimo")
    )


class HearingRun:
    """All DataFrames of one classification run, built lazily and shared.

    Each property is a lazy plan; jobs pick the pieces they need and Spark
    evaluates only those.
    """

    def __init__(self, src: Sources, params: RunParams | None = None, anchor_ids: DataFrame | None = None):
        self.src = src
        self.p = params or RunParams()
        self.anchor_ids = anchor_ids

    # ---- population -------------------------------------------------------
    def _held(self, types_filter: Column, margin_days: int, only: DataFrame | None = None) -> DataFrame:
        h = self.src.hearings.where(
            (F.col("cd_status_audiencia") == codes.HELD)
            & types_filter
            & _start_after_watermark(self.p.watermark)
            & _ended_by(self.p.as_of, margin_days)
        )
        return enrich_hearings(self.src, h if only is None else h.join(only.select(ID), ID, "left_semi"))

    @cached_property
    def eligible_v2(self) -> DataFrame:
        """Held hearings of the evaluated types, enriched, ended by ``as_of - 4``.

        With ``anchor_ids`` (e.g. one streaming micro-batch) only those hearings
        are anchors; the whole history of their cases still serves as evidence.
        """
        return self._held(F.col("id_tipo_audiencia").isin(*codes.V2_EVALUATED_TYPES), V2_MARGIN, self.anchor_ids)

    @cached_property
    def eligible_v1(self) -> DataFrame:
        """Held hearings of any known type but 4, enriched, ended by ``as_of - 6``."""
        return self._held(F.col("id_tipo_audiencia") != codes.V1_EXCLUDED_TYPE, V1_MARGIN)

    @cached_property
    def population(self) -> DataFrame:
        """The v2 population written once to the shared work folder.

        Every branch of the run (deadline, windows, successor, later verdict)
        reads this copy instead of re-deriving it from the hearing and case
        tables; it also cuts the lineage.
        """
        return checkpoint_table(self.eligible_v2.select(*POPULATION_COLUMNS), "population-v2")

    def variant(self, **params) -> HearingRun:
        """A run with other rule parameters over the same saved population and windows."""
        other = HearingRun(self.src, self.p.with_(**params), self.anchor_ids)
        other.population, other.anchors = self.population, self.anchors
        return other

    def as_of(self, day: dt.date) -> HearingRun:
        """The same run at an earlier date, over the signals of this one, which should be written tables.

        An earlier population is the part of the later one that had ended by then. Of the signals only open
        exams depend on the run date, and they are read anew.
        """
        if day == self.p.as_of:
            return self
        if day > self.p.as_of:
            raise ValueError("a run has no hearings that ended after its date")
        other = HearingRun(self.src, self.p.with_(as_of=day), self.anchor_ids)
        other.population = self.population.where(_ended_by(day, V2_MARGIN))
        other.anchors = self.signals.where(_ended_by(day, V2_MARGIN)).drop("exam", "measure")
        other.signals = other._with_signals("exam").withColumn("measure", F.col("doc") | F.col("exam"))
        other.signals_v1 = self.signals_v1.where(_ended_by(day, V1_MARGIN))
        return other

    # ---- deadline ----------------------------------------------------------
    @cached_property
    def deadlines(self) -> DataFrame:
        """(id, id_orgao_julgador, limite_3du) for every v2 anchor."""
        return self.anchors.select(ID, "id_orgao_julgador", "limite_3du")

    @cached_property
    def anchors(self) -> DataFrame:
        """v2 anchors with their deadline and windows: W = [d, L 23:59:59], B = (t, L 00:00].

        Deadlines are found for each court, municipality and day, and join the hearings once.
        """
        a = self.population.withColumn("_d", F.to_date("dt_inicio"))
        days = nth_business_day(
            a.select(ID, "id_orgao_julgador", "id_municipio", F.col("_d").alias("d")), self.src.table(self.p.calendar),
            n=self.p.n_business, horizon=self.p.horizon, state=self.p.state, wrap_new_year=self.p.wrap_new_year,
        ).select(
            F.col("id_orgao_julgador").alias("l_org"), F.col("id_municipio").alias("l_muni"),
            F.col("d").alias("l_d"), F.col("limite").alias("limite_3du"),
        )
        on = (
            (F.col("id_orgao_julgador") == F.col("l_org"))
            & F.col("id_municipio").eqNullSafe(F.col("l_muni"))
            & (F.col("_d") == F.col("l_d"))
        )
        lim = as_ntz(F.col("limite_3du"))
        return a.join(days, on, "left").select(
            *self.population.columns, "limite_3du",
            as_ntz(F.col("_d")).alias("w_lo"),
            plus_seconds(lim, 86_399).alias("w_hi"),
            F.col("dt_inicio").alias("b_lo"),
            lim.alias("b_hi"),
        )

    # ---- evidence ----------------------------------------------------------
    def _of_cases(self, rows: DataFrame, case: str = CASE) -> DataFrame:
        """``rows`` of the anchors' cases if only some hearings are anchors, else all.

        The cases of a few anchors are few, so this cuts the history at its scan, before any shuffle.
        """
        if self.anchor_ids is None:
            return rows
        return rows.join(self.population.select(F.col(CASE).alias(case)).distinct(), case, "left_semi")

    def _bookings(self) -> DataFrame:
        return self._of_cases(self.src.hearings.where(F.col("dt_marcacao").isNotNull()))

    def docket_days(self, kinds: Iterable[str]) -> DataFrame:
        """Docket evidence of these kinds by case and day, from one scan of their event codes."""
        wanted = {kind: values for kind, values in DOCKET_KINDS.items() if kind in kinds}
        events = self.src.docket_events.where(F.col("id_evento").isin(*[c for values in wanted.values() for c in values]))
        if "verdict" in wanted:
            events = events.where((F.col("id_evento") != codes.SENT_FOR_VERDICT) | _says_verdict())
        rows = self._of_cases(events, "id_processo").select(
            F.col("id_processo").alias(CASE), F.col("dt_atualizacao").alias("ts"), _kind_of("id_evento", wanted).alias("kind")
        )
        return evidence_by_day(rows, CASE, "ts", "kind")

    @cached_property
    def docket(self) -> DataFrame:
        """All docket evidence by case and day, written once: windows and the last verdict both read it."""
        return checkpoint_table(self.docket_days(DOCKET_KINDS), "docket-days")

    def _other_evidence(self, kinds: set[str]) -> list[DataFrame]:
        """(case, ts, kind) rows of documents, exams and bookings, as far as ``kinds`` asks for them."""
        parts = []
        if "doc" in kinds:
            docs = self._of_cases(follow_up_documents(self.src))
            parts.append(docs.select(CASE, F.col("dt_criacao_expediente").alias("ts"), F.lit("doc").alias("kind")))
        if "exam" in kinds:
            exams = self._of_cases(self.src.expert_exams)
            exams = exams if self.p.exam_mode == "booked" else open_exams(self.src, self.p.as_of, exams)
            parts.append(exams.select(CASE, F.col("dt_marcacao").alias("ts"), F.lit("exam").alias("kind")))
        wanted = {kind: types for kind, types in BOOKING_KINDS.items() if kind in kinds}
        if wanted:
            booked = self._bookings().where(F.col("id_tipo_audiencia").isin(*[t for types in wanted.values() for t in types]))
            parts.append(booked.select(CASE, F.col("dt_marcacao").alias("ts"), _kind_of("id_tipo_audiencia", wanted).alias("kind")))
        return parts

    def window_signals(self, *names: str) -> DataFrame:
        """Per anchor the named WINDOW_SIGNALS (default: all), reading only the sources they need."""
        names = names or tuple(WINDOW_SIGNALS)
        return self._with_signals(*names).select(ID, *names)

    def _with_signals(self, *names: str, docket: DataFrame | None = None) -> DataFrame:
        """``window_signals`` beside all columns of the anchors.

        ``docket`` is docket evidence by case and day, if it is there already.
        """
        flags = {name: WINDOW_SIGNALS[name] for name in names or WINDOW_SIGNALS}
        kinds = {kind for raised_by, _ in flags.values() for kind in raised_by}
        days = [evidence_by_day(reduce(DataFrame.unionByName, rows), CASE, "ts", "kind")] if (rows := self._other_evidence(kinds)) else []
        if kinds & DOCKET_KINDS.keys():
            days.append(self.docket_days(kinds) if docket is None else docket)
        return with_window_flags(self.anchors, ID, CASE, reduce(DataFrame.unionByName, days), flags)

    def later_verdict(self) -> DataFrame:
        """Per anchor: a verdict event of the case strictly after the start (no upper bound)."""
        return self._with_later_verdict(self.population, self.docket_days(("verdict", "verdict473"))).select(ID, "later_verdict", "later_verdict_no473")

    def _with_later_verdict(self, anchors: DataFrame, docket: DataFrame) -> DataFrame:
        """The anchors with all their columns and whether a verdict came after their start."""
        last = docket.where(F.col("kind") != "jur").groupBy(CASE).agg(
            F.max("last_ts").alias("_last"), F.max(F.when(F.col("kind") == "verdict", F.col("last_ts"))).alias("_last_no473")
        )
        after = lambda name: F.coalesce(F.col(name) > F.col("dt_inicio"), F.lit(False))
        return anchors.join(last, CASE, "left").select(
            *anchors.columns, after("_last").alias("later_verdict"), after("_last_no473").alias("later_verdict_no473")
        )

    @cached_property
    def next_booking_rec(self) -> DataFrame:
        """Per anchor: the first hearing of its case booked strictly after its start, and the count."""
        return first_after(
            self.population, ID, CASE, "dt_inicio", self._bookings(), "dt_marcacao", ID,
            payload=["id_tipo_audiencia"], with_count=True,
        )

    @cached_property
    def next_booking(self) -> DataFrame:
        r = self.next_booking_rec.where(F.col("nxt").isNotNull())
        return r.select(
            ID,
            F.col("nxt.tie").alias("id_proxima"),
            F.col("nxt.id_tipo_audiencia").alias("id_tipo_audiencia_proxima"),
            F.col("nxt.ts").alias("dt_marcacao"),
        )

    @cached_property
    def subsequent_bookings(self) -> DataFrame:
        r = all_after(self.population, ID, CASE, "dt_inicio", self._bookings(), "dt_marcacao", ID, ["id_tipo_audiencia"])
        return r.select(
            ID, F.col("tie").alias("id_posterior"), "id_tipo_audiencia",
            F.col("ets").alias("dt_marcacao"), F.col("ordem").cast("int"),
        )

    # ---- classification ----------------------------------------------------
    @cached_property
    def signals(self) -> DataFrame:
        """Anchors with every signal the rules read, no signal NULL."""
        return self._with_later_verdict(self._combined(self._with_signals(docket=self.docket)), self.docket)

    def _combined(self, windows: DataFrame) -> DataFrame:
        """``windows``, anchors with the signals of all windows, and what follows from them and the next booking."""
        nb = self.next_booking_rec.select(
            ID, F.col("nxt.id_tipo_audiencia").alias("next_type"), F.col("n_after")
        )
        a = windows.join(nb, ID, "left")
        cat = category("id_tipo_audiencia")
        next_cat = category("next_type")
        return a.select(
            "*",
            cat.alias("categoria"),
            next_cat.alias("next_categoria"),
            F.col("next_type").isNotNull().alias("has_next"),
            (F.col("doc") | F.col("exam")).alias("measure"),
            (F.col("judg_event") | F.col("judg_booking")).alias("judgment"),
            (F.col("judg_event_no473") | F.col("judg_booking")).alias("judgment_no473"),
            F.coalesce(next_cat == cat, F.lit(False)).alias("same_category"),
            F.coalesce(next_cat.isin(codes.CAT_INSTRUCAO, codes.CAT_ENCERRAMENTO), F.lit(False)).alias("split"),
        )

    @cached_property
    def fact_flags(self) -> DataFrame:
        """The nine stored flags per anchor."""
        return self._combined(self._with_signals()).select(ID, *fact_flag_columns())

    @cached_property
    def decided(self) -> DataFrame:
        """Every anchor with (regra, status) from the ordered rules."""
        rules = self.p.rules
        if self.p.una_verdict_rule:
            from ..operators.rules import with_una_verdict_rule

            rules = with_una_verdict_rule(rules, self.p.count_473)
        return apply_rules(self.signals, rules, default=("default", codes.ADIADA))

    @cached_property
    def closed(self) -> Column:
        return F.col("limite_3du").isNotNull() & (F.col("limite_3du") < lit_date(self.p.as_of))

    @cached_property
    def published_v2(self) -> DataFrame:
        """The published v2 result: hearings whose window has closed."""
        d = self.decided.where(self.closed)
        label, modality = split_modality_cols("ds_tipo_audiencia")
        return d.select(
            ID, "nr_processo", "id_processo", "id_orgao_julgador",
            F.col("dt_inicio").alias("dt_audiencia"),
            label.alias("tipo_audiencia"), modality.alias("modalidade"),
            "ds_classe_judicial", "magistrado", "status", "fase",
            F.lit(None).cast("date").alias("dt_ult_mov"),
            F.lit(self.p.as_of.isoformat()).alias("dta_ref"),
            "regra", "limite_3du",
        )

    @cached_property
    def scheduled(self) -> DataFrame:
        """Hearings marked for the run date or later, in the form of the published result."""
        today = F.lit(dt.datetime.combine(self.p.as_of, dt.time())).cast("timestamp_ntz")
        booked = self.src.hearings.where((F.col("cd_status_audiencia") == codes.SCHEDULED) & (F.col("dt_inicio") >= today))
        label, modality = split_modality_cols("ds_tipo_audiencia")
        return enrich_hearings(self.src, booked).select(
            ID, "nr_processo", "id_processo", "id_orgao_julgador", F.col("dt_inicio").alias("dt_audiencia"),
            label.alias("tipo_audiencia"), modality.alias("modalidade"), "ds_classe_judicial", "magistrado",
            F.lit(codes.PROGRAMADA).alias("status"), "fase", F.lit(None).cast("date").alias("dt_ult_mov"),
            F.lit(self.p.as_of.isoformat()).alias("dta_ref"),
        )

    @cached_property
    def held_back(self) -> DataFrame:
        """Anchors not labelled yet: deadline beyond the horizon or window still open."""
        return self.deadlines.where(~self.closed).select(
            ID, "limite_3du",
            F.when(F.col("limite_3du").isNull(), "sem_limite").otherwise("janela_aberta").alias("motivo"),
        )

    # ---- v1 -----------------------------------------------------------------
    @cached_property
    def signals_v1(self) -> DataFrame:
        """The v1 population, each hearing with whether a closing signal lands in [d 00:00, d+5 00:00]."""
        e = checkpoint_table(self.eligible_v1.select(*POPULATION_COLUMNS), "population-v1").select(
            "*",
            as_ntz(F.to_date("dt_inicio")).alias("v_lo"),
            as_ntz(F.date_add(F.to_date("dt_inicio"), 5)).alias("v_hi"),
        )
        catalog = self.src.lookup_domain("evento").select(F.col("id").alias("id_evento"), F.col("descricao").alias("path"))
        ev = self.src.docket_events.join(catalog, "id_evento").where(
            F.coalesce(F.col("ds_texto_final_externo").ilike(codes.V1_TEXT_PATTERN), F.lit(False))
            | F.coalesce(F.col("path").ilike(codes.V1_PATH_PATTERN), F.lit(False))
            | F.col("id_evento").isin(*codes.JURISDICTION_EVENTS)
        ).select(F.col("id_processo").alias(CASE), F.col("dt_atualizacao").alias("ts"), F.lit("ev").alias("kind"))
        bk = self._bookings().where(F.col("id_tipo_audiencia") == codes.JULGAMENTO[0]).select(
            CASE, F.col("dt_marcacao").alias("ts"), F.lit("bk").alias("kind")
        )
        V = TimeWindow("v_lo", "v_hi")
        flags = window_flags(e, ID, CASE, ev.unionByName(bk), {"closing_v1": (["ev", "bk"], V)})
        return e.join(flags, ID)

    @cached_property
    def published_v1(self) -> DataFrame:
        """v1: Efetiva when a closing signal lands within five days."""
        d = self.signals_v1
        label, modality = split_modality_cols("ds_tipo_audiencia")
        return d.select(
            ID, "nr_processo", "id_processo", "id_orgao_julgador",
            F.col("dt_inicio").alias("dt_audiencia"),
            label.alias("tipo_audiencia"), modality.alias("modalidade"),
            "ds_classe_judicial", "magistrado",
            F.when(F.col("closing_v1"), codes.EFETIVA).otherwise(codes.ADIADA).alias("status"),
            "fase",
            F.lit(None).cast("date").alias("dt_ult_mov"),
            F.lit(self.p.as_of.isoformat()).alias("dta_ref"),
        )


def fact_flag_columns() -> list[Column]:
    """The nine stored flags as non-NULL expressions over the signal columns, in storage order."""
    exprs = [
        F.col("jurisdiction"),
        (F.col("categoria") == codes.CAT_INICIAL) & F.col("has_next"),
        F.col("same_category"),
        (F.col("categoria") == codes.CAT_UNA) & F.col("split"),
        F.col("doc"),
        F.col("closing"),
        F.col("judgment"),
        F.col("id_tipo_audiencia") == 8,
        F.col("exam"),
    ]
    return [F.coalesce(e, F.lit(False)).alias(n) for e, n in zip(exprs, FLAG_COLUMNS, strict=True)]
