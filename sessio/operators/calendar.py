"""Business-day calendar: holiday expansion, scoped non-business days, n-th business day.

Holiday rules are a small, fixed-size table. Dated rules expand into their
days; yearly rules (NULL year) expand once into month-days of a leap reference
year and are matched to calendar days by an equi-join on the month-day, so no
list of years is needed and no rule is crossed with a calendar. The n-th
business day is computed once per distinct (court, start day), never per
hearing: a running count of business days per court turns "the third business
day after d" into an equi-join on (court, count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.expressions import date_from_parts, flag_true

SCOPE = ("id_orgao_julgador", "id_estado", "id_municipio")
# Reference leap year for yearly month-day expansion.
_REF_YEAR = 2000


def normalize_holiday_flags(rules: DataFrame) -> DataFrame:
    """Holiday rules with their mixed flag texts read as booleans.

    ``in_ativo`` and ``in_suspende_prazo`` accept 'S' or 'true';
    ``in_suspende_audiencia`` accepts only 'S'. Anything else, NULL included,
    is false.
    """
    return rules.select(
        "dt_dia", "dt_mes", "dt_ano", *SCOPE,
        flag_true("in_ativo").alias("ativo"),
        flag_true("in_suspende_prazo").alias("suspende_prazo"),
        flag_true("in_suspende_audiencia", ("S",)).alias("suspende_audiencia"),
    )


def applicable_rules(rules: DataFrame) -> DataFrame:
    """Active rules that suspend deadlines or hearings."""
    return rules.where(
        flag_true("in_ativo")
        & (flag_true("in_suspende_prazo") | flag_true("in_suspende_audiencia", ("S",)))
    )


def holiday_counts(rules: DataFrame) -> DataFrame:
    """Active deadline-suspending rules per year (rules, not days); NULL year is its own group."""
    return (
        rules.where(flag_true("in_suspende_prazo") & flag_true("in_ativo"))
        .groupBy("dt_ano")
        .agg(F.count(F.lit(1)).alias("n_rules"))
    )


def _end_parts(year: Column) -> Column:
    return date_from_parts(
        year, F.coalesce(F.col("dt_mes_final"), F.col("dt_mes")), F.coalesce(F.col("dt_dia_final"), F.col("dt_dia"))
    )


def dated_holiday_days(rules: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(dia, scope) for rules with a year: start through end inclusive, clipped to [first, last].

    A missing end part takes its start part; an invalid or reversed range
    covers nothing.
    """
    r = rules.where(F.col("dt_ano").isNotNull()).select(
        *SCOPE,
        date_from_parts(F.col("dt_ano"), F.col("dt_mes"), F.col("dt_dia")).alias("s"),
        _end_parts(F.coalesce(F.col("dt_ano_final"), F.col("dt_ano"))).alias("e"),
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    r = r.select(
        *SCOPE,
        F.greatest(F.col("s"), F.lit(first)).alias("s"),
        F.least(F.col("e"), F.lit(last)).alias("e"),
    ).where(F.col("s") <= F.col("e"))
    return r.select(F.explode(F.sequence("s", "e")).alias("dia"), *SCOPE)


def yearly_holiday_monthdays(rules: DataFrame, wrap_new_year: bool = False) -> DataFrame:
    """(md 'MM-dd', needs_leap, scope) covered every year by rules without a year.

    Start and end take the tested day's year. A range whose end falls before
    its start covers nothing, unless ``wrap_new_year`` is set, in which case it
    covers start..31 Dec and 1 Jan..end. A rule touching 29 February needs a
    leap year, since in any other year that date does not exist.
    """
    y = F.lit(_REF_YEAR)
    r = rules.where(F.col("dt_ano").isNull()).select(
        *SCOPE,
        date_from_parts(y, F.col("dt_mes"), F.col("dt_dia")).alias("s"),
        _end_parts(y).alias("e"),
        (
            ((F.col("dt_mes") == 2) & (F.col("dt_dia") == 29))
            | (
                (F.coalesce(F.col("dt_mes_final"), F.col("dt_mes")) == 2)
                & (F.coalesce(F.col("dt_dia_final"), F.col("dt_dia")) == 29)
            )
        ).alias("needs_leap"),
    ).where(F.col("s").isNotNull() & F.col("e").isNotNull())
    one = F.array(F.struct(F.col("s").alias("a"), F.col("e").alias("b")))
    if wrap_new_year:
        two = F.array(
            F.struct(F.col("s").alias("a"), F.lit(dt.date(_REF_YEAR, 12, 31)).alias("b")),
            F.struct(F.lit(dt.date(_REF_YEAR, 1, 1)).alias("a"), F.col("e").alias("b")),
        )
        ranges = F.when(F.col("s") <= F.col("e"), one).otherwise(two)
    else:
        ranges = F.when(F.col("s") <= F.col("e"), one)
    r = r.select(*SCOPE, "needs_leap", F.explode(ranges).alias("rg"))
    r = r.select(*SCOPE, "needs_leap", F.explode(F.sequence("rg.a", "rg.b")).alias("d"))
    return r.select(F.date_format("d", "MM-dd").alias("md"), "needs_leap", *SCOPE)


def _is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def holiday_coverage(
    rules: DataFrame, first: dt.date, last: dt.date, wrap_new_year: bool = False, distinct: bool = True
) -> DataFrame:
    """(dia, scope) for every applicable rule covering a day in [first, last].

    Dated rules explode their own (clipped) range; yearly rules are matched to
    the days of the span by month-day. Both inputs are bounded by the fixed
    rule table and the span, so the result is small and broadcastable. With
    ``distinct`` false, a day covered by several rules may repeat (enough for
    anti-joins).
    """
    rules = applicable_rules(rules)
    dated = dated_holiday_days(rules, first, last)
    days = day_range(rules.sparkSession, first, last)
    yearly = (
        days.withColumn("md", F.date_format("dia", "MM-dd"))
        .join(F.broadcast(yearly_holiday_monthdays(rules, wrap_new_year)), "md")
        .where(~F.col("needs_leap") | _is_leap(F.year("dia")))
        .select("dia", *SCOPE)
    )
    cov = dated.unionByName(yearly)
    return cov.distinct() if distinct else cov


def day_range(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per calendar day from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia"))


def expand_holidays(rules: DataFrame, first_year: int, last_year: int, wrap_new_year: bool = False) -> DataFrame:
    """Distinct (dia, scope) suspended by an applicable rule within the given years."""
    return holiday_coverage(rules, dt.date(first_year, 1, 1), dt.date(last_year, 12, 31), wrap_new_year).select(
        "dia", *SCOPE
    )


def court_scopes(rooms: DataFrame) -> DataFrame:
    """Courts with their municipality (every room of a court shares them)."""
    return rooms.groupBy("id_orgao_julgador").agg(
        F.first(F.trim("ds_orgao_julgador"), ignorenulls=True).alias("ds_orgao_julgador"),
        F.first("id_municipio", ignorenulls=True).alias("id_municipio"),
    )


def business_days(
    spine: DataFrame, rules: DataFrame, first: dt.date, last: dt.date, state: int = codes.DEFAULT_STATE,
    wrap_new_year: bool = False,
) -> DataFrame:
    """The business days of a (id_orgao_julgador, court_municipio, dia) spine.

    A day is not a business day on Saturday, Sunday, or when an applicable rule
    covers it with court, state and municipality scopes that each are NULL or
    match (a court with no municipality gets no municipal holiday). The three
    scope shapes become three equi anti-joins against the holiday coverage,
    which is bounded by the fixed rule table times the calendar span and is
    broadcast; no rule is crossed with courts and the spine is never shuffled
    for it.
    """
    cov = holiday_coverage(rules, first, last, wrap_new_year, distinct=False).where(
        F.col("id_estado").isNull() | (F.col("id_estado") == state)
    )
    by_court = F.broadcast(
        cov.where(F.col("id_orgao_julgador").isNotNull()).select(
            F.col("id_orgao_julgador").alias("h_org"), F.col("id_municipio").alias("h_muni"), F.col("dia").alias("h_dia")
        )
    )
    by_muni = F.broadcast(
        cov.where(F.col("id_orgao_julgador").isNull() & F.col("id_municipio").isNotNull()).select(
            F.col("id_municipio").alias("court_municipio"), "dia"
        )
    )
    everywhere = F.broadcast(cov.where(F.col("id_orgao_julgador").isNull() & F.col("id_municipio").isNull()).select("dia"))
    weekdays = spine.where(~F.dayofweek("dia").isin(1, 7))
    court_hit = (
        (F.col("h_org") == F.col("id_orgao_julgador"))
        & (F.col("h_dia") == F.col("dia"))
        & (F.col("h_muni").isNull() | (F.col("h_muni") == F.col("court_municipio")))
    )
    return (
        weekdays.join(by_court, court_hit, "left_anti")
        .join(by_muni, ["court_municipio", "dia"], "left_anti")
        .join(everywhere, "dia", "left_anti")
        .select("id_orgao_julgador", "court_municipio", "dia")
    )


def scoped_calendar(
    rooms: DataFrame, rules: DataFrame, first: dt.date, last: dt.date, state: int = codes.DEFAULT_STATE
) -> DataFrame:
    """Per court, its non-business days (weekends and applicable holidays) in [first, last]."""
    courts = court_scopes(rooms)
    spine = courts.select(
        "id_orgao_julgador", F.col("id_municipio").alias("court_municipio"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("dia"),
    )
    biz = business_days(spine, rules, first, last, state)
    return spine.join(biz, ["id_orgao_julgador", "dia"], "left_anti").select("id_orgao_julgador", "dia")


def weekday_spine(anchors: DataFrame, day_col: str, horizon: int = 60) -> DataFrame:
    """Anchors × the weekdays d+1 … d+horizon (no holidays removed)."""
    d = F.col(day_col)
    out = anchors.withColumn("dia", F.explode(F.sequence(F.date_add(d, 1), F.date_add(d, horizon))))
    return out.where(~F.dayofweek("dia").isin(1, 7))


def nth_business_day(
    pairs: DataFrame,
    rules: DataFrame,
    n: int = 3,
    horizon: int = 60,
    state: int = codes.DEFAULT_STATE,
    wrap_new_year: bool = False,
) -> DataFrame:
    """For distinct (id_orgao_julgador, id_municipio, d): the n-th business day strictly after d.

    The court and municipality are those of the hearing's room. Returns
    (id_orgao_julgador, id_municipio, d, limite) with ``limite`` NULL when
    fewer than n business days fall in d+1 … d+horizon.

    Each business day first learns the business day n-1 places later (a
    ``lead``); each start day then takes that value from the nearest business
    day strictly after it (a running ``last`` over the scope sorted by day,
    descending). Both are single sorted passes per calendar scope, whose size
    is courts × calendar span, independent of the number of hearings. Only
    the calendar's first and last day reach the driver.
    """
    scope = ["id_orgao_julgador", "court_municipio"]
    pairs = pairs.select("id_orgao_julgador", F.col("id_municipio").alias("court_municipio"), "d").distinct()
    bounds = pairs.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    spark = pairs.sparkSession
    out_schema = "id_orgao_julgador bigint, id_municipio bigint, d date, limite date"
    if bounds["lo"] is None:
        return spark.createDataFrame([], out_schema)
    first, last = bounds["lo"], bounds["hi"] + dt.timedelta(days=horizon)
    # One contiguous day range per scope, from its first start day to its last
    # plus the horizon: bounded by courts × calendar span, not by hearings.
    spine = (
        pairs.groupBy(*scope)
        .agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
        .select(*scope, F.explode(F.sequence("lo", F.date_add("hi", horizon))).alias("dia"))
    )
    biz = business_days(spine, rules, first, last, state, wrap_new_year)
    ahead = Window.partitionBy(*scope).orderBy("dia")
    biz = biz.select(*scope, "dia", F.struct(F.lead("dia", n - 1).over(ahead).alias("nth")).alias("rec"))
    marks = biz.select(*scope, "dia", F.lit(1).alias("is_biz"), "rec").unionByName(
        pairs.select(*scope, F.col("d").alias("dia"), F.lit(0).alias("is_biz"), F.lit(None).cast(biz.schema["rec"].dataType).alias("rec"))
    )
    later_first = (
        Window.partitionBy(*scope)
        .orderBy(F.col("dia").desc(), F.col("is_biz"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = marks.withColumn("nxt", F.last("rec", ignorenulls=True).over(later_first)).where(F.col("is_biz") == 0)
    limit = F.col("nxt.nth")
    return found.select(
        "id_orgao_julgador",
        F.col("court_municipio").alias("id_municipio"),
        F.col("dia").alias("d"),
        F.when(limit <= F.date_add("dia", horizon), limit).alias("limite"),
    )


def calendar_gaps(
    rooms: DataFrame, rules: DataFrame, first: dt.date, last: dt.date, n: int = 3, horizon: int = 60, state: int = codes.DEFAULT_STATE
) -> DataFrame:
    """Stretches of start days from which a court finds fewer than ``n`` business days within ``horizon`` days.

    A court is an (id_orgao_julgador, id_municipio) of ``rooms``. Result: the court, inicio and fim of each
    unbroken stretch in [first, last], qtd_dias, and menor_qtd_dias_uteis, the fewest business days found.
    """
    until = last + dt.timedelta(days=horizon)
    courts = rooms.select("id_orgao_julgador", F.col("id_municipio").alias("court_municipio")).distinct()
    spine = courts.withColumn("dia", F.explode(F.sequence(F.lit(first), F.lit(until))))
    open_days = business_days(spine, rules, first, until, state)
    days = spine.withColumn("open", F.lit(0)).unionByName(open_days.withColumn("open", F.lit(1)))
    days = days.groupBy("id_orgao_julgador", "court_municipio", "dia").agg(F.max("open").alias("open"))
    by_day = Window.partitionBy("id_orgao_julgador", "court_municipio").orderBy("dia")
    found = days.withColumn("found", F.coalesce(F.sum("open").over(by_day.rowsBetween(1, horizon)), F.lit(0)))
    gaps = found.where((F.col("found") < n) & (F.col("dia") <= F.lit(last)))
    # Days that follow each other keep the same distance to their number.
    gaps = gaps.withColumn("stretch", F.date_sub("dia", F.row_number().over(by_day)))
    return gaps.groupBy("id_orgao_julgador", F.col("court_municipio").alias("id_municipio"), "stretch").agg(
        F.min("dia").alias("inicio"), F.max("dia").alias("fim"), F.count("*").cast("int").alias("qtd_dias"),
        F.min("found").cast("int").alias("menor_qtd_dias_uteis"),
    ).drop("stretch")
