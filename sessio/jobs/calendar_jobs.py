"""Business-day calendar jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calendar as cal
from ..plans.hearings import ID
from ..sources.tables import Sources
from .classification import _run

FIRST_YEAR, LAST_YEAR = 2024, 2026


def normalize_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday rules with their flag texts read as booleans."""
    return cal.normalize_holiday_flags(Sources(spark, data_dir).holiday_rules)


def holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active deadline-suspending rules per year."""
    return cal.holiday_counts(Sources(spark, data_dir).holiday_rules)


def expand_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspended days per scope for 2024–2026."""
    return cal.expand_holidays(Sources(spark, data_dir).holiday_rules, FIRST_YEAR, LAST_YEAR)


def scoped_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per court, its non-business days in 2024–2026."""
    src = Sources(spark, data_dir)
    return cal.scoped_calendar(src.rooms, src.holiday_rules, dt.date(FIRST_YEAR, 1, 1), dt.date(LAST_YEAR, 12, 31))


def business_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor, the weekdays d+1 … d+60."""
    e = _run(spark, data_dir).eligible_v2.select(ID, F.to_date("dt_inicio").alias("d"))
    return cal.weekday_spine(e, "d").select(ID, "dia")


def third_business_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor, the third business day after its date in its court's calendar."""
    return _run(spark, data_dir).deadlines


def third_business_day_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the third business day, honouring yearly holiday ranges that cross New Year."""
    return _run(spark, data_dir, wrap_new_year=True).deadlines.select(ID, "limite_3du")


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start days in 2024 and 2025 from which a court finds no third business day within sixty days."""
    src = Sources(spark, data_dir)
    return cal.calendar_gaps(src.rooms, src.calendar_rules, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
