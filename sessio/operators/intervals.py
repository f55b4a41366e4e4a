"""Stretches of days that a set of day ranges leaves open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered(spans: DataFrame, by: str, first: str, last: str) -> DataFrame:
    """Per ``by`` the stretches of days between its first and last covered day that no span covers.

    A span covers the days ``first`` to ``last``; spans that end before they begin, or lack an end, cover none.
    They may be nested, overlap, repeat or adjoin. One pass in order of ``first`` keeps the latest day covered so
    far: a span that begins after the day that follows it leaves a gap. Returns ``by``, inicio, fim and qtd_dias.
    """
    so_far = F.max(last).over(Window.partitionBy(by).orderBy(first, last).rowsBetween(Window.unboundedPreceding, -1))
    gaps = spans.where(F.col(first) <= F.col(last)).withColumn("_so_far", so_far).where(F.col(first) > F.date_add("_so_far", 1))
    return gaps.select(by, F.date_add("_so_far", 1).alias("inicio"), F.date_sub(first, 1).alias("fim"), (F.date_diff(first, F.col("_so_far")) - 1).alias("qtd_dias"))
