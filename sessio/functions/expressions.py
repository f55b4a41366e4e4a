"""Column expressions shared by the jobs: flags, labels, dates and text matching.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import codes

TRUE_TEXTS = ("S", "true")


def flag_true(col: str | Column, accepted: Iterable[str] = TRUE_TEXTS) -> Column:
    """Read a mixed flag text ('S', 'true', 'N', NULL...) as a non-NULL boolean."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string").isin(*accepted), F.lit(False))


def lit_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def as_ntz(date_col: Column) -> Column:
    """A DATE widened to TIMESTAMP_NTZ midnight (no time zone involved)."""
    return date_col.cast("timestamp_ntz")


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def utc_date(ts: Column) -> Column:
    """Calendar date of a zoned timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A DATE from integer parts, NULL when the date does not exist (31 April)."""
    txt = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.try_to_date(txt, "yyyy-MM-dd")


def category(type_col: str | Column) -> Column:
    """Rule category of a hearing type id; NULL for types outside every rule."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for label, ids in codes.CATEGORY_OF_TYPES:
        expr = (F.when(c.isin(*ids), F.lit(label)) if expr is None else expr.when(c.isin(*ids), F.lit(label)))
    return expr


def split_modality_cols(label: str | Column) -> tuple[Column, Column]:
    """(type label without the videoconference suffix, modality)."""
    c = F.col(label) if isinstance(label, str) else label
    stripped = F.replace(c, F.lit(codes.VIDEO_SUFFIX), F.lit(""))
    modality = F.when(F.instr(c, codes.VIDEO_SUFFIX) > 0, F.lit(codes.MODALITY_VIDEO)).otherwise(
        F.lit(codes.MODALITY_IN_PERSON)
    )
    return stripped, modality


def ilike_any_prefix(col: str | Column, prefixes: Iterable[str]) -> Column:
    """Case-insensitive prefix match on any of ``prefixes`` (no accent folding, no trim)."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for p in prefixes:
        term = c.ilike(p.replace("%", "\\%").replace("_", "\\_") + "%")
        out = term if out is None else (out | term)
    return out


def decode(col: str | Column, mapping: Iterable[tuple[str, str]]) -> Column:
    """Exact code → label mapping; unmapped codes give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for code, label in mapping:
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr


def pct_half_up(num: Column, den: Column, scale: int = 2, precision: int = 5) -> Column:
    """100 × num / den of whole numbers (den positive), rounded half up once; NULL when den is 0 or NULL.

    Works on integers throughout, since a decimal quotient is itself already rounded.
    """
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    twice = F.abs(n) * F.lit(200 * 10**scale) + d
    units = F.when(d != 0, (twice - twice % (d * 2)) / (d * 2)) * F.signum(n).cast("int")
    return (units / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def ratio_pct(num: Column, den: Column) -> Column:
    """100 × num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))
