"""Ordered decision rules and signal fingerprints.

A rule set is an immutable tuple of :class:`Rule` values; each condition is a
Spark ``Column`` over named signal columns, so a rule set compiles into a
single ``CASE WHEN`` expression evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes


@dataclass(frozen=True)
class Rule:
    """``rule_id``: label stored with the outcome; ``when``: builds the condition."""

    rule_id: str
    when: Callable[[], Column]
    outcome: str


def apply_rules(df: DataFrame, rules: Sequence[Rule], default: tuple[str, str]) -> DataFrame:
    """Add ``regra`` and ``status``: the first rule whose condition holds wins.

    A NULL condition does not match (as in SQL ``CASE``).
    """
    chain = None
    for r in rules:
        val = F.struct(F.lit(r.rule_id).alias("regra"), F.lit(r.outcome).alias("status"))
        cond = F.coalesce(r.when(), F.lit(False))
        chain = F.when(cond, val) if chain is None else chain.when(cond, val)
    dflt = F.struct(F.lit(default[0]).alias("regra"), F.lit(default[1]).alias("status"))
    decision = dflt if chain is None else chain.otherwise(dflt)
    return df.withColumn("_decision", decision).select(
        "*", F.col("_decision.regra").alias("regra"), F.col("_decision.status").alias("status")
    ).drop("_decision")


def _c(name: str) -> Column:
    return F.col(name)


def _is(cat: str) -> Column:
    return F.coalesce(_c("categoria") == cat, F.lit(False))


E, A = codes.EFETIVA, codes.ADIADA


def v2_rules() -> tuple[Rule, ...]:
    """The v2 rule set, in evaluation order.

    Signals read: jurisdiction, same_category, has_next, later_verdict, split,
    measure (document or exam), closing, judgment, categoria, id_tipo_audiencia.
    """

    def una() -> Column:
        return _is(codes.CAT_UNA)

    def ins() -> Column:
        return _is(codes.CAT_INSTRUCAO)

    return (
        Rule("0", lambda: _c("jurisdiction"), E),
        Rule("1", lambda: _c("same_category"), A),
        Rule("1.5", lambda: _c("id_tipo_audiencia") == 8, E),
        Rule("2", lambda: _is(codes.CAT_INICIAL) & (_c("has_next") | _c("later_verdict")), E),
        Rule("3a", lambda: una() & _c("split") & _c("measure") & _c("closing"), E),
        Rule("3b", lambda: una() & _c("split") & ~_c("measure") & _c("judgment"), E),
        Rule("3c", lambda: una() & _c("split"), A),
        Rule("3d", lambda: una() & _c("has_next"), E),
        Rule("4", lambda: ins() & _c("measure") & _c("closing"), E),
        Rule("4a", lambda: ins() & _c("measure") & _c("judgment"), E),
        Rule("4b", lambda: ins() & ~_c("measure") & _c("judgment"), E),
        Rule("4c", lambda: ins() & ~_c("measure") & _c("closing"), A),
        Rule("4d", lambda: ins() & _c("has_next"), E),
    )


def with_una_verdict_rule(rules: Sequence[Rule], count_473: bool = True) -> tuple[Rule, ...]:
    """Insert rule '3e' after '3d': a UNA with no successor but verdict evidence is Efetiva.

    With ``count_473`` false, settlement code 473 is not verdict evidence for
    this rule only.
    """
    judg, later = ("judgment", "later_verdict") if count_473 else ("judgment_no473", "later_verdict_no473")
    extra = Rule("3e", lambda: _is(codes.CAT_UNA) & ~_c("has_next") & (_c(judg) | _c(later)), E)
    out: list[Rule] = []
    for r in rules:
        out.append(r)
        if r.rule_id == "3d":
            out.append(extra)
    return tuple(out)


def rule_outcomes(rules: Sequence[Rule], default: tuple[str, str]) -> list[tuple[str, str]]:
    """(rule id, fixed outcome) for each rule and the default."""
    return [(r.rule_id, r.outcome) for r in rules] + [default]


def flags01(flags: Sequence[str]) -> Column:
    """The flags as a string of '1' and '0' in the given order."""
    return F.concat(*[F.when(F.col(f), "1").otherwise("0") for f in flags])


def signal_hash(flags: Sequence[str]) -> Column:
    """Lower-case hex MD5 of the flags written as 't'/'f', concatenated."""
    return F.md5(F.concat(*[F.when(F.col(f), "t").otherwise("f") for f in flags]))
