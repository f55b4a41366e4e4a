"""Redesignation chains: follow repeated same-category rebookings to their last hearing.

Each hearing has at most one outgoing link (to its next booking, when that one
has the same category and starts later), so chains are acyclic
paths. A hearing that is not eligible ends its chain. They are resolved by pointer doubling: every round replaces each
pointer by its target's pointer, so a chain of length L needs about log2(L)
rounds of one equi-join each, whatever the number of chains. Each round's
state is written to the shared work folder, which cuts the lineage and lets a
lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import category
from ..sources.storage import checkpoint_table
from .hearings import ID, HearingRun


def chain_links(run: HearingRun) -> DataFrame:
    """(id, nxt) for anchors whose next booking has the same category and starts later."""
    elig = run.population.select(ID, "id_tipo_audiencia", "dt_inicio")
    nb = run.next_booking.select(ID, "id_proxima")
    target = run.src.hearings.select(
        F.col(ID).alias("id_proxima"), F.col("id_tipo_audiencia").alias("t_next"), F.col("dt_inicio").alias("start_next")
    )
    links = elig.join(nb, ID).join(target, "id_proxima").where(
        (category("id_tipo_audiencia") == category("t_next")) & (F.col("start_next") > F.col("dt_inicio"))
    )
    return links.select(ID, F.col("id_proxima").alias("nxt"))


def resolve_chains(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per node: the last node reached by following links (``id_final``) and the links followed."""
    state = nodes.select(ID).join(links, ID, "left").select(
        ID,
        F.coalesce(F.col("nxt"), F.col(ID)).alias("ptr"),
        F.when(F.col("nxt").isNotNull(), 1).otherwise(0).alias("dist"),
    )
    state = checkpoint_table(state, "chains")
    while True:
        hop = state.select(F.col(ID).alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("dist2"))
        nxt = state.join(hop, "ptr", "left").select(
            ID,
            F.coalesce(F.col("ptr2"), F.col("ptr")).alias("ptr"),
            (F.col("dist") + F.when(F.col("ptr2") != F.col("ptr"), F.col("dist2")).otherwise(0)).alias("dist"),
            (F.col("ptr2") != F.col("ptr")).alias("_moved"),
        )
        nxt = checkpoint_table(nxt, "chains")
        moved = nxt.where(F.col("_moved")).limit(1).count()
        state = nxt.drop("_moved")
        if not moved:
            break
    return state.select(ID, F.col("ptr").alias("id_final"), F.col("dist").cast("int").alias("passos"))


def redesignation_chains(run: HearingRun) -> DataFrame:
    return resolve_chains(run.population.select(ID), chain_links(run))
