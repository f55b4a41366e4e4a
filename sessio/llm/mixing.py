"""Mix sources to target weights along a curriculum whose weights change during training.

Every source has a weight schedule over training time 0 to 1, linear between knots. Its integral
is the source's share of the mix, and the running integral its cumulative demand for words.
Documents of a source stand one after the other in a fixed pseudo-random order, repeated as often as
the source's target needs; a document is used at the time when the demand reaches its place.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source whose places are summed up in one task.
ROWS_PER_RANGE = 20_000

#: Weight at the beginning and at the end of training, for the first, second and third source and so on.
#: The means are 5, 2 and 1: heavy sources fade while light ones grow.
FADING_WEIGHTS = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))


def cycled_schedule(sources: DataFrame) -> DataFrame:
    """Give sources, by code point and null last, the weights of FADING_WEIGHTS in turn."""
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(FADING_WEIGHTS)
    knots = F.array(*[
        F.array(*[F.struct(F.lit(float(at)).alias("at"), F.lit(weight).alias("weight")) for at, weight in enumerate(ends)])
        for ends in FADING_WEIGHTS
    ])
    return sources.withColumn("knots", knots[turn])


def mix_sources(
    docs: DataFrame,
    schedule: Callable[[DataFrame], DataFrame] = cycled_schedule,
    max_repeats: int = 3,
) -> DataFrame:
    """Return every row of ``docs`` with its part in the mix, sorted by its first training position.

    ``docs`` has doc_id, text and source. ``schedule`` gets one row per source and adds ``knots``, an
    array of (at, weight) from time 0 to time 1. The mix has as many words as all documents. Sources
    share it by the integral of their weights, but none gets more than ``max_repeats`` times its own
    size; what it can't use goes to the others by weight.

    Added columns: size (words), source_size, target (words of the source in the mix), taken (size
    times uses) and positions (training times, one for each use; empty for a document left out).
    Columns of these names are replaced. A null text has size 0; null sources form one source; a
    source without words is left out. Repeated rows each have their own place. No rows give no rows.
    """
    own = ["size", "source_size", "target", "taken", "positions"]
    docs = docs.drop(*own)
    bits = max(0, math.ceil(math.log2(max(1, docs.count() / ROWS_PER_RANGE))))
    order = F.xxhash64("doc_id", "text")
    mixed = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_source": F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")),
        "_order": order,
        "_range": F.shiftright(order, 64 - bits) if bits else F.lit(0).cast("long"),
    })
    ranges = mixed.groupBy("_source", "_range").agg(F.first("source").alias("source"), F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_source", "_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("_start"))
    sources = ranges.groupBy("_source").agg(F.first("source").alias("source"), F.sum("range_size").alias("source_size"))
    plan = starts.join(_targets(schedule(sources), max_repeats), "_source")

    within = Window.partitionBy("_source", "_range").orderBy("_order", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_start") + F.sum("size").over(within) - F.col("size") / 2
    uses = F.ceil((F.col("target") - F.col("_middle")) / F.col("source_size"))
    places = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_uses") - 1),
        lambda k: _time_of((F.col("_middle") + k * F.col("source_size")) / F.col("target")),
    )
    return (
        mixed.join(plan, ["_source", "_range"])
        .withColumn("_middle", middle)
        .withColumn("_uses", F.when(F.col("source_size") > 0, F.greatest(uses, F.lit(0))).otherwise(0).cast("long"))
        .withColumn("positions", F.when(F.col("_uses") > 0, places).otherwise(F.array().cast("array<double>")))
        .withColumn("taken", F.col("size") * F.col("_uses"))
        .orderBy(F.asc_nulls_last(F.get("positions", F.lit(0))), "_order")
        .select(*docs.columns, *own)
    )


def _targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Words of each source in the mix, and the segments of its schedule.

    Sources that reach their limit are those with the least limit for their weight, so one pass in
    that order finds the level at which the others share what is left.
    """
    segments = F.transform(
        F.sequence(F.lit(1), F.size("knots") - 1),
        lambda k: F.struct(
            F.col("knots")[k - 1]["at"].alias("at"), (F.col("knots")[k]["at"] - F.col("knots")[k - 1]["at"]).alias("span"),
            F.col("knots")[k - 1]["weight"].alias("first"), F.col("knots")[k]["weight"].alias("last"),
        ),
    )
    area = lambda parts: F.aggregate(parts, F.lit(0.0), lambda a, s: a + s["span"] * (s["first"] + s["last"]) / 2)
    summed = F.transform("_parts", lambda s, k: s.withField("before", area(F.slice("_parts", 1, k))))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_source")
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_parts", segments)
        .withColumns({"_weight": area(F.col("_parts")), "_segments": summed, "_limit": F.lit(float(max_repeats)) * F.col("source_size")})
        .withColumn("_level", level)
        .withColumn("_shared", F.max(F.when(F.col("_limit") / F.col("_weight") >= F.col("_level"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_limit"), F.col("_shared") * F.col("_weight")))
        .select("_source", "source_size", "target", "_segments", F.col("_weight").alias("_area"))
    )


def _time_of(share: Column) -> Column:
    """Training time at which a source has met this share of its demand: the inverse of the integral."""
    demand = share * F.col("_area")
    at = F.element_at(F.filter("_segments", lambda s: (s["before"] <= demand) & (s["span"] > 0)), -1)
    rest = demand - at["before"]
    slope = (at["last"] - at["first"]) / at["span"]
    root = at["first"] + F.sqrt(F.greatest(at["first"] * at["first"] + 2 * slope * rest, F.lit(0.0)))
    return at["at"] + F.when(root > 0, F.least(2 * rest / root, at["span"])).otherwise(0.0)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each use of a document, range-sorted by training position."""
    return mixed.withColumn("position", F.explode("positions")).orderBy("position")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, under the fading 5 : 2 : 1 curriculum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "positions")
