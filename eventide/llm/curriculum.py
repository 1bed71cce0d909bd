"""Mixing sources along a curriculum.

Every source has a token target and a schedule that says how its share moves
over the training run. Integrating the schedule gives the source's cumulative
demand; inverting it at a document's place in the source gives the position
in the run (0 to 1) at which the document is trained on. Built from DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import word_count

#: Documents of a source are dealt to 2**12 buckets, within which running totals run.
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_passes: float) -> DataFrame:
    """Token targets of the sources (``source``, ``source_size``, ``target``, ``weight``).

    ``sizes`` has a row per source. In code-point order, null last, sources
    take ``weights`` in turn and share ``share`` times the total size by them.
    No target exceeds ``max_passes`` times its source's size; what a source
    can't take goes to the others by weight.

    The level that fills them (target = level x weight, or the cap) follows
    from running totals over sources in order of cap per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("fill", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.element_at(F.lit(weights), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * max_passes
    caps = sizes.withColumn("weight", turn).withColumn("fill", cap / F.col("weight"))
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * share
    levels = caps.withColumn("level", (budget - capped) / open_weight)
    # The level rises with each source that is capped, and falls from the first that isn't.
    target = F.least(cap, F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"), "weight")


def inverse_demand(share: Column, slope: Column) -> Column:
    """Position t in 0..1 at which a source has had ``share`` of its target.

    Its weight moves linearly over the run, from ``1 - slope`` to ``1 + slope``
    times the mean (slope from -1 to 1), so the demand up to t is
    ``(1 - slope) t + slope t^2``.
    """
    start = 1 - slope
    return 2 * share / (start + F.sqrt(start * start + 4 * slope * share))


def mix(docs: DataFrame, weights: list[float], slopes: list[float], share: float = 1.5, max_passes: int = 2) -> DataFrame:
    """Plan how often and when each document is trained on.

    ``docs`` has ``doc_id``, ``source`` and ``size``; the result adds
    ``source_size``, ``target``, ``copies``, ``taken`` (``copies * size``) and
    ``positions``, an ascending array with one position per copy. Sources take
    ``weights`` and ``slopes`` in turn (see :func:`source_targets` and
    :func:`inverse_demand`).

    A source's documents are lined up in a fixed pseudo-random order and passed
    through up to ``max_passes`` times until the target is met to within half a
    document. Null sources form one source; null ids and sizes of 0 are
    allowed (an empty document costs nothing and is taken while its source
    is). Repeated rows are separate documents. Results are the same in every
    run. Columns of ``docs`` with the names of added ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies", "taken", "positions")
    bucket = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS)
    dealt = docs.withColumns(
        {
            "_bucket": bucket,
            "_order": F.xxhash64("doc_id", F.lit(1)),
            "_source": F.coalesce("source", F.lit("")),
            "_none": F.col("source").isNull(),
        }
    )
    group = ["_source", "_none"]
    buckets = dealt.groupBy(*group, "_bucket").agg(F.sum("size").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    sizes = buckets.groupBy(*group).agg(F.sum("_sum").alias("source_size"))
    sizes = sizes.select(F.when(~F.col("_none"), F.col("_source")).alias("source"), "source_size")
    targets = source_targets(sizes, weights, share, max_passes)
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(slopes) + 1
    targets = targets.withColumn("_slope", F.element_at(F.lit(slopes), turn)).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"), "source_size", "target", "_slope"
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        dealt.join(starts.join(targets, group), [*group, "_bucket"])
        .withColumn("_middle", F.col("_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2)
    )
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda p: F.col("_middle") + p * F.col("source_size"))
    taken = F.filter(passes, lambda place: place < F.col("target"))
    positions = F.transform(taken, lambda place: inverse_demand(place / F.col("target"), F.col("_slope")))
    return (
        placed.withColumn("positions", positions)
        .withColumn("copies", F.size("positions"))
        .withColumn("taken", (F.col("copies") * F.col("size")).cast("long"))
        .drop("_bucket", "_order", *group, "_start", "_slope", "_middle")
    )


def by_first_position(planned: DataFrame) -> DataFrame:
    """The documents of :func:`mix`, range-sorted by the position at which each is first trained on.

    Those that the mix leaves out come last, in a pseudo-random order that
    spreads them over several ranges.
    """
    order = [F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0)), F.xxhash64("doc_id")]
    return planned.repartitionByRange(*order).sortWithinPartitions(*order)


def in_training_order(docs: DataFrame, weights: list[float], slopes: list[float], **settings: float) -> DataFrame:
    """The mixed corpus itself: documents repeated as planned and sorted by training position.

    Returns the columns of ``docs`` and ``position`` (0 to 1), which restores the
    order wherever rows lose it, such as in files read again. Texts count by
    words; documents that the mix leaves out are gone. A column ``position`` of
    ``docs`` is replaced, all others stay as they are.
    """
    # The documents travel whole, so that their columns can't clash with the plan's.
    whole = F.struct(*(F.col(c) for c in docs.columns if c != "position")).alias("document")
    planned = mix(docs.select(whole, "doc_id", "source", word_count("text").alias("size")), weights, slopes, **settings)
    copies = planned.select("document.*", F.explode("positions").alias("position"))
    return copies.repartitionByRange("position").sortWithinPartitions("position", "doc_id")
