"""Curriculum data mixing with source weights that vary over the course of training.

A source's schedule is a piecewise linear function, given by its weights at evenly spaced knots from
the start of training to the end. The area under the schedule sets the source's share of the word budget.
The area up to a given time is its cumulative demand; inverting that gives each document's position.

Documents are sampled from each source in hash order. The hash range is split into slices, and running
totals are computed within and across slices, so that no task has to hold an entire source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join
from tillhouse.llm.corpus import (
    numbered,
    get_shuffle_partitions,
    text_or_empty,
    extract_words,
)
from tillhouse.storage.scratch import materialize_as_files


def word_count() -> Column:
    return F.size(extract_words(text_or_empty())).cast("long")


def sampling_order_key(seed: int = 0) -> Column:
    """Return a deterministic pseudorandom sort key for sampling documents within a source."""
    return F.xxhash64(F.lit(seed), "doc_id", text_or_empty())


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source`` and ``schedule``, assigned round-robin to the sources in code point order, null last."""
    sources = numbered(
        documents.select("source").distinct(),
        [F.col("source").asc_nulls_last()],
        materialize_as_files,
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source", schedule_array[F.col("number") % len(schedules)].alias("schedule")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    sampling_key: Column | None = None,
) -> DataFrame:
    """Plan how many times, and at which points in training, each row of ``documents`` is used.

    ``budget`` times the corpus size is allocated to sources in proportion to the areas under their
    ``schedules`` (``source``, ``schedule``: two or more non-negative weights). Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources. Documents
    are never split, so a source misses its target by at most half a document. ``size`` and ``sampling_key``
    override :func:`word_count` and :func:`sampling_order_key`, for example with precomputed columns.

    Returns ``row`` (a struct of all input columns, whatever their names), ``size``, ``source_size``, ``target``,
    ``draw`` (the sampling key) and ``positions`` (the fraction of training completed at each use).

    A null source is treated like any other, and a source without a schedule has zero weight. Null and empty
    texts have size 0 and are never sampled. Duplicate rows and rows with null ids count as separate documents.
    An empty table produces an empty plan. The plan does not depend on partitioning.
    """
    sized_df = documents.select(
        F.struct("*").alias("row"),
        "source",
        (
            word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
        ).alias("size"),
        (sampling_order_key() if sampling_key is None else sampling_key).alias("draw"),
    )
    leading_bits = F.shiftright(
        "draw", 64 - get_shuffle_partitions(documents).bit_length() - 2
    )
    # Match the exact type the slice key has when read from a file, so that the join and the window share one shuffle.
    slice_type = f"struct<source: {sized_df.schema['source'].dataType.simpleString()}, number: bigint>"
    sliced_df = sized_df.withColumn(
        "slice", F.struct("source", leading_bits).cast(slice_type)
    ).drop("source")
    slices = materialize_as_files(
        sliced_df.groupBy("slice").agg(F.sum("size").alias("slice_size"))
    )
    slices = slices.withColumn("source", F.col("slice.source"))
    slice_start = F.sum("slice_size").over(
        Window.partitionBy("source").orderBy("slice.number")
    ) - F.col("slice_size")
    targets = _compute_source_targets(slices, schedules, budget, max_epochs)
    slices = lookup_join(
        slices.withColumn("slice_start", slice_start), targets, "source"
    )

    running_window = (
        Window.partitionBy("slice")
        .orderBy("draw", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("slice_start") + F.sum("size").over(running_window) - F.col("size") / 2
    )
    midpoints_df = sliced_df.join(slices, "slice").withColumn("middle", midpoint)
    epoch_offsets = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(
        epoch_offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _progress_at_area(
            offset / F.col("target") * F.element_at("areas", -1)
        ),
    )
    return midpoints_df.select(
        "row", "size", "source_size", "target", "draw", positions.alias("positions")
    )


def expand_to_training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per use, range-partitioned and sorted by training position."""
    exploded_df = plan.select("row", "draw", F.explode("positions").alias("position"))
    return exploded_df.orderBy("position", "draw").select("row.*")


def _compute_source_targets(
    slices: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's size, schedule, cumulative area at each knot, and target size."""
    is_valid = (
        (F.size("schedule") > 1)
        & F.forall("schedule", lambda weight: weight >= 0)
        & (F.col("count") == 1)
    )
    validation_error = F.raise_error(
        "a source needs one schedule, of two or more weights that are not negative"
    )
    grouped_df = schedules.groupBy("source").agg(
        F.first("schedule").alias("schedule"), F.count("*").alias("count")
    )
    validated_df = grouped_df.select(
        "source",
        F.when(is_valid, F.col("schedule"))
        .otherwise(validation_error)
        .alias("schedule"),
    )
    source_sizes = slices.groupBy("source").agg(
        F.sum("slice_size").alias("source_size")
    )
    sources = materialize_as_files(
        lookup_join(
            source_sizes,
            validated_df.withColumn("areas", _cumulative_areas()),
            "source",
        )
    )

    weight = F.coalesce(F.element_at("areas", -1) / (F.size("areas") - 1), F.lit(0.0))
    max_target = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = weight * rate > max_target
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, max_target).otherwise(0.0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", F.least(weight * rate, max_target))
        rate = next_rate


def _cumulative_areas() -> Column:
    """Return the cumulative area under ``schedule`` at each knot, with knots one time unit apart."""
    schedule = F.col("schedule")

    def append_area(areas: Column, knot: Column) -> Column:
        return F.array_append(
            areas, F.element_at(areas, -1) + (schedule[knot - 1] + schedule[knot]) / 2
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        F.lit([0.0]).cast("array<double>"),
        append_area,
    )


def _progress_at_area(area: Column) -> Column:
    """Return the fraction of training at which the area under ``schedule`` reaches ``area``, which must be positive."""
    schedule = F.col("schedule")
    knot = F.size(F.filter("areas", lambda knot_area: knot_area < area)) - 1
    weight = schedule[knot]
    slope = schedule[knot + 1] - schedule[knot]
    remaining = area - F.col("areas")[knot]
    # Solve weight * t + slope * t^2 / 2 = remaining for t, in a form that is also valid when the slope is zero.
    segment_fraction = (
        2
        * remaining
        / (
            weight
            + F.sqrt(F.greatest(weight * weight + 2 * slope * remaining, F.lit(0.0)))
        )
    )
    return (knot + segment_fraction) / (F.size(schedule) - 1)
