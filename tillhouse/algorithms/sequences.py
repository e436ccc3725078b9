"""Order-dependent operations on per-key event sequences that tolerate skewed keys.

A window partitioned by session or user sorts all events of a hot key, such as a crawler or a
wholesaler, in one task. These functions split each key's timeline into slices and process the slices
in parallel. State that crosses slices comes from a second window over one summary row per slice, so
its size is bounded by the time span rather than the event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import (
    lookup_join,
    repartition_for_explode,
    union_by_name,
)
from tillhouse.functions.numbers import floor_to_multiple, coalesce_zero
from tillhouse.functions.ordering import first_row
from tillhouse.functions.times import to_whole_seconds

SLICE_SECONDS = 600
IDS_PER_SLICE = 1_000_000

# The maximum number of copies generated from one row in one task.
COPIES_PER_PIECE = 10_000

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def sequence_events(
    events: DataFrame, key: str, millis: str, value_col: str
) -> DataFrame:
    """Order each key's events by time and then by ``value_col``, with nulls last in both.

    Returns one row per distinct key, time and value, with ``copies`` (the number of such events),
    ``events_before`` (the number of the key's events that precede them) and ``next_value`` (the
    value in the next row, or null for the last row).
    """
    event_counts = events.groupBy(key, millis, value_col).agg(
        F.count("*").alias("copies")
    )
    event_counts = event_counts.withColumn("_slice", _floor_to_slice(millis))

    slices = event_counts.groupBy(key, "_slice").agg(
        F.sum("copies").alias("copies"),
        first_row(millis, value_col)[value_col].alias(value_col),
    )
    key_window = Window.partitionBy(key).orderBy(F.asc_nulls_last("_slice"))
    slices = slices.withColumns(
        {
            "copies": F.sum("copies").over(key_window.rowsBetween(*_PRECEDING_ROWS)),
            value_col: F.lead(value_col).over(key_window),
        }
    )
    # Add two sentinel rows per slice: a leading one with the count of earlier events and a trailing one with the next value.
    sentinels = F.array(
        F.struct(
            F.lit(-1).alias("_place"), F.col("copies"), F.lit(None).alias(value_col)
        ),
        F.struct(
            F.lit(1).alias("_place"), F.lit(None).alias("copies"), F.col(value_col)
        ),
    )
    sentinel_rows = slices.select(key, "_slice", F.inline(sentinels)).dropna(
        how="all", subset=["copies", value_col]
    )

    slice_window = Window.partitionBy(key, "_slice").orderBy(
        "_place", F.asc_nulls_last(millis), F.asc_nulls_last(value_col)
    )
    ordered = union_by_name(
        event_counts.withColumn("_place", F.lit(0)), sentinel_rows
    ).withColumns(
        {
            "events_before": coalesce_zero(
                F.sum("copies").over(slice_window.rowsBetween(*_PRECEDING_ROWS))
            ),
            "next_value": F.lead(value_col).over(slice_window),
        }
    )
    return ordered.filter(F.col("_place") == 0).drop("_place", "_slice")


def rank_by_score(df: DataFrame, key: str, score: str, id_col: str) -> DataFrame:
    """Add ``place``, the 1-based row number within each key, ordered by descending score and then ascending integer id.

    Here a slice is a range of ids with the same score.
    """
    df = df.withColumn("_slice", floor_to_multiple(F.col(id_col), IDS_PER_SLICE))
    slice_key = [key, score, "_slice"]
    preceding_slices = (
        Window.partitionBy(key)
        .orderBy(F.desc(score), "_slice")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    offsets = df.groupBy(*slice_key).agg(
        coalesce_zero(F.sum(F.count("*")).over(preceding_slices)).alias("_offset")
    )
    numbered = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*slice_key).orderBy(id_col))
    )
    ranked = numbered.join(offsets, slice_key).withColumn(
        "place", F.col("_offset") + F.col("place")
    )
    return ranked.drop("_slice", "_offset")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col`` (at least once), adding a 1-based ``copy_no``.

    Large counts are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    chunks = df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count_col, F.lit(COPIES_PER_PIECE)))
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (COPIES_PER_PIECE - 1), count_col)
    )
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn("copy_no", F.explode(copy_numbers))
        .drop("_first")
    )


def as_of_join(df: DataFrame, states: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each row to its key's latest state at or before the row's time, with nulls if there is none.

    ``time_col`` is a timestamp or a date in both inputs. ``states`` must have at most one row per key
    and time, with neither null. Dates are not sliced, so aggregate ``df`` to one row per key and day first.
    """
    state_cols = [name for name in states.columns if name not in (key, time_col)]
    states = states.select(key, time_col, F.struct(*state_cols).alias("_state"))
    if dict(df.dtypes)[time_col] == "date":
        timeline = union_by_name(df, states).withColumn("_slice", F.lit(0))
        return _forward_fill_states(timeline, key, time_col).select(
            *df.columns, "_in_force.*"
        )

    # Any number of rows may share a key and timestamp, so deduplicate to look up each pair only once.
    lookup_keys = df.select(key, time_col).distinct()
    timeline = union_by_name(lookup_keys, states).withColumn(
        "_slice", floor_to_multiple(to_whole_seconds(time_col), SLICE_SECONDS)
    )
    matched = _forward_fill_states(
        union_by_name(timeline, _get_initial_slice_states(timeline, key, time_col)),
        key,
        time_col,
    )
    return lookup_join(
        df,
        matched.filter(F.isnotnull("_in_force")).select(key, time_col, "_in_force.*"),
        [key, time_col],
    )


def _forward_fill_states(timeline: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the non-state rows, each with the latest preceding state in its slice as ``_in_force``."""
    slice_window = Window.partitionBy(key, "_slice").orderBy(
        F.asc_nulls_first(time_col), F.isnull("_state")
    )
    latest_state = F.last("_state", ignorenulls=True).over(
        slice_window.rowsBetween(*_PRECEDING_ROWS)
    )
    return timeline.withColumn("_in_force", latest_state).filter(F.isnull("_state"))


def _get_initial_slice_states(
    timeline: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the state carried into each slice from earlier slices."""
    final_state = F.max_by("_state", F.when(F.isnotnull("_state"), F.col(time_col)))
    slices = timeline.groupBy(key, "_slice").agg(final_state.alias("_state"))
    preceding_slices = (
        Window.partitionBy(key).orderBy("_slice").rowsBetween(*_PRECEDING_ROWS)
    )
    initial_states = slices.withColumn(
        "_state", F.last("_state", ignorenulls=True).over(preceding_slices)
    )
    return initial_states.filter(F.isnotnull("_state"))


def sessionize(spans: DataFrame, key: str, gap_millis: int) -> DataFrame:
    """Add ``visit_no``, a 1-based session number per key that increments after each gap of at least ``gap_millis``.

    Each span summarizes events from ``first_ts`` to ``last_ts`` that fall in one time bucket,
    ``floor_to_multiple(ts, gap_millis)``. A session gap cannot fit inside a bucket, so only the
    buckets need to be sorted.
    """
    spans = spans.withColumn("_slot", floor_to_multiple(F.col("first_ts"), gap_millis))
    buckets = spans.groupBy(key, "_slot").agg(
        F.min("first_ts").alias("first"), F.max("last_ts").alias("last")
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("first") - F.lag("last").over(key_window) < gap_millis
    buckets = buckets.withColumn("opens", F.when(is_same_session, 0).otherwise(1))
    session_numbers = buckets.select(
        key, "_slot", F.sum("opens").over(key_window).cast("int").alias("visit_no")
    )
    return lookup_join(spans, session_numbers, [key, "_slot"]).drop("_slot")


def count_funnel_steps(
    events: DataFrame, key: str, millis: str, value_col: str, steps: Sequence[str]
) -> DataFrame:
    """Count, as ``reached``, how many of the distinct ``steps`` each key completes at strictly increasing times.

    Each slice is reduced to a small transition table that maps the number of steps reached before
    the slice to the number reached after it. Applying a key's tables in order gives its result.
    Keys with no event for any step are omitted.
    """
    step_events = events.filter(F.col(value_col).isin(*steps)).select(
        key,
        millis,
        F.array_position(F.lit(list(steps)), F.col(value_col))
        .cast("int")
        .alias("step"),
    )
    # Sort later steps first on timestamp ties, so simultaneous events cannot count as consecutive steps.
    sort_key = F.struct(millis, (-F.col("step")).alias("negated"))
    ordered_steps = F.sort_array(F.collect_set(sort_key))["negated"]
    slices = step_events.groupBy(key, _floor_to_slice(millis).alias("_slice")).agg(
        ordered_steps.alias("negated")
    )

    def advance_funnel(reached: Column, negated_step: Column) -> Column:
        return F.when(-negated_step == reached + 1, reached + 1).otherwise(reached)

    transitions = F.array(
        *(
            F.aggregate("negated", F.lit(start), advance_funnel)
            for start in range(len(steps) + 1)
        )
    )
    slices = slices.select(
        key, F.struct("_slice", transitions.alias("outcomes")).alias("table")
    )
    transition_tables = F.sort_array(F.collect_list("table"))["outcomes"]
    return slices.groupBy(key).agg(
        F.aggregate(
            transition_tables, F.lit(0), lambda reached, table: F.get(table, reached)
        ).alias("reached")
    )


def _floor_to_slice(millis: str) -> Column:
    return floor_to_multiple(F.col(millis), SLICE_SECONDS * 1000)
