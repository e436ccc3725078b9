"""Helpers for document spans: intervals with a zero-based ``start`` and an exclusive ``end``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, key: str = "key") -> DataFrame:
    """Merge overlapping and adjacent spans, returning one row per ``key`` with a sorted ``spans`` array."""
    window = Window.partitionBy(key).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = spans.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    with_run_id = with_start_flag.withColumn("run", F.count_if("opens").over(window))
    merged = with_run_id.groupBy(key, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def total_span_length(spans: str) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
