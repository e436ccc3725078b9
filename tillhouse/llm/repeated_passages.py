"""Exact substring deduplication, using suffix arrays partitioned to fit in a single task.

A window is a substring of the given length, and its anchor (minimizer) is the minimum hash of the
shorter substrings in it. Identical windows have the same anchor, so the suffix array can be
partitioned by anchor. Adjacent windows usually share an anchor and are shuffled as a single piece.

1. Count anchors without shuffling the text. A window whose anchor occurs once cannot be a duplicate.
2. Deduplicate the remaining pieces, so that each is sorted once regardless of its number of copies.
3. Sort the suffixes of the distinct pieces and use their longest previous factors to find windows
   with an earlier occurrence (:mod:`tillhouse.llm.suffix_array`).
4. Skip sorting for skewed anchors, which have too many distinct pieces. Split their pieces again with
   longer anchors, and finally with the whole window, which only identical pieces share.

Hashes are used only for partitioning. All matches are confirmed by comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    rebatch_by_bytes,
    rebatch_by_group,
    concat_bytes,
    byte_lengths,
    concat_ranges,
)
from tillhouse.llm.corpus import document_key, text_or_empty
from tillhouse.llm.spans import total_span_length, merge_spans
from tillhouse.llm.suffix_array import longest_previous_factors
from tillhouse.storage.scratch import Stage, materialize_as_files, ship_package, staging

_SEGMENT_BYTES = 1 << 17
_WINDOWS_PER_PIECE = 128
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_HASHES = np.random.PCG64(0).random_raw(256)


def remove_repeated_passages(
    documents: DataFrame, length: int = 100, pieces_per_anchor: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller id, or at a smaller offset in the same document.
    Matches may overlap, never cross documents, and are evaluated against the original input.
    ``pieces_per_anchor`` limits per-task memory and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges), ``n_removed`` and ``kept`` (the
    remaining bytes). A span boundary may split a multi-byte character.

    Null text is treated as empty. Null ids sort last, and ties on id are broken by text hash. Rows with the
    same id and text count as one document, and each receives its result. Other columns are ignored, and
    empty input returns no rows.
    """
    if length < 1:
        raise ValueError("the length must be at least 1")
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    anchor_lengths = sorted({max(length * 8 // 25, 1), length - length // 12, length})
    with staging(spark) as stage:
        with staging(spark) as temp_stage:
            candidates = stage(
                _find_candidate_spans(texts, length, anchor_lengths[0], temp_stage)
            )
        spans = lookup_join(
            texts.withColumn("document", F.xxhash64("key")),
            candidates,
            "document",
            "inner",
        )
        chunks = _split_into_chunks(
            spans.select("key", "bytes", F.inline("spans")), length
        )
        repeated_spans = _find_repeated_spans(
            chunks, length, anchor_lengths, pieces_per_anchor, stage
        )
        removed_spans = materialize_as_files(
            merge_spans(union_by_name(*repeated_spans))
        )
    with_spans = lookup_join(texts, removed_spans, "key").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return with_spans.select(
        "key.doc_id",
        _size().alias("n_bytes"),
        "spans",
        total_span_length("spans").alias("n_removed"),
        _retained_bytes().alias("kept"),
    )


def _size() -> Column:
    return F.length("bytes").cast("long")


def _retained_bytes() -> Column:
    starts = F.array_prepend("spans.end", F.lit(0).cast("long"))
    ends = F.array_append("spans.start", _size())
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _find_candidate_spans(
    texts: DataFrame, length: int, anchor_length: int, stage: Stage
) -> DataFrame:
    """Return, per ``document``, the ``spans`` covering all windows whose anchor occurs more than once."""
    full_spans = texts.select(
        F.xxhash64("key").alias("key"),
        "bytes",
        F.lit(0).alias("start"),
        _size().alias("end"),
    )
    pieces = stage(
        _pieces(
            _split_into_chunks(full_spans, length),
            length,
            anchor_length,
            with_bytes=False,
        )
    )
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    candidates = lookup_join(
        pieces, stage(repeated_anchors.select("anchor")), "anchor", "left_semi"
    )
    return merge_spans(
        candidates.select("key", "start", "end").distinct()
    ).withColumnRenamed("key", "document")


def _split_into_chunks(spans: DataFrame, length: int) -> DataFrame:
    """Split each span's text into size-limited chunks that overlap so every window is in exactly one."""
    starts = F.sequence(
        F.col("start").cast("long"), F.col("end") - length, F.lit(_SEGMENT_BYTES)
    )
    chunks = spans.filter(F.col("end") - F.col("start") >= length).withColumn(
        "start", F.explode(starts)
    )
    size = F.least(F.col("end") - F.col("start"), F.lit(_SEGMENT_BYTES + length - 1))
    return chunks.select(
        "key", "start", F.substring("bytes", F.col("start") + 1, size).alias("bytes")
    )


def _pieces(
    chunks: DataFrame, length: int, anchor_length: int, with_bytes: bool = True
) -> DataFrame:
    schema = f"{_span_schema(chunks)}, anchor long, {'bytes binary' if with_bytes else 'uses int'}"
    split_batches = partial(_split_by_anchor, length, anchor_length, with_bytes)
    return chunks.select("key", "start", "bytes").mapInArrow(split_batches, schema)


def _span_schema(df: DataFrame) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, start long, end long"


def _find_repeated_spans(
    chunks: DataFrame,
    length: int,
    anchor_lengths: list[int],
    pieces_per_anchor: int,
    stage: Stage,
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans whose union covers exactly the windows with an earlier occurrence."""
    for anchor_length in anchor_lengths:
        pieces = stage(_pieces(chunks, length, anchor_length))
        earliest = pieces.groupBy("anchor", "bytes").agg(
            F.min(F.struct("key", "start", "end")).alias("place")
        )
        distinct_pieces = stage(earliest.select("anchor", "bytes", "place.*"))
        yield stage(
            pieces.select("key", "start", "end").subtract(
                distinct_pieces.select("key", "start", "end")
            )
        )

        is_skewed = (F.col("count") > pieces_per_anchor) & F.lit(anchor_length < length)
        skewed_anchors = stage(
            distinct_pieces.groupBy("anchor").count().filter(is_skewed)
        )
        unskewed_pieces = lookup_join(
            distinct_pieces, skewed_anchors, "anchor", "left_anti"
        )
        sorted_pieces = unskewed_pieces.repartition("anchor").sortWithinPartitions(
            "anchor", "key", "start"
        )
        yield stage(
            sorted_pieces.mapInArrow(
                partial(_find_duplicate_windows, length), _span_schema(distinct_pieces)
            )
        )
        if skewed_anchors.isEmpty():
            return
        chunks = lookup_join(distinct_pieces, skewed_anchors, "anchor", "left_semi")


def _split_by_anchor(
    length: int, anchor_length: int, with_bytes: bool, batches: Batches
) -> Batches:
    """Split chunks into runs of windows sharing an anchor. ``uses`` is 2 if a piece may repeat a window, else 1."""
    for batch in rebatch_by_bytes(batches, "bytes", 2 * _SEGMENT_BYTES):
        data = concat_bytes(batch["bytes"])
        offsets = lengths_to_offsets(byte_lengths(batch["bytes"]))
        if len(data) < length:
            continue
        hashes = _rolling_reduce(
            _BYTE_HASHES.take(data), anchor_length, _combine_hashes
        )
        anchors = _rolling_reduce(
            hashes,
            length - anchor_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )

        run_bounds = np.union1d(
            np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets
        )
        row_indices = np.searchsorted(offsets, run_bounds[:-1], "right") - 1
        run_ends = np.minimum(run_bounds[1:], offsets[row_indices + 1] - length + 1)
        pieces_per_run = np.maximum(
            -((run_bounds[:-1] - run_ends) // _WINDOWS_PER_PIECE), 0
        )
        first_windows = np.repeat(
            run_bounds[:-1], pieces_per_run
        ) + _WINDOWS_PER_PIECE * concat_ranges(
            np.zeros_like(pieces_per_run), pieces_per_run
        )
        last_windows = (
            np.minimum(
                np.repeat(run_ends, pieces_per_run), first_windows + _WINDOWS_PER_PIECE
            )
            - 1
        )

        columns = _to_document_spans(
            batch, offsets, first_windows, last_windows + length
        ) | {"anchor": anchors[first_windows].view(np.int64)}
        if with_bytes:
            text = data.tobytes()
            pieces = (
                text[first : last + length]
                for first, last in zip(first_windows.tolist(), last_windows.tolist())
            )
            columns["bytes"] = pa.array(pieces, pa.binary())
        else:
            # If a piece contains two identical windows, some window between them must start with the anchor.
            anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
            may_repeat = np.searchsorted(anchor_starts, last_windows) > np.searchsorted(
                anchor_starts, first_windows
            )
            columns["uses"] = may_repeat.astype(np.int32) + 1
        yield pa.record_batch(columns)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        shift = min(covered_width, width - covered_width)
        values = combine(values[:-shift], values[shift:], shift)
        covered_width = covered_width + shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_MULTIPLIER, shift, 1 << 64)) + right


def _find_duplicate_windows(length: int, batches: Batches) -> Batches:
    """Yield spans of windows with an earlier occurrence. Each anchor's pieces must arrive in corpus order."""
    for batch in rebatch_by_group(batches, "anchor"):
        sizes = byte_lengths(batch["bytes"])
        offsets = lengths_to_offsets(sizes)
        starts = concat_ranges(offsets[:-1], sizes - length + 1)
        duplicate_starts = starts[
            longest_previous_factors(
                concat_bytes(batch["bytes"]), starts, length, shortest=length
            )
            > 0
        ]
        is_run_start = (np.diff(duplicate_starts, prepend=-2) > 1) | np.isin(
            duplicate_starts, offsets
        )
        yield pa.record_batch(
            _to_document_spans(
                batch,
                offsets,
                duplicate_starts[is_run_start],
                duplicate_starts[np.roll(is_run_start, -1)] + length,
            )
        )


def _to_document_spans(
    batch: pa.RecordBatch, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, pa.Array]:
    """Convert spans over a batch's concatenated bytes to document-relative spans."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    shifts = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
    return {
        "key": batch["key"].take(row_indices),
        "start": pa.array(starts + shifts),
        "end": pa.array(ends + shifts),
    }
