"""Partition documents into shards of nearly equal byte size using histogram sort.

Each splitter is searched for within a key range. One pass over the keys and sizes computes the exact
cumulative bytes at 1,024 probes in every active range. A splitter is final once a probe is within
tolerance; otherwise its range narrows to the bucket containing its target. The documents are
shuffled only once, at the end.

Additional splitters divide each shard into partitions small enough for one task to sort. The
histograms also count rows, so each partition's starting slot is known in advance.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import array_literal, get_shuffle_partitions, text_or_empty
from tillhouse.storage.scratch import staging

# Every row is stored with an 8-byte id.
ROW_OVERHEAD = 8

_TEXT_BITS, _ID_BITS, _PROBE_BITS = 40, 20, 10


class _Probe(NamedTuple):
    key: int
    bytes_below: int
    rows_below: int


class _SplitTarget(NamedTuple):
    bytes_below: float
    slack: float


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    tolerance: float = 0.01,
    row: Column | None = None,
) -> DataFrame:
    """Return ``row``, ``size``, ``shard`` and ``slot`` for each row of ``documents``.

    ``row`` is the payload to shuffle. It defaults to a struct of all input columns, regardless of their names.

    ``size`` is the text's UTF-8 byte length plus 8. A shard's size deviates from the mean by at most the
    fraction ``tolerance`` or the size of the largest document, whichever is greater. ``slot`` is the
    zero-based position within the shard.

    Rows are ordered by text hash, which randomizes the corpus order, and then by id hash. Identical
    texts therefore share a shard unless balancing requires splitting them. Duplicate rows each get a
    slot, but rows with the same id and text always share a shard. Null text is treated as empty, a null
    id is treated like any other id, and empty input returns no rows. Partitioning does not affect the result.
    """
    if num_shards < 1:
        raise ValueError("need at least one shard")
    size = (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD).alias("size")
    row = (F.struct("*") if row is None else row).alias("row")
    keyed = documents.select(row, size, "doc_id", _sort_key().alias("key"))
    parts_per_shard = -(-get_shuffle_partitions(documents) // num_shards)
    with staging(documents.sparkSession) as stage:
        sizes = stage(keyed.select("key", "size"))
        total_size, max_doc_size = (
            sizes.agg(F.sum("size"), F.max("size")).na.fill(0).first()
        )
        targets = _compute_split_targets(
            total_size / num_shards, num_shards, parts_per_shard, tolerance
        )
        splitters = _clamp_to_shard_bounds(
            _find_splitters(sizes, targets, max_doc_size), parts_per_shard
        )

    slot_offsets = [
        splitter.rows_below - splitters[part - part % parts_per_shard].rows_below
        for part, splitter in enumerate(splitters)
    ]
    assigned = keyed.withColumn(
        "part", _floor_search([splitter.key for splitter in splitters], F.col("key"))
    )
    window = Window.partitionBy("part").orderBy("key", "doc_id", "size")
    slot = array_literal(slot_offsets)[F.col("part")] + F.row_number().over(window) - 1
    repartitioned = assigned.repartitionById(
        num_shards * parts_per_shard, F.col("part")
    )
    return repartitioned.select(
        "row",
        "size",
        (F.col("part") / parts_per_shard).cast("int").alias("shard"),
        slot.alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _sort_key() -> Column:
    text_hash = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _ID_BITS)
    return F.shiftleft(text_hash, _ID_BITS) + id_hash


def _compute_split_targets(
    mean_shard_size: float, num_shards: int, parts_per_shard: int, tolerance: float
) -> list[_SplitTarget]:
    """Return the target byte offset of each partition after the first. Only shard boundaries need to be precise."""
    shard_slack = tolerance * mean_shard_size / 2
    part_slack = mean_shard_size / parts_per_shard / 4
    return [
        _SplitTarget(
            mean_shard_size * (part / parts_per_shard),
            part_slack if part % parts_per_shard else shard_slack,
        )
        for part in range(1, num_shards * parts_per_shard)
    ]


def _find_splitters(
    sizes: DataFrame, targets: Sequence[_SplitTarget], max_doc_size: int
) -> list[_Probe]:
    """Find a splitter per target. Identical texts are split only if the error exceeds half the largest document."""
    best_probes: dict[int, _Probe] = {}
    active_ranges = dict.fromkeys(range(len(targets)), _Probe(0, 0, 0))
    for bucket_bits in reversed(range(0, _TEXT_BITS + _ID_BITS, _PROBE_BITS)):
        if not active_ranges:
            break
        probes_by_range = _probe_ranges(sizes, set(active_ranges.values()), bucket_bits)
        next_ranges = {}
        for index, start in active_ranges.items():
            target, probes = targets[index], probes_by_range[start]
            upper = bisect_left(
                probes, target.bytes_below, lo=1, key=lambda probe: probe.bytes_below
            )
            best_probes[index] = min(
                probes[upper - 1 : upper + 1],
                key=lambda probe: abs(probe.bytes_below - target.bytes_below),
            )
            error = abs(best_probes[index].bytes_below - target.bytes_below)
            if error > target.slack and (
                bucket_bits > _ID_BITS or error > max_doc_size / 2
            ):
                next_ranges[index] = probes[upper - 1]._replace(
                    key=probes[upper].key - (1 << bucket_bits)
                )
        active_ranges = next_ranges
    return [best_probes[index] for index in range(len(targets))]


def _clamp_to_shard_bounds(
    splitters: Sequence[_Probe], parts_per_shard: int
) -> list[_Probe]:
    """Return the start of every partition, clamped so that approximate splitters never cross a shard boundary."""
    starts = [_Probe(0, 0, 0), *splitters]
    clamped = []
    for first_part in range(0, len(starts), parts_per_shard):
        next_shard_start = starts[
            first_part + parts_per_shard : first_part + parts_per_shard + 1
        ]
        clamped += sorted(
            min([max(start, starts[first_part]), *next_shard_start])
            for start in starts[first_part : first_part + parts_per_shard]
        )
    return sorted(clamped)


def _probe_ranges(
    sizes: DataFrame, starts: set[_Probe], bucket_bits: int
) -> dict[_Probe, list[_Probe]]:
    """Build a cumulative histogram for each range: its start, then a probe after each non-empty bucket."""
    range_bits = bucket_bits + _PROBE_BITS
    prefixes = sorted(start.key >> range_bits for start in starts)
    in_range = sizes.filter(F.shiftright("key", range_bits).isin(prefixes))
    histogram = in_range.groupBy(F.shiftright("key", bucket_bits)).agg(
        F.sum("size"), F.count("*")
    )
    buckets_by_prefix = defaultdict(list)
    for bucket, size, row_count in sorted(histogram.collect()):
        buckets_by_prefix[bucket >> _PROBE_BITS].append(
            ((bucket + 1) << bucket_bits, size, row_count)
        )
    probes_by_range = {start: [start] for start in starts}
    for start, probes in probes_by_range.items():
        for key, size, row_count in buckets_by_prefix[start.key >> range_bits]:
            probes.append(
                _Probe(
                    key,
                    probes[-1].bytes_below + size,
                    probes[-1].rows_below + row_count,
                )
            )
    return probes_by_range


def _floor_search(bounds: Sequence[int], key: Column) -> Column:
    """Binary search ascending ``bounds`` for the last index with a bound <= ``key``. The first must be <= every key."""
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(array_literal(bounds), index + step) <= key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)
