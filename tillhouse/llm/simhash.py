"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie.

Fingerprints are deduplicated first. To partition the trie, the bits are split into ``distance + 1``
blocks: two fingerprints within that Hamming distance match on at least one whole block, so with that
block as the prefix they fall in the same subtree. Subtrees too large for one task are split recursively
on their remaining bits, without losing any edges. Each task self-joins its subtrees
(:mod:`tillhouse.llm.hamming_trie`) and emits only enough edges to connect its local components.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.components import connected_components
from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.algorithms.sequences import repeat_rows
from tillhouse.llm.batches import Batches, rebatch_by_group
from tillhouse.llm.corpus import document_key, lower_ascii, text_or_empty, extract_words
from tillhouse.llm.hamming_trie import find_close_pairs, label_components
from tillhouse.storage.scratch import Stage, materialize_as_files, ship_package, staging

SUBTREE_SIZE = 50_000


def compute_fingerprints(documents: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return each document's ``key``, SimHash ``fingerprint`` and row count (``rows``).

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with
    fewer than ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    tokenized = documents.select(
        document_key().alias("key"),
        extract_words(lower_ascii(text_or_empty())).alias("words"),
    )
    position = F.coalesce("place", F.lit(0))
    exploded = tokenized.select(
        "key.*", "words", F.posexplode_outer("words").alias("place", "word")
    )
    shingle_hash = F.xxhash64(
        F.concat_ws(
            " ", *(F.get("words", position + offset) for offset in range(shingle_size))
        )
    )
    hashes = exploded.filter(
        position <= F.greatest(F.size("words") - shingle_size, F.lit(0))
    ).withColumn("hash", F.when(F.isnotnull("word"), shingle_hash).otherwise(0))
    # A text's shingles are all in one task, so only partial sums are shuffled. Duplicate rows don't change the majority.
    key_columns = tokenized.select("key.*").columns
    votes = [
        F.expr(f"sum(shiftright(hash, {bit}) & 1) AS votes_{bit}") for bit in range(64)
    ]
    vote_counts = hashes.groupBy(*key_columns).agg(
        F.count("*").alias("hashes"), F.count_if(position == 0).alias("rows"), *votes
    )
    majority = F.expr(
        " | ".join(
            f"if(2 * votes_{bit} > hashes, shiftleft(1L, {bit}), 0L)"
            for bit in range(64)
        )
    )
    return vote_counts.select(
        F.struct(*key_columns).alias("key"), majority.alias("fingerprint"), "rows"
    )


def find_groups(
    documents: DataFrame,
    distance: int = 2,
    shingle_size: int = 3,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``first``, the minimum key in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most ``distance``. ``subtree_size``
    limits per-task memory and does not affect the result.

    The full text is hashed. Null and empty texts have fingerprint 0, which is matched like any other.
    Every row gets a result, including duplicates. A row with a null id is ``first`` only if its group
    has no non-null id. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize_as_files(compute_fingerprints(documents, shingle_size))
    members = lookup_join(
        fingerprints,
        _assign_group_keys(fingerprints, distance, subtree_size),
        "fingerprint",
    )
    return repeat_rows(members, "rows").select("key", "fingerprint", "first")


def one_of_each_group(
    documents: DataFrame, distance: int = 2, shingle_size: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping only the first row of each :func:`find_groups` group, with all its columns."""
    group_keys = _assign_group_keys(
        compute_fingerprints(documents, shingle_size), distance, SUBTREE_SIZE
    )
    keyed = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn("copy", F.row_number().over(window)).filter(
        F.col("copy") == 1
    )
    return deduplicated.join(
        group_keys.select(F.col("first").alias("key")).distinct(), "key", "left_semi"
    ).select("row.*")


def _assign_group_keys(
    fingerprints: DataFrame, distance: int, subtree_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the minimum key in its group."""
    ship_package(fingerprints.sparkSession)
    with staging(fingerprints.sparkSession) as stage:
        distinct_fingerprints = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
        )
        edges = _find_edges(
            distinct_fingerprints.select("fingerprint"),
            distance,
            max(subtree_size, 1 << distance),
            stage,
        )
        with_components = lookup_join(
            distinct_fingerprints,
            connected_components(edges).toDF("fingerprint", "group"),
            "fingerprint",
        )
        grouped = stage(
            with_components.withColumn("group", F.coalesce("group", "fingerprint"))
        )
        group_keys = grouped.groupBy("group").agg(F.min("first").alias("first"))
        return materialize_as_files(
            lookup_join(grouped.drop("first"), group_keys, "group").drop("group")
        )


def _find_edges(
    distinct_fingerprints: DataFrame, distance: int, subtree_size: int, stage: Stage
) -> DataFrame:
    """Return fingerprint pairs that form the same connected components as the full set of edges."""
    pending, masks, assigned_dfs = (
        distinct_fingerprints.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.create_map(
            *(
                column
                for mask in masks
                for column in (F.lit(mask), _refine_masks(mask, distance))
            )
        )
        exploded = pending.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        exploded = exploded.withColumn(
            "subtree",
            F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))),
        )
        oversized = stage(
            exploded.groupBy("subtree", "mask")
            .count()
            .filter(F.col("count") > subtree_size)
        )
        assigned_dfs.append(
            lookup_join(exploded, oversized, ["subtree", "mask"], "left_anti")
        )
        if masks := [mask for (mask,) in oversized.select("mask").distinct().collect()]:
            pending = stage(
                lookup_join(exploded, oversized, ["subtree", "mask"], "left_semi")
            )

    def join_subtrees(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, "subtree"):
            subtrees = batch["subtree"].to_numpy()
            values = batch["fingerprint"].to_numpy()
            roots = values[
                label_components(
                    len(values), find_close_pairs(subtrees, values, distance)
                )
            ]
            yield pa.record_batch(
                {"a": roots[roots != values], "b": values[roots != values]}
            )

    sorted_subtrees = (
        union_by_name(*assigned_dfs)
        .repartition("subtree")
        .sortWithinPartitions("subtree", "fingerprint")
    )
    return sorted_subtrees.mapInArrow(join_subtrees, "a long, b long")


def _refine_masks(mask: int, distance: int) -> Column:
    """Return ``distance + 1`` masks, each extending ``mask`` with one block of its unset bits."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    return F.lit(
        [mask | sum(unset_bits[block :: distance + 1]) for block in range(distance + 1)]
    ).cast("array<long>")
