"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles at fixed offsets. If ``min_matches`` of its ``n``
shingles must match, then any ``n - min_matches + 1`` of them include at least one match. Only that many,
the rarest in the corpus, are joined to the documents. A candidate is kept if the whole window fits in
the document around the shingle, and is then verified word by word.

The corpus is scanned once, and the only text emitted is the context around benchmark shingles. Contexts
are keyed by the SHA-256 of the document text, so duplicate texts are joined and verified only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join
from tillhouse.llm.corpus import (
    NORMALIZED_WORD_PATTERN,
    document_key,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from tillhouse.llm.spans import total_span_length, merge_spans
from tillhouse.storage.scratch import materialize_as_files, staging

# Maximum size, in 64-bit words, of the bitmap that prefilters shingles in the scan, regardless of benchmark size.
BITMAP_WORDS = 1 << 23


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Find the ``benchmark`` items (``item_id``, ``text``) that overlap each row of ``documents``.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It matches where
    a document has at least the fraction ``containment`` of its shingles at the same relative offsets;
    1 requires a word-for-word match. ASCII case and punctuation are ignored.

    Returns ``key``, ``doc_id``, ``n_words``, ``spans`` (the matched word ranges), ``n_hit``
    (the number of words they cover) and ``item_ids`` (as sorted strings).

    Null and empty texts have no words and never match; long texts are not truncated. Each row's result is
    based on its own text, even if its id is null or duplicated. Items that share an id count once, and a null
    item id is treated as the empty string. Other columns are ignored, and either table may be empty.
    """
    if not 0 < containment <= 1 or not 0 < shingle <= window:
        raise ValueError("need 0 < containment <= 1 and 0 < shingle <= window")
    with staging(documents.sparkSession) as stage:
        item_windows = stage(_build_item_windows(benchmark, window))
        shingles = stage(_build_window_shingles(item_windows, shingle, containment))
        scanned_df = materialize_as_files(_scan(documents, shingles, window, shingle))
        shingle_hits = stage(
            scanned_df.filter(F.isnotnull("context")).drop("key", "is_first").distinct()
        )
        matches = stage(
            _verify_candidates(
                shingle_hits, _select_prefix_shingles(shingles, shingle_hits)
            )
        )

        spans = merge_spans(
            matches.withColumn("end", F.col("start") + F.size("window")), "content"
        )
        matched_items = lookup_join(
            matches.select("content", "window").distinct(),
            item_windows,
            "window",
            "inner",
        )
        item_ids_df = matched_items.groupBy("content").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        contamination_df = materialize_as_files(spans.join(item_ids_df, "content"))
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    ]
    result_df = lookup_join(
        scanned_df.filter("is_first"), contamination_df, "content"
    ).select("key", "key.doc_id", "n_words", *array_cols)
    return result_df.withColumn("n_hit", total_span_length("spans"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, preserving all columns."""
    contaminated_keys = (
        find_contamination(documents, benchmark, **options)
        .filter(F.col("n_hit") > 0)
        .select("key")
        .distinct()
    )
    keyed_df = documents.select(document_key().alias("key"), F.struct("*").alias("row"))
    return lookup_join(
        keyed_df, materialize_as_files(contaminated_keys), "key", "left_anti"
    ).select("row.*")


def _words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), NORMALIZED_WORD_PATTERN)


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), _words().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    exploded_df = items.filter(F.size("words") > 0).withColumn(
        "start", F.explode(starts)
    )
    return exploded_df.select(
        "item_id", F.slice("words", "start", window_size).alias("window")
    ).distinct()


def _build_window_shingles(
    item_windows: DataFrame, shingle: int, containment: float
) -> DataFrame:
    """Return each distinct window's shingles, their offsets, and the number of mismatches allowed (``missing``)."""
    width = F.least(F.size("window"), F.lit(shingle))
    num_shingles = F.size("window") - width + 1
    min_matches = F.greatest(
        F.ceil(num_shingles * F.lit(containment).cast("decimal(10,9)")), F.lit(1)
    )
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumns({"width": width, "missing": num_shingles - min_matches})
    )
    exploded_df = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), num_shingles - 1))
    )
    return exploded_df.withColumn(
        "shingle", F.xxhash64(F.slice("window", F.col("offset") + 1, "width"))
    )


def _scan(
    documents: DataFrame, shingles: DataFrame, window_size: int, shingle: int
) -> DataFrame:
    """Return every benchmark shingle hit with its ``context``, and one row per document flagged ``is_first``.

    The bitmap admits a few false positives, which the later join to the prefix shingles discards.
    """
    widths = sorted(
        width for (width,) in shingles.select("width").distinct().collect()
    ) or [shingle]
    slot = F.pmod(F.shiftright("shingle", 6), F.lit(BITMAP_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = shingles.groupBy(slot.alias("slot")).agg(F.bit_or(bit_mask).alias("bits"))

    content_hash = F.unhex(F.sha2(text_or_empty(), 256)).alias("content")
    tokenized_df = documents.select(
        document_key().alias("key"), content_hash, _words().alias("words")
    )
    exploded_df = tokenized_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    context_start = F.greatest(F.col("position") - (window_size - shingle), F.lit(0))
    context = F.slice("words", context_start + 1, 2 * window_size - shingle)
    width = F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
    hashed_df = exploded_df.withColumn("width", width).withColumns(
        {
            "shingle": F.xxhash64(F.slice("words", F.col("position") + 1, "width")),
            "is_first": (F.coalesce("position", F.lit(0)) == 0)
            & (F.col("width") == widths[0]),
            "n_words": F.size("words").cast("long"),
            "context_start": context_start,
            "context": context,
        }
    )
    in_bitmap = F.col("bits").bitwiseAND(bit_mask) != 0
    joined_df = hashed_df.withColumn("slot", slot).join(
        F.broadcast(bitmap), "slot", "left"
    )
    filtered_df = joined_df.filter(in_bitmap | F.col("is_first")).withColumn(
        "context", F.when(in_bitmap, F.col("context"))
    )
    return filtered_df.select(
        "key",
        "content",
        "n_words",
        "is_first",
        "shingle",
        "position",
        "context_start",
        "context",
    )


def _select_prefix_shingles(shingles: DataFrame, shingle_hits: DataFrame) -> DataFrame:
    """Select the ``missing + 1`` rarest shingles of each window as its prefix."""
    frequencies_df = lookup_join(
        shingles, shingle_hits.groupBy("shingle").count(), "shingle"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.col("count").asc_nulls_first(), "shingle", "offset"
    )
    ranked_df = frequencies_df.withColumn("rank", F.row_number().over(by_frequency))
    return ranked_df.filter(F.col("rank") <= F.col("missing") + 1).drop("rank", "count")


def _verify_candidates(shingle_hits: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the ``content``, ``window`` and ``start`` of each match."""
    window_size = F.size("window")
    start = F.col("position") - F.col("offset")
    candidates = lookup_join(shingle_hits, prefixes, "shingle", "inner")
    in_bounds = (window_size <= F.col("n_words")) & start.between(
        0, F.col("n_words") - window_size
    )

    def is_mismatch(offset: Column) -> Column:
        document_shingle = F.slice(
            "context", start - F.col("context_start") + offset + 1, "width"
        )
        return document_shingle != F.slice("window", offset + 1, "width")

    num_mismatches = F.size(
        F.filter(F.sequence(F.lit(0), window_size - F.col("width")), is_mismatch)
    )
    matches = candidates.filter(F.when(in_bounds, num_mismatches <= F.col("missing")))
    return matches.select("content", "window", start.alias("start")).distinct()
