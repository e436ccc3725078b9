"""Tokenization rules, document keys and helpers shared by the corpus operators."""

from collections.abc import Iterable
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import Stage

# Words are delimited by ASCII whitespace. Normalized words, matched in lowercased text, also end at ASCII punctuation.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, digest: bigint>"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to a string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 bytes so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z, so that results do not depend on the Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def document_key() -> Column:
    """Return a sortable key that identifies a document, even when ids are null or duplicated.

    Keys sort by ``doc_id`` with nulls last, then by a hash of the text. Rows with the same id and
    text count as one document. The key is never null, so a plain equi-join on it drops no rows.
    """
    doc_id = F.col("doc_id").cast("long")
    # Match the exact type the key has when read from a file, so that joins on it need no cast and no extra shuffle.
    return F.struct(doc_id.isNull(), doc_id, F.xxhash64(text_or_empty())).cast(
        _KEY_TYPE
    )


def storage_order_key(df: DataFrame) -> Column:
    """Return a sort key that restores a Parquet table's write order, since Spark reads the largest files first.

    Falls back to partition order for DataFrames that are not read from such a table.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    # Sort by path length first, because the part number in a file name gains a digit after 99,999.
    return F.struct(
        F.length(metadata["file_path"]), metadata["file_path"], metadata["row_index"]
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap the value in a generator so that Catalyst cannot inline its expression into every filter that uses it."""
    return F.explode(F.array(value))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def array_literal(values: Iterable[int]) -> Column:
    """Build an array literal that is passed to Spark in a single call, regardless of its length."""
    return F.from_json(F.lit(str(list(values))), "array<long>")


def numbered(df: DataFrame, order_by: list[Column], stage: Stage) -> DataFrame:
    """Add a zero-based ``number`` column in the given order. Sorts range partitions in parallel, not in one task."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = stage(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
        )
    )
    stats = {
        row[0]: row[1:]
        for row in indexed_df.groupBy("range")
        .agg(F.min("number"), F.count("*"))
        .collect()
    }
    min_ids, sizes = zip(
        *(
            stats.get(partition_id, (0, 0))
            for partition_id in range(max(stats, default=0) + 1)
        )
    )
    offsets = array_literal(
        start - min_id for start, min_id in zip(accumulate(sizes, initial=0), min_ids)
    )
    return indexed_df.withColumn(
        "number", F.col("number") + offsets[F.col("range")]
    ).drop("range")
