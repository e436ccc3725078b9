"""Write a corpus as compressed token ids, ordered by ``doc_id`` or in training order, and read it back.

Documents are range-partitioned and sorted once. Each task tokenizes its partition and splits it, at
document boundaries, into blocks of about two million ids (:mod:`tillhouse.llm.range_coder`). Blocks
are stored as Parquet rows so that Spark's commit protocol handles executor loss on any storage
backend. Each row has ``part`` (the partition id), ``offset`` (the token offset within that
partition), ``doc_ids``, ``lengths`` and ``block``.
"""

import os
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm import range_coder
from tillhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    rebatch_by_bytes,
    split_bytes,
    concat_bytes,
    byte_lengths,
    to_single_row_list,
    split_words,
)
from tillhouse.llm.corpus import document_key, valid_utf8_text
from tillhouse.storage.scratch import LARGE_ROW_OPTIONS, ship_package

BLOCK_IDS = 1 << 21

_BATCH_BYTES = 6 << 20
_WORD_CACHE_BYTES = 48 << 20
_WORDS_AT_ONCE, _DIVIDER = 500, " \x01 "
_ID_LIST_TYPE = pa.list_(pa.uint32())
_BLOCK_SCHEMA = (
    "part int, offset long, doc_ids array<long>, lengths array<long>, block binary"
)


def write_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    block_ids: int = BLOCK_IDS,
    order: Column | None = None,
) -> None:
    """Write each document's untruncated token ids, followed by ``end_id``, to a directory that must not exist yet.

    Set ``by_word`` only if the tokenizer drops whitespace and never merges tokens across it. Each
    distinct word is then tokenized once, which produces the same ids several times faster.

    Rows are sorted by ``order``, or by default by ``doc_id`` (nulls last) and then by a hash of the text.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated, and other
    columns are ignored. Empty input produces a directory with no blocks.
    """
    ship_package(documents.sparkSession)
    definition = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sort_key = (document_key() if order is None else order).alias("place")
    texts = documents.select(
        F.col("doc_id").cast("long"), valid_utf8_text().alias("text"), sort_key
    )
    sorted_texts = (
        texts.repartitionByRange("place").sortWithinPartitions("place").drop("place")
    )
    blocks = sorted_texts.mapInArrow(
        partial(_encode_blocks, definition, end_id, by_word, block_ids), _BLOCK_SCHEMA
    )
    blocks.write.options(**LARGE_ROW_OPTIONS, compression="none").parquet(output_dir)


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian uint32).

    Blocks are decoded in parallel. A checksum mismatch in any block fails the job.
    """
    ship_package(spark)
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(input_dir)
    lengths = blocks.select("part", F.explode("lengths").alias("length"))
    part_sizes = dict(sorted(lengths.groupBy("part").sum("length").collect()))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    return blocks.mapInArrow(
        partial(_decode_blocks, part_starts),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of the first words it sees, which include the most frequent ones."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self._divider_ids = self._tokenize(_DIVIDER)

    def whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array((self._tokenize(text.as_py()) for text in texts), _ID_LIST_TYPE)

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        vocabulary, word_indices, word_counts = split_words(texts)
        ids_per_word = self._ids_of(vocabulary.cast(pa.string())).take(word_indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(lengths_to_offsets(word_counts)),
            ids_per_word.values,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        chunks = (
            words.take(misses[start : start + _WORDS_AT_ONCE])
            for start in range(0, len(misses), _WORDS_AT_ONCE)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._in_one_call, chunks)])
        if self._words.nbytes + word_ids.nbytes < _WORD_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                word_ids,
            )
        return word_ids.take(cache_indices[:-1])

    def _in_one_call(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words as one delimited string, falling back to one call per word if the boundaries are ambiguous."""
        ids = np.array(
            self._tokenize(_DIVIDER.join([*words.to_numpy(zero_copy_only=False), ""])),
            np.uint32,
        )
        word_ends = (
            np.flatnonzero(ids == self._divider_ids[0])
            if len(self._divider_ids) == 1
            else ()
        )
        if len(word_ends) != len(words):
            return self.whole(words)
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(word_ends))),
            np.delete(ids, word_ends),
        )

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _encode_blocks(
    definition: Broadcast, end_id: int, by_word: bool, block_ids: int, batches: Batches
) -> Batches:
    encoder = _get_encoder(definition.value)

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        id_lists = (
            encoder.by_word(batch["text"]) if by_word else encoder.whole(batch["text"])
        )
        doc_offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": split_bytes(
                    ids, 4 * lengths_to_offsets(np.diff(doc_offsets) + 1)
                ),
            }
        )

    offset = 0
    for block in rebatch_by_bytes(
        map(tokenize_batch, rebatch_by_bytes(batches, "text", _BATCH_BYTES)),
        "ids",
        4 * block_ids,
    ):
        ids = concat_bytes(block["ids"]).view("<u4")
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "offset": [offset],
                "doc_ids": to_single_row_list(block["doc_id"]),
                "lengths": to_single_row_list(byte_lengths(block["ids"]) // 4),
                "block": [range_coder.encode(ids)],
            }
        )
        offset += len(ids)
        pa.default_memory_pool().release_unused()


def _decode_blocks(part_starts: dict[int, int], batches: Batches) -> Batches:
    for batch in batches:
        for part, offset, doc_ids, lengths, block in zip(*batch.columns):
            lengths = lengths.values.to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": part_starts[part.as_py()]
                    + offset.as_py()
                    + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "ids": split_bytes(
                        range_coder.decode(block.as_py()),
                        4 * lengths_to_offsets(lengths),
                    ),
                }
            )
