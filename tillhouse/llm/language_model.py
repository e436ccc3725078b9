"""Train an n-gram language model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus and is never loaded onto a single machine. It
consists of a vocabulary table and many small trie shards (:mod:`tillhouse.llm.ngram_trie`). N-grams
are sharded by their first two words, which spreads even the most frequent word across all shards.

Documents are processed in chunks of a few megabytes. A single join resolves each chunk's distinct
words to ids. The chunk then sends its distinct n-grams to their shards as one packed message per
shard (the ``parcel`` column): with counts for training, or as lookup requests for scoring. This
limits skew, since even a phrase that makes up a third of the corpus is shuffled only once per chunk.
No step loops over individual messages, so they can be as small as a single n-gram.
"""

import json
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import ngram_trie, varints
from tillhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    rebatch_by_bytes,
    split_bytes,
    distinct,
    concat_bytes,
    to_single_row_list,
    concat_ranges,
    encode_row_keys,
    split_words,
)
from tillhouse.llm.corpus import numbered, get_shuffle_partitions, text_or_empty
from tillhouse.storage.scratch import (
    Stage,
    ensure_folder,
    get_qualified_uri,
    materialize_as_files,
    ship_package,
    staging,
    store,
)

CHUNK_BYTES = 8 << 20
TOKENS_PER_TRIE = 1_000_000

# Terminates each document and is the context of its first word. Words never contain whitespace, so it cannot collide.
_END_TOKEN = "\n"

# A word's chunk-local code is packed into one integer with its id. No document can have more distinct words than fit.
_CODE_BITS = 29

# Batch sizes for packing (in n-grams) and unpacking (in bytes).
_PACKED_GRAMS, _UNPACKED_BYTES = 1 << 16, 2 << 20

_CHUNK_TEXTS_SCHEMA = (
    "chunk long, doc_ids array<long>, learned array<boolean>, lengths array<long>"
)
_SHARD_MESSAGE_SCHEMA = "shard int, chunk long, parcel binary"
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class _Model:
    """Model metadata that is broadcast to every task.

    Ids are assigned by descending count, so word counts are run-length encoded: the words with count
    ``counts[i]`` end at id ``ends[i]`` (exclusive). N tokens have at most sqrt(2N) distinct counts.
    """

    folder: str
    order: int
    shards: int
    counts: list[int]
    ends: list[int]
    empty_shards: frozenset[int] = frozenset()

    @property
    def size(self) -> int:
        """The vocabulary size, which is also the id of every out-of-vocabulary word."""
        return self.ends[-1] if self.ends else 0

    @property
    def tokens(self) -> int:
        return int(np.dot(self.counts, np.diff([0, *self.ends])))

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        return np.array([*self.counts, 0])[np.searchsorted(self.ends, ids, "right")]

    def trie(self, shard: int) -> str | None:
        return (
            None if shard in self.empty_shards else f"{self.folder}/tries/{shard}.arrow"
        )

    def save(self) -> None:
        file_system, path = ngram_trie.resolve_uri(f"{self.folder}/model.json")
        with file_system.open_output_stream(path) as stream:
            stream.write(json.dumps(vars(self), default=sorted).encode())

    @staticmethod
    def load(folder: str) -> "_Model":
        file_system, path = ngram_trie.resolve_uri(f"{folder}/model.json")
        with file_system.open_input_stream(path) as stream:
            metadata = json.loads(stream.read())
        return _Model(
            **metadata
            | {"folder": folder, "empty_shards": frozenset(metadata["empty_shards"])}
        )


def train(documents: DataFrame, folder: str, order: int = 3) -> None:
    """Train an n-gram model of the given ``order`` on all documents and write it to a new folder on shared storage."""
    with staging(documents.sparkSession) as stage:
        _train(documents, folder, order, F.lit(True), stage)


def score(documents: DataFrame, folder: str) -> DataFrame:
    """Score each row with the model in ``folder``.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    an add-one smoothed unigram model) and ``score`` (log10 probability under the n-gram model).

    Null text is treated as empty and has only the end token; long texts are not truncated. Each input
    row produces one output row, even if its id is null or duplicated, and training does not
    deduplicate rows. Other columns are ignored. Empty input returns no rows, and a model trained on
    an empty corpus scores every row as 0.
    """
    spark = documents.sparkSession
    model = _Model.load(get_qualified_uri(spark, folder))
    with staging(spark) as stage:
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        chunks = stage(
            _assign_word_ids(
                stage(_build_chunks(documents, F.lit(False))), vocabulary, model
            )
        )
        return _score(chunks, model, stage).drop("learned")


def train_and_score(
    documents: DataFrame, folder: str, train_filter: Column, order: int = 3
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and :func:`score` all rows, tokenizing each document only once.

    The additional ``learned`` column indicates whether a row was used for training.
    """
    with staging(documents.sparkSession) as stage:
        return _score(*_train(documents, folder, order, train_filter, stage), stage)


def _train(
    documents: DataFrame, folder: str, order: int, train_filter: Column, stage: Stage
) -> tuple[DataFrame, _Model]:
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = documents.sparkSession
    with staging(spark) as temp_stage:
        tokenized = temp_stage(_build_chunks(documents, train_filter))
        vocabulary = store(
            _build_vocabulary(tokenized, temp_stage), f"{folder}/vocabulary"
        )
        runs = (
            vocabulary.groupBy("count")
            .agg(F.max("id") + 1)
            .orderBy(F.desc("count"))
            .collect()
        )
        model = _Model(
            get_qualified_uri(spark, folder),
            order,
            0,
            [count for count, _ in runs],
            [end for _, end in runs],
        )
        chunks = stage(_assign_word_ids(tokenized, vocabulary, model))

    model = replace(
        model,
        shards=max(
            model.tokens // TOKENS_PER_TRIE + 1, spark.sparkContext.defaultParallelism
        ),
    )
    broadcast_model = spark.sparkContext.broadcast(model)
    ensure_folder(spark, f"{folder}/tries")
    messages = _partition_by_shard(
        chunks.mapInArrow(
            partial(_count_ngrams, broadcast_model), _SHARD_MESSAGE_SCHEMA
        ),
        model,
    )
    built_shards = stage(
        messages.groupBy("shard").applyInArrow(
            lambda table: _build_trie(broadcast_model, table), "shard int"
        )
    )
    empty_shards = spark.range(model.shards).subtract(built_shards).collect()
    model = replace(model, empty_shards=frozenset(shard for (shard,) in empty_shards))
    model.save()
    return chunks, model


def _score(chunks: DataFrame, model: _Model, stage: Stage) -> DataFrame:
    broadcast_model = chunks.sparkSession.sparkContext.broadcast(model)
    requests = _partition_by_shard(
        chunks.mapInArrow(
            partial(_build_lookup_requests, broadcast_model), _SHARD_MESSAGE_SCHEMA
        ),
        model,
    ).sortWithinPartitions("shard")
    responses = stage(
        requests.mapInArrow(
            partial(_serve_lookup_requests, broadcast_model), _SHARD_MESSAGE_SCHEMA
        )
    )
    cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
    return materialize_as_files(
        cogrouped.applyInArrow(
            lambda chunk, messages: _score_chunk(broadcast_model, chunk, messages),
            _SCORES_SCHEMA,
        )
    )


def _build_chunks(documents: DataFrame, train_filter: Column) -> DataFrame:
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), train_filter.eqNullSafe(True), text_or_empty()
    )
    schema = (
        f"{_CHUNK_TEXTS_SCHEMA}, codes binary, words array<string>, counts array<long>"
    )
    return texts.toDF("doc_id", "learned", "text").mapInArrow(_tokenize_batches, schema)


def _build_vocabulary(chunks: DataFrame, stage: Stage) -> DataFrame:
    partial_counts = (
        chunks.select(F.inline(F.arrays_zip("words", "counts")))
        .toDF("word", "count")
        .where(F.col("count") > 0)
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    return numbered(
        word_counts, [F.desc("count"), F.asc("word")], stage
    ).withColumnRenamed("number", "id")


def _assign_word_ids(
    chunks: DataFrame, vocabulary: DataFrame, model: _Model
) -> DataFrame:
    """Replace each chunk's words with their vocabulary ids."""
    words = chunks.select("chunk", F.posexplode("words").alias("code", "word"))
    packed_entry = F.shiftleft("id", _CODE_BITS) + F.col("code")
    entries = (
        words.join(vocabulary, "word")
        .groupBy("chunk")
        .agg(F.collect_list(packed_entry).alias("entries"))
    )
    joined = chunks.drop("words", "counts").join(entries, "chunk", "left")
    return joined.mapInArrow(
        partial(_remap_word_ids, model.size),
        f"{_CHUNK_TEXTS_SCHEMA}, ids binary, tokens binary",
    )


def _partition_by_shard(messages: DataFrame, model: _Model) -> DataFrame:
    return messages.repartitionById(
        min(model.shards, get_shuffle_partitions(messages)), F.col("shard")
    )


def _tokenize_batches(batches: Batches) -> Batches:
    for batch_index, batch in enumerate(rebatch_by_bytes(batches, "text", CHUNK_BYTES)):
        vocabulary, codes, counts = split_words(pc.ascii_lower(batch["text"]))
        codes = np.insert(codes, np.cumsum(counts), len(vocabulary))
        train_mask = np.repeat(
            batch["learned"].to_numpy(zero_copy_only=False), counts + 1
        )
        yield pa.record_batch(
            {
                "chunk": [TaskContext.get().partitionId() << 32 | batch_index],
                "doc_ids": to_single_row_list(batch["doc_id"]),
                "learned": to_single_row_list(batch["learned"]),
                "lengths": to_single_row_list(counts + 1),
                "codes": varints.pack(codes),
                "words": to_single_row_list(
                    pa.concat_arrays(
                        [vocabulary.cast(pa.string()), pa.array([_END_TOKEN])]
                    )
                ),
                "counts": to_single_row_list(
                    np.bincount(codes[train_mask], minlength=len(vocabulary) + 1)
                ),
            }
        )


def _remap_word_ids(unknown_id: int, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        codes, _ = varints.unpack(row["codes"])
        code_to_id = np.full(codes.max() + 1, unknown_id)
        entries = row["entries"].flatten().to_numpy()
        code_to_id[entries & (1 << _CODE_BITS) - 1] = entries >> _CODE_BITS
        ids, ranks = np.unique(code_to_id, return_inverse=True)
        row_with_ids = row.drop_columns(["codes", "entries"]).append_column(
            "ids", varints.pack(np.diff(ids, prepend=0))
        )
        yield row_with_ids.append_column("tokens", varints.pack(ranks[codes]))


class _Ngrams(NamedTuple):
    """The n-grams of a chunk, with the indices needed to deduplicate them.

    ``shards`` and ``words`` describe each token's n-gram. ``examples`` holds one representative token
    index per distinct n-gram, sorted by shard. ``kinds`` maps each token to its distinct n-gram.
    """

    shards: np.ndarray
    words: list[np.ndarray]
    examples: np.ndarray
    kinds: np.ndarray


class _Chunk:
    """A decoded chunk row. ``tokens`` indexes into ``ids``, the sorted vocabulary ids that occur in the chunk."""

    def __init__(self, row: pa.RecordBatch, model: _Model) -> None:
        self.model = model
        self.number = row["chunk"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.learned, self.lengths = (
            np.asarray(row[name][0].values) for name in ("learned", "lengths")
        )
        self.ids = np.cumsum(varints.unpack(row["ids"])[0])
        self.tokens = varints.unpack(row["tokens"])[0].astype(np.int32)

    def distinct_grams(self, only_learned: bool = False) -> _Ngrams:
        """Build and deduplicate one n-gram per token, starting at the previous token and right-padded with end tokens."""
        end_token = self.tokens[-1]
        words = [np.roll(self.tokens, 1), self.tokens]
        while len(words) < self.model.order:
            words.append(
                np.where(
                    words[-1] == end_token,
                    end_token,
                    np.roll(self.tokens, 1 - len(words)),
                )
            )
        hashes = pd.util.hash_array(self.ids).astype(np.uint32).take(self.tokens)
        columns = [
            (np.roll(hashes, 1) * 3 + hashes >> 1) // (2**31 // self.model.shards + 1),
            *words,
        ]
        if only_learned:
            train_mask = np.repeat(self.learned, self.lengths)
            columns = [column[train_mask] for column in columns]
        return _Ngrams(columns[0], columns[1:], *distinct(encode_row_keys(columns)))

    def parcels(self, ngrams: _Ngrams, *extra_columns: np.ndarray) -> Batches:
        """Yield one message per shard, packing each distinct n-gram's word ids followed by its ``extra_columns`` values."""
        shards = ngrams.shards.take(ngrams.examples)
        shard_offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for shard_group in filter(
            len,
            np.array_split(
                np.arange(len(shard_offsets) - 1), 1 + len(shards) // _PACKED_GRAMS
            ),
        ):
            offsets = shard_offsets[shard_group[0] : shard_group[-1] + 2]
            group_slice = slice(offsets[0], offsets[-1])
            ids = (
                self.ids.take(words.take(ngrams.examples[group_slice]))
                for words in ngrams.words
            )
            rows = np.column_stack(
                [*ids, *(column[group_slice] for column in extra_columns)]
            )
            routing_keys = {
                "shard": shards[offsets[:-1]].astype(np.int32),
                "chunk": np.full(len(shard_group), self.number),
            }
            payloads = varints.pack(
                rows.ravel(), rows.shape[1] * (offsets - offsets[0])
            )
            yield pa.record_batch(routing_keys | {"parcel": payloads})


def _iter_rows(batches: Batches) -> Batches:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _count_ngrams(model: Broadcast, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        chunk = _Chunk(row, model.value)
        ngrams = chunk.distinct_grams(only_learned=True)
        yield from chunk.parcels(ngrams, np.bincount(ngrams.kinds))


def _build_trie(shared: Broadcast, messages: pa.Table) -> pa.Table:
    model: _Model = shared.value
    batches = rebatch_by_bytes(messages.to_batches(), "parcel", _UNPACKED_BYTES)
    ngrams_with_counts = (
        np.concatenate([varints.unpack(batch["parcel"])[0] for batch in batches])
        .reshape(-1, model.order + 1)
        .T
    )
    ngram_trie.write_trie(
        model.trie(messages["shard"][0].as_py()),
        ngrams_with_counts[:-1],
        ngrams_with_counts[-1],
        model.word_counts,
    )
    return messages.select(["shard"]).slice(0, 1)


def _build_lookup_requests(model: Broadcast, batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        chunk = _Chunk(row, model.value)
        yield from chunk.parcels(chunk.distinct_grams())


def _serve_lookup_requests(shared: Broadcast, batches: Batches) -> Batches:
    """Look up the requested n-grams in their tries and yield the stored values. Requests arrive sorted by shard."""
    model: _Model = shared.value
    for batch in rebatch_by_bytes(batches, "parcel", _UNPACKED_BYTES):
        for shard in pc.unique(batch["shard"]):
            requests = batch.filter(pc.equal(batch["shard"], shard))
            word_ids, offsets = varints.unpack(requests["parcel"])
            lookup_results = ngram_trie.lookup_ngrams(
                model.trie(shard.as_py()), word_ids.reshape(-1, model.order).T
            )
            responses = split_bytes(
                lookup_results.T.ravel(), offsets // model.order * len(lookup_results)
            )
            yield requests.drop_columns("parcel").append_column("parcel", responses)


def _score_chunk(shared: Broadcast, row: pa.Table, responses: pa.Table) -> pa.Table:
    model: _Model = shared.value
    chunk = _Chunk(row.to_batches()[0], model)
    lookup_results = concat_bytes(
        responses.sort_by("shard")["parcel"].combine_chunks()
    ).reshape(-1, 2 * model.order - 3)
    quantised_terms = iter(lookup_results.take(chunk.distinct_grams().kinds, axis=0).T)
    counts = model.word_counts(chunk.ids)
    unigram_probability = ((counts + 1) / (model.tokens + model.size + 1))[chunk.tokens]
    probability = (
        ngram_trie.QUANTISATION_LEVELS[next(quantised_terms)]
        + ngram_trie.backoff_weight(counts)[np.roll(chunk.tokens, 1)]
        * unigram_probability
    )
    token_positions = concat_ranges(np.zeros_like(chunk.lengths), chunk.lengths)
    for lag in range(1, model.order - 1):
        backoff, ngram_probability = (
            ngram_trie.QUANTISATION_LEVELS[np.roll(next(quantised_terms), lag)]
            for _ in range(2)
        )
        probability = np.where(
            token_positions >= lag,
            ngram_probability + backoff * probability,
            probability,
        )
    sum_by_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(chunk.lengths)[:-1]
    )
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "learned": chunk.learned,
            "n_tokens": chunk.lengths,
            "n_known": sum_by_document((counts > 0)[chunk.tokens], dtype=np.int64),
            "train_tokens": np.full(len(chunk.lengths), model.tokens),
            "base_score": sum_by_document(np.log10(unigram_probability)),
            "score": sum_by_document(np.log10(np.minimum(probability, 1))),
        }
    )
