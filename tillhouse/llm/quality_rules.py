"""Filter documents with fixed thresholds on word count, repetition and a calibrated n-gram classifier.

The classifier is a logistic regression on the relative frequencies of hashed word and character
n-grams, so its size is fixed. Platt scaling, fitted on out-of-fold predictions, converts its margin
to a probability. Metrics and scores are computed in one pass over Arrow batches, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    rebatch_by_bytes,
    byte_lengths,
    lengths_to_run_ids,
    concat_ranges,
    encode_row_keys,
    split_words,
)
from tillhouse.llm.corpus import with_optimizer_barrier, valid_utf8_text
from tillhouse.llm.labelled import sample_labelled_documents, logistic
from tillhouse.storage.scratch import ship_package

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5

_BUCKET_BITS = 18
_WORD_GRAMS, _CHAR_GRAMS = 2, 3
_EPOCHS, _LEARNING_RATE, _FOLDS = 6, 20.0, 3
_BATCH_BYTES = 1 << 19
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"

# Sparse feature vector for one text: its n-gram hash buckets and their relative frequencies.
_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """Calibrated weights per hash bucket. A text's log-odds are ``bias`` plus the mean weight of each n-gram type."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for buckets, starts, counts in _hash_ngrams(texts, words):
            boundaries = np.minimum(
                np.column_stack([starts, starts + counts]).ravel(), len(buckets)
            )
            sums = np.add.reduceat(
                np.append(self.weights.take(buckets), 0), boundaries
            )[::2]
            margins += np.divide(
                sums, counts, out=np.zeros(len(texts)), where=counts > 0
            )
        return logistic(margins)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
) -> NgramModel:
    """Fit the classifier on up to ``max_examples`` untruncated labelled documents totalling at most ``max_bytes``.

    Documents larger than an eighth of ``max_bytes`` are excluded from training but can still be scored.
    With only one class, all documents get the same score; with no labels, they score 0.5 and pass.
    """
    text_bytes = F.octet_length("text")
    sample = sample_labelled_documents(documents, labels, max_examples).where(
        text_bytes <= max_bytes // 8
    )
    capped_sample = sample.withColumn(
        "total", F.sum(text_bytes).over(Window.orderBy("draw"))
    ).where(F.col("total") <= max_bytes)
    table = capped_sample.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )
    batches = rebatch_by_bytes(table.to_batches(), "text", _BATCH_BYTES)
    examples = [
        example for batch in batches for example in _build_examples(batch["text"])
    ]
    targets = table["label"].to_numpy()

    folds = np.arange(len(targets)) % _FOLDS
    fold_weights = [
        _fit_adagrad(examples, targets, np.flatnonzero(folds != fold))
        for fold in range(_FOLDS)
    ]
    out_of_fold_margins = [
        fold_weights[fold][-1] + fold_weights[fold][buckets] @ frequencies
        for fold, (buckets, frequencies) in zip(folds, examples)
    ]
    slope, intercept = _fit_platt_scaling(np.array(out_of_fold_margins), targets)
    weights = slope * np.mean(fold_weights, axis=0)
    return NgramModel(weights[:-1], float(weights[-1] + intercept))


def evaluate_quality(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``row`` (a struct of all input columns, whatever their names), full-text metrics and filter flags.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur
    more than once) and the model's ``probability`` of good quality. ``base_failed`` is true if the text
    is too short or too repetitive; ``kept`` is true if it is neither and meets ``MIN_PROBABILITY``.

    Null text is treated as empty and fails. Results depend only on the text, so duplicate rows and
    null ids need no special handling. Empty input returns no rows.
    """
    ship_package(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_METRICS_SCHEMA)
    def metrics_udf(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                _compute_metrics(batch["text"], broadcast_model.value)
                for batch in batches
            ]
        )

    metrics_df = documents.select(
        F.struct("*").alias("row"),
        with_optimizer_barrier(metrics_udf(valid_utf8_text())).alias("measures"),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    passes_filter = ~base_failed & (F.col("probability") >= MIN_PROBABILITY)
    return metrics_df.select("row", "measures.*").withColumns(
        {"base_failed": base_failed, "kept": passes_filter}
    )


def _compute_metrics(texts: pa.Array, model: NgramModel) -> pa.StructArray:
    words = split_words(texts)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[lengths_to_offsets(words.counts)]),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "probability": model.probabilities(texts, words),
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = byte_lengths(pc.ascii_trim_whitespace(lines)) > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_non_blank]
    codes = lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    _, first_occurrences = np.unique(
        encode_row_keys([text_indices, codes]), return_index=True
    )
    return np.bincount(np.delete(text_indices, first_occurrences), minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    text_indices = lengths_to_run_ids(words.counts)
    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1],
        np.maximum(words.counts - ngram_size + 1, 0),
    )
    ngram_keys = encode_row_keys(
        [
            text_indices[starts],
            *(words.codes[starts + offset] for offset in range(ngram_size)),
        ]
    )
    _, inverse, ngram_counts = np.unique(
        ngram_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[starts[ngram_counts[inverse] > 1, None] + np.arange(ngram_size)] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))


def _hash_ngrams(
    texts: pa.Array, words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the concatenated hash buckets of all texts, and each text's start offset and count."""
    word_hashes = pd.util.hash_array(
        words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    for tokens, counts, max_order in (
        (word_hashes.astype(np.uint32)[words.codes], words.counts, _WORD_GRAMS),
        (code_points, pc.utf8_length(texts).to_numpy(), _CHAR_GRAMS),
    ):
        hashes = np.ones(len(tokens) + 1, np.uint32)
        for offset in range(max_order):
            hashes = (hashes[:-1] + tokens[offset:]) * np.uint32(0x9E3779B1)
            yield hashes >> (32 - _BUCKET_BITS), lengths_to_offsets(counts)[
                :-1
            ], np.maximum(counts - offset, 0)


def _build_examples(texts: pa.Array) -> Iterator[_Example]:
    hashed_ngrams = list(_hash_ngrams(texts, split_words(texts)))
    for text_index in range(len(texts)):
        buckets_by_type = [
            buckets[starts[text_index] : starts[text_index] + counts[text_index]]
            for buckets, starts, counts in hashed_ngrams
        ]
        sizes = np.array([len(type_buckets) for type_buckets in buckets_by_type])
        buckets, inverse = np.unique(
            np.concatenate(buckets_by_type), return_inverse=True
        )
        yield buckets, np.bincount(inverse, 1 / np.repeat(sizes, sizes)).astype(
            np.float32
        )


def _fit_adagrad(
    examples: Sequence[_Example], targets: np.ndarray, train_indices: np.ndarray
) -> np.ndarray:
    """Minimise logistic loss on ``train_indices`` with AdaGrad. Return the bucket weights followed by the bias."""
    weights = np.zeros((1 << _BUCKET_BITS) + 1)
    squared_gradients = np.full(1 << _BUCKET_BITS, 0.01)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for index in rng.permutation(train_indices):
            buckets, frequencies = examples[index]
            buckets = buckets.astype(np.intp)
            error = (
                logistic(weights[-1] + weights[buckets] @ frequencies) - targets[index]
            )
            if abs(error) > 1e-3:
                squared_gradients[buckets] += (error * frequencies) ** 2
                weights[buckets] -= (
                    _LEARNING_RATE
                    * error
                    * frequencies
                    / np.sqrt(squared_gradients[buckets])
                )
                weights[-1] -= 0.1 * error
    return weights


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds. Label smoothing avoids overconfidence on small samples."""
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    if not (n_positive and n_negative):
        return 0.0, float(np.log((n_positive + 1) / (n_negative + 1)))
    smoothed_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # Use an upper bound on the Hessian so that every step decreases the loss.
    inverse_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    coefficients = np.zeros(2)
    for _ in range(1000):
        coefficients -= inverse_hessian_bound @ (
            design.T @ (logistic(design @ coefficients) - smoothed_targets)
        )
    return float(coefficients[0]), float(coefficients[1])
