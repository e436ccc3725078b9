"""Build a bounded sample of labelled documents for training the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import valid_utf8_text


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``draw`` (a deterministic sampling key) for up to ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Multiple labels for an id are averaged, and null
    labels are ignored. If several documents share an id, the label is assigned to the text that sorts first.
    """
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .dropna()
    )
    matched_labels = mean_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy("draw", "label").agg(F.min(valid_utf8_text()).alias("text"))


def logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
