"""Queries that run each operator on a directory of tables with production settings and return per-document summaries."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    curriculum,
    decontamination,
    language_model,
    quality_rules,
    repeated_passages,
    rule_ensemble,
    sharding,
    simhash,
    site_templates,
    token_files,
)
from tillhouse.llm.corpus import in_fold, text_or_empty
from tillhouse.storage.scratch import materialize_as_files, create_scratch_folder

# Sampling weights at the start, middle and end of training, averaging 5, 2 and 1 over time. The
# highest-weighted sources are front-loaded, and the lowest-weighted are concentrated at the end.
SCHEDULES = ((7, 5, 3), (1, 2, 3), (0, 1, 2))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 24
MIN_QUALITY = 0.3
SIMHASH_DISTANCE, SIMHASH_SHINGLE = 2, 3
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# Folds held out from training for evaluation, as (number of folds, fold index).
QUALITY_HOLDOUT_FOLD = 5, 0
LANGUAGE_HOLDOUT_FOLD = 7, 2


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").filter(
        ~in_fold(*QUALITY_HOLDOUT_FOLD)
    )


def round_trip_token_files(
    documents: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Write token files to ``folder`` (a scratch folder by default), read them back and summarise each document."""
    spark = documents.sparkSession
    folder = folder or f"{create_scratch_folder(spark)[1]}/tokens"
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_files.write_tokens(
        documents, folder, tokenizer_path, END_ID, by_word=True, order=order
    )
    return (
        token_files.read_tokens(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a hash of the matched item ids."""
    documents, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    documents = read_table(spark, source_dir, "documents")
    scores = language_model.train_and_score(
        documents, create_scratch_folder(spark)[1], ~in_fold(*LANGUAGE_HOLDOUT_FOLD)
    )
    held_out = (~F.col("learned")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's probability of good quality from a rule ensemble trained on 4/5 of the labels."""
    documents = read_table(spark, source_dir, "documents")
    model = rule_ensemble.fit(documents, read_training_labels(spark, source_dir))
    scores = rule_ensemble.score(documents, model).select("row.doc_id", "score")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT_FOLD).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first position."""
    document_sizes = read_table(spark, source_dir, "documents").select(
        "doc_id",
        "source",
        curriculum.word_count().alias("size"),
        curriculum.sampling_order_key().alias("draw"),
    )
    documents = materialize_as_files(document_sizes)
    schedules = curriculum.assign_schedules_round_robin(documents, SCHEDULES)
    plan = curriculum.plan_mix(
        documents, schedules, MIX_BUDGET, MAX_EPOCHS, F.col("size"), F.col("draw")
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    position_bounds = F.array_min("positions").alias("first_position"), F.array_max(
        "positions"
    ).alias("last_position")
    mix = plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, *position_bounds
    )
    return mix.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    texts = site_templates.extract_text(read_table(spark, source_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select("row.page_id", "row.url", "text", n_chars, "template_blocks")


def token_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's location in the compressed token files and a checksum of its token ids."""
    return round_trip_token_files(read_table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of bytes that repeat an earlier 100-byte span and a hash of the remaining text."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, source_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_groups(
        read_table(spark, source_dir, "documents"), SIMHASH_DISTANCE, SIMHASH_SHINGLE
    )
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select(
        "key.doc_id", fingerprint, F.col("first.doc_id").alias("component_id")
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by byte size."""
    id_and_checksum = F.struct("doc_id", F.crc32(text_or_empty()).alias("text_crc32"))
    return sharding.assign_shards(
        read_table(spark, source_dir, "documents"), NUM_SHARDS, row=id_and_checksum
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    documents = read_table(spark, source_dir, "documents")
    results = quality_rules.evaluate_quality(
        documents, quality_rules.fit(documents, read_training_labels(spark, source_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "row.doc_id", *count_columns, "base_failed", "kept", "probability"
    )
