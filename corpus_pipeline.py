"""Convert raw documents to token files: filter by quality, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
Every stage except the last returns rows from its input with the schema unchanged.
Null text is treated as an empty string, and every stage accepts an empty table.

    spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import curriculum, decontamination, queries, rule_ensemble, simhash
from tillhouse.llm.corpus import storage_order_key
from tillhouse.session import build_session
from tillhouse.storage.scratch import drop_scratch, materialize_as_files


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a rule ensemble on the quality labels and drop low-scoring rows. Keep all rows if there are no labels."""
    model = rule_ensemble.fit(docs, queries.read_training_labels(spark, sf_dir))
    return (
        rule_ensemble.score(docs, model)
        .filter(F.col("score") >= queries.MIN_QUALITY)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Identical rows are also deduplicated."""
    return simhash.one_of_each_group(
        docs, queries.SIMHASH_DISTANCE, queries.SIMHASH_SHINGLE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark. Uncontaminated rows with the same ID are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times according to the curriculum and return the rows in training order."""
    schedules = curriculum.assign_schedules_round_robin(docs, queries.SCHEDULES)
    return curriculum.expand_to_training_order(
        curriculum.plan_mix(docs, schedules, queries.MIX_BUDGET, queries.MAX_EPOCHS)
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files in training order and return an index of their offsets."""
    return queries.round_trip_token_files(docs, folder, order=storage_order_key(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *selection_stages, (_, output_stage) = STAGES
    for _, stage in selection_stages:
        docs = materialize_as_files(stage(spark, docs, sf_dir))
    return output_stage(spark, docs, sf_dir, token_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "source_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="a new folder for the token files and their index"
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.source_dir, f"{args.output_dir}/tokens").write.parquet(
        f"{args.output_dir}/index"
    )
    drop_scratch(spark)


if __name__ == "__main__":
    main()
