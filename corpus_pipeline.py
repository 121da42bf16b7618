"""Pipeline that turns raw documents into training records, each stage consuming the previous stage's output.

A stage is a function of ``(spark, docs, sf_dir)``. Every stage except the last returns rows of ``docs`` with all
columns unchanged, including any extra columns. All stages treat null text as empty, process long texts without
truncation, and return an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ridetally.llm.corpus import read_corpus_table
from ridetally.llm.decontamination import drop_contaminated
from ridetally.llm.jaccard_join import drop_near_duplicates
from ridetally.llm.queries import (
    TOXICITY_THRESHOLD,
    sizes,
    standard_mix,
    store_tokens,
    toxicity_model,
)
from ridetally.llm.stages import StagedWorkspace
from ridetally.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic, based on text alone, by a model trained on the labels in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Also drop null ids and deduplicate by id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``, based on each row's text alone."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share. Rows sharing an id and source are sampled together."""
    return standard_mix(sizes(docs)).take(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one token record per row, including duplicates, then read the records back and return their digests."""
    return store_tokens(docs, output_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result as Parquet.

    Records are written to ``output_dir``, which must be empty. It defaults to a temporary directory that exists for
    the lifetime of the Spark application.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    *filter_stages, (_, output_stage) = STAGES
    with StagedWorkspace() as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return output_stage(spark, docs, sf_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new or empty folder for the token records")
    args = parser.parse_args()
    records = run(build_session("corpus-pipeline"), args.data, args.output)
    record_count, token_count = records.selectExpr(
        "count(*)", "zeroifnull(sum(n_tokens))"
    ).first()
    print(f"wrote and read back {record_count} records with {token_count} tokens")


if __name__ == "__main__":
    main()
