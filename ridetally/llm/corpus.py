"""Corpus table access and document helpers shared by all operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD_PATTERN)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row per ``key``, as required by operators that relate rows to each other.

    Rows with a null key are dropped. Among duplicates, the row whose JSON representation sorts last is kept. The
    duplicate check reads only the key column, so full rows are not shuffled when the keys are already unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if not df.groupBy(F.col(key).alias("key")).count().filter("count > 1").count():
        return df
    keyed_rows = df.select(F.col(key).alias("key"), F.struct("*").alias("row"))
    return (
        keyed_rows.groupBy("key")
        .agg(F.max_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
