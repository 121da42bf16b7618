"""Small corpora. Every text here, the abusive and the garbled ones too, is made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key count salt spans cut lines removed leaks score sketch size draw copies n_words id a.b".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def apply_word_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[position : position + num_deleted] = [
            f"x{generate_text(rng, 1)}"
        ] * num_inserted
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: dict[int, str | None] | list[str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, list(rows), "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)


_RNG = random.Random(0)
PLAIN = generate_text(_RNG, 50)
OTHER = generate_text(_RNG, 50)
LONG = generate_text(_RNG, 200_000)
# Covers null ids, texts and sources; empty, blank and very long texts; a duplicate row; and an id with two texts.
EDGE_CASE_ROWS = [
    (None, OTHER, "web"),
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", None),
    (4, PLAIN, "web"),
    (4, PLAIN, "web"),
    (5, "one", "news"),
    (5, "two", "news"),
    (2**63 - 1, f"{LONG}\n{PLAIN}", "news"),
    (-(2**63), "🚲" * 400_000, ""),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of :data:`EDGE_CASE_ROWS` with an extra column for each name in :data:`CONFLICTING_COLUMNS`."""
    schema = "doc_id long, text string, source string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return table(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS], schema
    )


def preserves_other_columns(rows: list, *overwritten_columns: str) -> bool:
    return all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
