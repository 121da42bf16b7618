"""Predefined corpus queries: functions of ``(spark, data_dir)`` that run one operator over a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.llm.capture_index import build_capture_histories
from ridetally.llm.corpus import read_corpus_table, text_or_empty, word_count
from ridetally.llm.decontamination import mark_leaks
from ridetally.llm.jaccard_join import similarity_classes
from ridetally.llm.line_dedup import remove_repeated_lines
from ridetally.llm.mixing import MixPlan, plan_mix, round_robin_weights
from ridetally.llm.quality import fit_quality
from ridetally.llm.substring_dedup import remove_repeated_spans
from ridetally.llm.token_records import read_token_records, write_token_records
from ridetally.llm.toxicity import ToxicityModel, fit_toxicity
from ridetally.llm.warc import write_archives
from ridetally.sources.scratch import materialize, get_work_folder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 over five-word shingles."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item with at most 20% of its words edited, and report the closest item."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    closest = F.array_min(
        F.transform(
            "leaks",
            lambda leak: F.struct(leak.edits.alias("n"), leak.item_id.alias("id")),
        )
    )
    return mark_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        closest["id"].alias("closest_item"),
        closest["n"].alias("edits"),
    )


def token_record_digests(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records, and show each record's place, length and checksum as read back."""
    return store_tokens(read_corpus_table(spark, data_dir, "documents"), work_dir)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word spans and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=35,
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with one of three folds held out."""
    scored = toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _select_predictions(scored, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with round-robin source weights 1, 2, 3."""
    doc_sizes = materialize(sizes(read_corpus_table(spark, data_dir, "documents")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return (
        standard_mix(doc_sizes)
        .decide(doc_sizes)
        .select("doc_id", "size", "source_size", "target", sampled_words, "copies")
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "text",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using only positive labels, with the labels of one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    trusted = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _select_predictions(
        fit_quality(docs, trusted).score(docs), held_out, QUALITY_THRESHOLD
    )


def archived_captures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC archives, then read back each record with its position in the merged index."""
    path = get_work_folder(spark, work_dir).path
    write_archives(read_corpus_table(spark, data_dir, "pages"), path)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_histories(spark, path).select(
        *record_cols, "url_key", "timestamp", "position", "capture_no"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, with one of three folds held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``source`` and its ``size`` in words."""
    return docs.select("doc_id", "source", word_count().alias("size"))


def standard_mix(doc_sizes: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix with round-robin source weights 1, 2, 3 and at most three passes over any source."""
    return plan_mix(
        doc_sizes, round_robin_weights([1, 2, 3]), budgets=[1.0], max_passes=3
    )


def store_tokens(
    docs: DataFrame, work_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records with the 50k byte-level vocabulary and end id 0, then digest each from the files.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    path = get_work_folder(docs.sparkSession, work_dir).path
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    write_token_records(docs, path, vocab_path, end_id=0)
    records = read_token_records(spark, path, packed=True)
    return records.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3) == 1


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
