"""Queries that run the corpus operators with production parameters on the tables in a dataset folder.

- ``documents``: doc_id, text, lang, source and n_chars.
- ``labels``: doc_id and ``toxic`` (0 or 1), for a subset of the documents.
- ``pages``: page_id, url and html.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, explode, expr, lit, sequence, size

from tallystar.llm import (
    cube_mixing,
    deleted_interpolation,
    divergence_quality,
    exact_dedup,
    harmonic_packing,
    language_id,
    line_templates,
    partition_join,
    toxicity,
    warc,
)
from tallystar.sources.dataset import table_path
from tallystar.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_held_out(n_folds: int) -> Column:
    """Flag rows in the one fold out of ``n_folds`` that is excluded from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def pack_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return each piece's position, token ``ids`` and their checksum."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = harmonic_packing.pack(docs, tokenizer_path, END_ID, capacity=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "pieces_per_sequence",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece with a checksum instead of token ids."""
    return pack_with_checksums(read_table(spark, folder)).drop("ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six sevenths of the corpus."""
    scores = deleted_interpolation.score_corpus(
        read_table(spark, folder), ~is_held_out(7), order=3
    ).scores
    held_out = (~col("is_training")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language, and whether it passes the quality filter."""
    docs = read_table(spark, folder).select("doc_id", "text", "lang")
    results = divergence_quality.assess_quality(
        docs, divergence_quality.fit_references(docs)
    )
    return results.select("document.doc_id", *results.drop("document").columns)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and count its monolingual spans, with 25% of documents held out of training."""
    docs = read_table(spark, folder)
    predicted = language_id.predict_language(
        language_id.fit(docs.where(~is_held_out(4)))
    )
    predictions = docs.select("doc_id", is_held_out(4), predicted.alias("predicted"))
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "predicted.lang_pred",
        "predicted.score",
        "bigint(size(predicted.spans)) AS n_spans",
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id with identical text.

    Ids increase over time, so the lower half of the id range is indexed as history. All documents are looked up in
    that index.
    """
    docs = read_table(spark, folder)
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = docs.where(col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2)
    return exact_dedup.deduplicate(docs, exact_dedup.build_index(history), history)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines with recurring templates and return each document's cleaned text and dropped line numbers."""
    docs = read_table(spark, folder).select("doc_id", "text")
    cleaned = line_templates.drop_lines(docs, line_templates.find_recurring_lines(docs))
    return cleaned.select(
        "document.*",
        "dropped_lines",
        size("dropped_lines").cast("bigint").alias("n_dropped"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, with 25% of the labels held out of training."""
    docs = read_table(spark, folder)
    model = toxicity.fit(
        docs, read_table(spark, folder, "labels").where(~is_held_out(4))
    )
    scored = docs.select(
        "doc_id", is_held_out(4), toxicity.score_toxicity(model).alias("assessed")
    )
    predicted = (
        (col("assessed.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    n_hits = size("assessed.hits").cast("bigint").alias("n_hits")
    return scored.select("doc_id", "held_out", "assessed.score", predicted, n_hits)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and read the records back."""
    archive_path = new_scratch_path(spark)
    records = warc.read_records(
        warc.write_archive(read_table(spark, folder, "pages"), archive_path),
        archive_path,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    plan = cube_mixing.plan_mix(
        read_table(spark, folder), SOURCE_WEIGHTS, share=1.0, max_copies=3
    )
    exploded = plan.withColumn("repeat", explode(sequence(lit(0), col("rows") - 1)))
    sampled_words = expr("size * ((copies + repeat) DIV rows)").alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the smallest id in its connected component, using Jaccard >= 0.85 on 4-word shingles."""
    groups = partition_join.find_near_duplicate_groups(
        read_table(spark, folder), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")
