"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the dataset folder. Every stage except the last
returns documents with the same columns as its input.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallystar.llm import (
    cube_mixing,
    divergence_quality,
    line_templates,
    partition_join,
)
from tallystar.llm.queries import SOURCE_WEIGHTS, pack_with_checksums, read_table
from tallystar.session import build_session
from tallystar.sources import files
from tallystar.sources.scratch import stage, working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and are close to a corpus language. Null and empty texts are dropped."""
    assessed = divergence_quality.assess_quality(
        docs, divergence_quality.fit_references(docs)
    )
    return assessed.where("kept").select("document.*")


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring lines from all but their first document, so one copy of a duplicated text is retained.

    Documents left without words by this step are dropped, and ``n_chars`` is recomputed for modified texts. Other rows
    pass through unchanged.
    """
    cleaned = line_templates.drop_lines(
        docs, line_templates.find_recurring_lines(docs, keep_first=True)
    )
    is_changed = size("dropped_lines") > 0
    document = col("document")
    cleaned = cleaned.where(~is_changed | document.text.rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length(document.text)).otherwise(document.n_chars)
        cleaned = cleaned.withColumn("document", document.withField("n_chars", n_chars))
    return cleaned.select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% 5-word shingle similarity, keeping the smallest id per group. Texts without words are kept."""
    groups = partition_join.find_near_duplicate_groups(
        docs, shingle_words=5, threshold=0.8
    )
    return partition_join.keep_one_of_each(docs, groups)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that every source, including null, meets its target weight.

    Each document appears at most three times, and copies keep the original id.
    """
    return cube_mixing.resample(
        docs, cube_mixing.plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_copies=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences and return every chunk with its token ids.

    Repeated documents are packed independently, and null text is treated as empty.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with working_tables(spark) as materialize:
        for stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run the pipeline, write each stage's table under ``output``, and return the paths by stage name.

    A rerun resumes after the last completed stage. Each attempt writes to a new folder and is committed by a
    ``_FINISHED`` marker that names it, so nothing is overwritten. Raises ``FileExistsError`` if ``output`` was created
    for a different dataset folder. Use a new ``output`` if the documents change, too.
    """
    marker_path = f"{output}/_DATASET"
    dataset_path = files.qualify_path(spark, sf_dir)
    if not files.exists(spark, marker_path):
        files.write_marker(spark, marker_path, dataset_path)
    elif files.read_marker(spark, marker_path) != dataset_path:
        raise FileExistsError(f"{output} holds the stages of another dataset")
    docs, paths = read_table(spark, sf_dir), {}
    for name, stage_fn in STAGES:
        finished_markers = files.glob(spark, f"{output}/{name}/_FINISHED-*")
        attempt_id = (
            finished_markers[0].rpartition("-")[2]
            if finished_markers
            else uuid.uuid4().hex
        )
        paths[name] = f"{output}/{name}/{attempt_id}"
        if not finished_markers:
            stage_fn(spark, docs, sf_dir).write.parquet(paths[name])
            files.write_marker(spark, f"{output}/{name}/_FINISHED-{attempt_id}")
        docs = spark.read.parquet(paths[name])
    return paths


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("dataset", help="folder that holds documents.parquet")
    parser.add_argument(
        "output", help="folder for the stages' tables; name it again to resume"
    )
    args = parser.parse_args()
    spark = build_session()
    for name, path in write_stages(spark, args.dataset, args.output).items():
        print(f"{name:16} {spark.read.parquet(path).count():>14,} rows  {path}")


if __name__ == "__main__":
    main()
