"""Writers for the tables that a job owns in its output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallystar.sources import files


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Write an ownership marker next to ``path``, or raise ``FileExistsError`` if it holds data but has no marker.

    This prevents a mistyped output directory from overwriting unrelated files.
    """
    parent, name = files.qualify_path(spark, path).rsplit("/", 1)
    marker_path = f"{parent}/_{name}.tallystar"
    if not files.exists(spark, marker_path):
        if files.is_nonempty_path(spark, path):
            raise FileExistsError(
                f"{path} was not written by tallystar and will not be replaced"
            )
        files.write_marker(spark, marker_path)


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the tallystar-owned table at ``path``. Call ``save`` to run the write."""
    claim_output_path(rows.sparkSession, path)
    return (
        rows.write.mode("overwrite")
        .format("parquet")
        .options(path=path, partitionOverwriteMode="static")
    )


def write_table(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the table ``<output>/<name>`` and read it back, leaving the rest of ``output`` untouched."""
    overwrite_writer(rows, f"{output}/{name}").save()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")


def write_quarantine(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite ``<output>/quarantine/<name>`` with the rows rejected by this run."""
    return write_table(rows, output, f"quarantine/{name}")
