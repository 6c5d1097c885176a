"""Row counts collected as observed metrics during another action."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    collect_list,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

# monotonically_increasing_id starts each partition at a multiple of this.
_IDS_PER_PARTITION = 1 << 33


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a function that gives its row count once an action has read every row.

    Upstream of a shuffle, Spark sums metrics over all task attempts, including retries after executor loss. Attempts
    are therefore tracked too, and if any partition ran more than once, the count falls back to a separate scan.
    """
    observation = Observation()
    partition_marker = when(
        monotonically_increasing_id() % _IDS_PER_PARTITION == 0, spark_partition_id()
    )
    metrics = [count("*").alias("rows"), collect_list("_opened").alias("runs")]
    observed_df = (
        df.withColumn("_opened", partition_marker)
        .observe(observation, *metrics)
        .drop("_opened")
    )

    def get_row_count() -> int:
        # Spark drops the observation when it optimizes away an empty plan, and PySpark's ``get`` then fails.
        if observation._jo.getRow().length() == 0:
            return df.count()
        partition_ids = observation.get["runs"]
        return (
            observation.get["rows"]
            if len(partition_ids) == len(set(partition_ids))
            else df.count()
        )

    return observed_df, get_row_count
