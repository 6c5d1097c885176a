"""Partition sizing for transformations that fan out rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(df: DataFrame, copies: int) -> int:
    """Enough partitions for ``copies`` of every row, and no fewer than ``spark.sql.shuffle.partitions``.

    Adaptive execution cannot do this: it never splits an aggregate or a window, and it sees a shuffle before the
    copies are made. The rows are counted, so they should be a stored table.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, ceil(df.count() * copies / ROWS_PER_TASK))
