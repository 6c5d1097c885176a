"""Order status predicates. Any status other than the two below is treated as a regular sale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower

# The source system's statuses for a cancelled order and for a return, in lower case.
CANCELLED = "cancelado"
RETURNED = "devolvido"


def is_cancelled() -> Column:
    return lower("order_status") == CANCELLED


def is_return() -> Column:
    return lower("order_status") == RETURNED
