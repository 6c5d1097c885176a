"""Sales ETL, star-schema warehouse and reporting jobs for Apache Spark."""

from tallystar.star import Star

__all__ = ["Star"]
