"""Row-level transformations for raw sales: type parsing, text normalization and validation rules."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, upper

from tallystar.functions.parsing import parse_date, parse_decimal, parse_integer
from tallystar.functions.text import strip, title_case
from tallystar.schema import (
    DECIMAL_COLUMNS,
    INTEGER_COLUMNS,
    KEY_COLUMNS,
    RAW_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN,
)

NULL_KEY = "null_key"


class ValidationRule(NamedTuple):
    """A row-level check; ``condition`` is a SQL predicate matching invalid rows in the output of ``with_types``."""

    reason: str
    column: str
    condition: str


VALIDATION_RULES = (
    *(ValidationRule(NULL_KEY, name, f"{name}_absent") for name in KEY_COLUMNS),
    ValidationRule("bad_date", "sale_date", "sale_date IS NULL"),
    *(
        ValidationRule("bad_integer", name, f"{name} IS NULL")
        for name in INTEGER_COLUMNS
    ),
    *(
        ValidationRule("bad_number", name, f"{name} IS NULL AND NOT {name}_absent")
        for name in DECIMAL_COLUMNS
    ),
)
"""Rules in order of precedence. Rows store an index into this list, which is far cheaper to shuffle than text."""

ERROR_REASONS = tuple(dict.fromkeys(rule.reason for rule in VALIDATION_RULES))

MISSING_VALUE_FLAGS = {
    f"{name}_absent": name for name in (*KEY_COLUMNS, *DECIMAL_COLUMNS)
}
"""Rules check these flags because referencing ``source`` would prevent column pruning on every scan."""


def with_types(raw_df: DataFrame) -> DataFrame:
    """Parse the date, integer and money columns, preserving the raw row in the ``source`` struct."""
    return raw_df.withColumns(
        {
            "source": expr(f"struct({', '.join(RAW_COLUMNS)})"),
            **{flag: isnull(name) for flag, name in MISSING_VALUE_FLAGS.items()},
            "sale_date": parse_date(col("sale_date")),
            **{name: parse_integer(col(name)) for name in INTEGER_COLUMNS},
            **{
                name: parse_decimal(col(name), decimal_type)
                for name, decimal_type in DECIMAL_COLUMNS.items()
            },
        }
    )


def with_clean_text(df: DataFrame) -> DataFrame:
    """Trim the text columns, upper-case the state, title-case the region and fill missing segments."""
    return df.withColumns({name: strip(name) for name in TEXT_COLUMNS}).withColumns(
        {
            "state": upper("state"),
            "region": title_case(col("region")),
            "customer_segment": expr(
                f"if(customer_segment != '', customer_segment, '{UNKNOWN}')"
            ),
        }
    )


def has_error(*reasons: str) -> Column:
    """Return whether a parsed row fails a validation rule with any of the given reasons."""
    return expr(
        " OR ".join(
            f"({rule.condition})" for rule in VALIDATION_RULES if rule.reason in reasons
        )
    )


def first_error_index() -> Column:
    """Return the index in ``VALIDATION_RULES`` of the first rule a parsed row fails, or null if it is valid."""
    when_clauses = " ".join(
        f"WHEN {rule.condition} THEN {index}"
        for index, rule in enumerate(VALIDATION_RULES)
    )
    return expr(f"CASE {when_clauses} END")


def _select_by_error_index(choices: list[str]) -> Column:
    return expr(f"elt(fault + 1, {', '.join(choices)})")


def error_reason() -> Column:
    """Return the error reason for the rule index in the ``fault`` column."""
    return _select_by_error_index([f"'{rule.reason}'" for rule in VALIDATION_RULES])


def error_column() -> Column:
    """Return the name of the column that failed validation."""
    return _select_by_error_index([f"'{rule.column}'" for rule in VALIDATION_RULES])


def error_value() -> Column:
    """Return the raw value of the column that failed validation."""
    return _select_by_error_index(
        [f"source.{rule.column}" for rule in VALIDATION_RULES]
    )
