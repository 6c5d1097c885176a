"""Parse strings into numbers and dates. Surrounding whitespace is ignored, and invalid input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, regexp_extract, regexp_replace, when

# Each parser uses a single regex. With a branch per special case, the generated code for a row of nine
# fields exceeds the JVM's JIT compilation size limit and runs several times slower.

_NUMBER_LOOKAHEAD = (
    r"(?U)^\s*+(?=[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z)"
)

# Spark's decimal cast rejects 0e50, and fails the task on 1e-999999999 even with try_cast. To avoid this, drop the
# exponent from zeros and truncate other exponents, keeping enough digits for the exponent to exceed the mantissa's
# length. The truncated value then overflows or underflows any decimal type exactly when the original does.
_SCIENTIFIC_NOTATION_PATTERN = "|".join(
    rf"[-+0-9.]{{1,{10 ** (digits - 1) - 100}}}+[eE][+-]?0*[0-9]{{1,{digits}}}"
    for digits in range(4, 10)
)
_NUMBER_PATTERN = (
    rf"{_NUMBER_LOOKAHEAD}([-+0.]++(?=[eE])|{_SCIENTIFIC_NOTATION_PATTERN}|\S++)"
)

# Only a digit after 19 nines can round a fraction up to an integer. It exceeds bigint precision, so it is safe to zero.
_CARRY_DIGIT_PATTERN = r"(?<=9{19}|[9.]{20})[0-9]"

_TIME_PATTERN = r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = (
    rf"(?U)^\s*+(?!0000)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:{_TIME_PATTERN})?\s*+\z"
)


def _contains_only(text: Column | str, allowed_chars: str) -> Column:
    """Check that ``text`` contains only ``allowed_chars``, a fast path that lets most values skip the regex."""
    return ltrim(text, lit(allowed_chars)) == ""


def parse_decimal(text: Column, decimal_type: str) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent, rounding half away from zero.

    The digits are rounded directly, with no intermediate float. Values that overflow the type yield null.
    """
    numeric_text = when(_contains_only(text, "0123456789.-"), text).otherwise(
        regexp_extract(text, _NUMBER_PATTERN, 1)
    )
    return numeric_text.try_cast(decimal_type)


def parse_integer(text: Column) -> Column:
    """Parse a numeric string as a bigint, truncating toward zero: ``3.0``, ``3.7`` and ``003`` all yield 3."""
    numeric_text = regexp_replace(
        regexp_extract(text, _NUMBER_PATTERN, 1), _CARRY_DIGIT_PATTERN, "0"
    )
    truncated_value = numeric_text.try_cast("decimal(38,19)").try_cast("bigint")
    return when(_contains_only(text, "0123456789"), text.try_cast("bigint")).otherwise(
        truncated_value
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, discarding a valid ``HH:mm:ss`` suffix after a space or ``T``."""
    return regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")
