"""Text normalization helpers that extend Spark's ``trim`` and ``initcap``, which only handle ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, initcap, lit, regexp_replace, when

# Every character with the Unicode White_Space property.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def strip(column: str) -> Column:
    """Remove leading and trailing Unicode whitespace, such as tabs and non-breaking spaces.

    Trimming by a list of characters is slow, so it is skipped for strings that start and end with visible ASCII.
    """
    last_byte = f"substring(binary({column}), -1)"
    is_trimmed = expr(
        f"{column} >= '!' AND {column} < '~' AND {last_byte} BETWEEN X'21' AND X'7E'"
    )
    return when(is_trimmed, expr(column)).otherwise(btrim(column, lit(WHITE_SPACE)))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, so that ``CENTRO-OESTE`` becomes ``Centro-Oeste``.

    ``initcap`` only knows words after a space, so one is put before each run and then taken away again.
    """
    spaced_text = regexp_replace(text, r"\p{L}+", " $0")
    capitalized_text = regexp_replace(initcap(spaced_text), r" (?=\p{L})", "")
    return when(text.rlike(r"^[A-Za-z ]*+\z"), initcap(text)).otherwise(
        capitalized_text
    )
