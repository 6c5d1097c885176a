from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tallystar.functions.dates import date_key, key_to_date, period_label
from tallystar.functions.parsing import parse_date, parse_decimal, parse_integer
from tallystar.functions.ratios import relative_change, rounded_quotient
from tallystar.functions.text import WHITE_SPACE, strip, title_case
from tallystar.reporting.captions import change_caption, margin_caption
from tests.awkward import EM_SPACE, EMOJI, NO_BREAK_SPACE, TILDE_ACCENT
from tests.builders import make_df

# Synthetic invalid inputs that every parser must reject.
UNPARSEABLE_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "1-2",
    "1.2.3",
    "1e",
    "e1",
    "12,50",
    "10%",
    "1 2",
    None,
]
UNPARSEABLE_NUMBERS += ["NaN", "inf", "0x10", "1d", "٣"]


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(spark, configure, request):
    configure({"spark.sql.ansi.enabled": request.param})

    def apply_to_texts(column_fn, texts):
        df = make_df(spark, [(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(col("text"))).collect())

    return apply_to_texts


def test_parse_integer_truncates_toward_zero(apply):
    expected = {
        **dict.fromkeys(
            [
                "3",
                "3.0",
                "3.7",
                "003",
                "+3",
                "3.",
                f"{NO_BREAK_SPACE}3\t",
                "0.39e1",
                "3." + "9" * 40,
            ],
            3,
        ),
        **dict.fromkeys([".9", "-.9", "-0", "0e50", "1e-999999999"], 0),
        **dict.fromkeys(
            [*UNPARSEABLE_NUMBERS, str(2**63), "1e19", "1e2147483647", "\x013"], None
        ),
        "-3.7": -3,
        "1E3": 1000,
        **dict.fromkeys(
            ["2." + "9" * 20 + "e0", "2" + "9" * 30 + "e-30", "0.02" + "9" * 30 + "e2"],
            2,
        ),
        "9" * 18 + "." + "9" * 30: 10**18 - 1,
        "0." + "0" * 12_344 + "7e12345": 7,
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.9": -(2**63),
    }
    assert apply(parse_integer, expected) == expected


def test_parse_decimal_rounds_exact_value_half_up(apply):
    valid_cases = {
        "7.335": "7.34",
        "-7.335": "-7.34",
        "7.334999999999999": "7.33",
        "0.004" + "9" * 45: "0.00",
        "5e-3": "0.01",
        "1e+0002": "100",
        f" +.5{EM_SPACE}": "0.50",
        "5.\n": "5",
        "-0.0e99": "0",
        "1" + "0" * 1234 + "e-12345": "0",
        "15" + "0" * 12_344 + "e-12345": "1.5",
        "1e-99999999999": "0",
        "9999999999.994": "9999999999.99",
    }
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(
        [
            *UNPARSEABLE_NUMBERS,
            "9999999999.995",
            "1e2147483647",
            "0." + "0" * 1233 + "1e12345",
        ]
    )
    assert (
        apply(lambda text: parse_decimal(text, "decimal(12,2)"), expected) == expected
    )


def test_parse_date_accepts_only_valid_iso_dates(apply):
    valid_dates = [
        "2024-02-29",
        "2024-02-29 23:59:59",
        f"{EM_SPACE}2024-02-29T00:00:00 ",
    ]
    invalid_dates = [
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024",
        "2024-02-29 24:00:00",
        "2024-02-29T10:00",
        "0000-01-01",
    ]
    expected = dict.fromkeys(valid_dates, date(2024, 2, 29)) | dict.fromkeys(
        invalid_dates + UNPARSEABLE_NUMBERS
    )
    assert apply(parse_date, expected) == expected


def test_date_keys_and_labels(spark):
    day = lit("0987-11-03").cast("date")
    labels = [period_label(day, grain) for grain in ("day", "month", "quarter", "year")]
    row = (
        spark.range(1)
        .select(date_key(day), key_to_date(date_key(day)), *labels)
        .first()
    )
    assert tuple(row) == (
        9871103,
        date(987, 11, 3),
        "0987-11-03",
        "0987-11",
        "0987-Q4",
        "0987",
    )


def test_strip_matches_python(apply):
    texts = [
        "",
        "~",
        "à",
        "é a ",
        "a" + " " * 3000 + "b",
        f"{EMOJI} ",
        chr(0x200B),
        WHITE_SPACE,
    ]
    texts += [
        padded
        for space in WHITE_SPACE
        for padded in (f"{space}a", f"a{space}", f"a{space}b")
    ]
    assert apply(lambda _: strip("text"), texts) == {
        text: text.strip() for text in texts
    }


def test_title_case_matches_python(apply):
    texts = [
        "",
        "sul",
        "CENTRO-OESTE",
        "centro  oeste",
        "sul / SUDESTE",
        "NÃO é",
        "d'água 2a",
        f"a{EMOJI}b",
    ]
    texts.append(f"na{TILDE_ACCENT}o")
    assert apply(title_case, texts) == {text: text.title() for text in texts}


def test_rounded_quotient_avoids_double_rounding(spark):
    rng, cent = Random(1), Decimal("0.01")
    pairs = [
        (rng.randint(-(10**20), 10**20) * cent, rng.randint(1, 10**18) * cent)
        for _ in range(200)
    ]
    pairs += [
        (sign * (5 * 10**15 + delta) * cent, 10**18 * cent)
        for sign in (1, -1)
        for delta in (-1, 0, 1)
    ]
    df = make_df(
        spark, [*pairs, (cent, Decimal(0))], "a decimal(24,2), b decimal(24,2)"
    )
    for a, b, quotient in df.select("a", "b", rounded_quotient("a", "b")).collect():
        assert quotient == (
            Context(prec=60).divide(a, b).quantize(cent, ROUND_HALF_UP) if b else None
        )


def test_relative_change_and_caption(spark):
    expected = {
        (1350, 100): (12.5, "▲ 1250,00% vs. ano anterior"),
        (100, 100): (0.0, "▲ 0,00% vs. ano anterior"),
        (999999, 1000000): (-0.000001, "▼ 0,00% vs. ano anterior"),
        (20029, 20000): (0.00145, "▲ 0,15% vs. ano anterior"),
        (None, 40): (-1.0, "▼ 100,00% vs. ano anterior"),
        (10, -10): (-2.0, "▼ 200,00% vs. ano anterior"),
        (10, 0): (None, None),
        (10, None): (None, None),
    }
    df = make_df(spark, list(expected), "now bigint, prior bigint")
    result_df = df.select(
        "*", relative_change(col("now"), col("prior")), change_caption("now", "prior")
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected


def test_margin_caption_uses_percentage_points(spark):
    expected = {
        (100, 1000, 104, 1000): "▼ 0,40 p.p. vs. ano anterior",
        (20003, 60000, 1, 3): "▲ 0,01 p.p. vs. ano anterior",
        (1, 4, None, None): "▲ 25,00 p.p. vs. ano anterior",
        (-5, 0, 1, 4): "▼ 25,00 p.p. vs. ano anterior",
        (-5, 0, None, None): None,
    }
    df = make_df(spark, list(expected), "p1 bigint, r1 bigint, p0 bigint, r0 bigint")
    assert {
        row[:4]: row[4] for row in df.select("*", margin_caption(*df.columns)).collect()
    } == expected
