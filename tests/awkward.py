"""Generate a small synthetic dataset with a high rate of edge cases and deliberately malformed rows.

Keys are skewed: one customer, product and sale ID each account for a third of the rows. Amounts come from short
lists, so ties, half cents and zero totals are common. Some facts have no matching dimension row, and the date
dimension includes a leap day and partial months.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tallystar.schema import RAW_COLUMNS
from tests.builders import (
    make_calendar,
    to_csv_lines,
    make_delivery_row,
    make_fact,
    add_row_numbers,
    make_raw_sale,
    staged,
)

FIRST_DAY = date(2022, 11, 17)
LAST_DAY = date(2025, 3, 30)

NO_BREAK_SPACE = chr(0xA0)
EM_SPACE = chr(0x2003)
TILDE_ACCENT = chr(0x303)
EMOJI = chr(0x1F600)
FULLWIDTH_A = chr(
    0xFF21
)  # Sorts before an emoji by code point, but after it in UTF-16.

_TEXTS = [
    "Ana",
    "ana",
    " Ana\t",
    f"{NO_BREAK_SPACE}Bia{EM_SPACE}",
    "Éva",
    'A, "B"',
    f"{EMOJI}x",
    FULLWIDTH_A,
    " ",
    None,
]
_INTEGERS = [
    "3.0",
    "2.7",
    "007",
    " 4 ",
    "-2",
    "0",
    "1e1",
    "+5",
    "dois",
    "1,5",
    " ",
    None,
]
_DECIMALS = [
    "0",
    "1",
    "1.5",
    "0.005",
    "-0.125",
    ".5",
    "5.",
    "1e2",
    "4e-05",
    f"{EM_SPACE}2.50",
    "12,50",
    "1e11",
    None,
]
_EDGE_CASE_VALUES = {
    "sale_id": ["v1", "V1 ", "X" * 21, None],
    "sale_date": [
        "2024-02-29T23:59:59",
        " 2023-03-31 ",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
        None,
    ],
    "state": ["pe", " sp ", "São Paulo", " ", None],
    "region": [
        "CENTRO-OESTE",
        "sul/sudeste",
        "não informada",
        f"na{TILDE_ACCENT}o",
        "d'oeste 2a",
        " ",
        None,
    ],
    "order_status": [
        "DEVOLVIDO",
        " Devolvido ",
        "Cancelado",
        f"CANCELADO{NO_BREAK_SPACE}",
        " ",
        None,
    ],
    **dict.fromkeys(
        ["customer_id", "region_id", "product_id", "quantity", "seller_id"], _INTEGERS
    ),
    **dict.fromkeys(["unit_price", "discount_pct", "unit_cost"], _DECIMALS),
}


def _random_skewed_id(rng: Random, max_id: int) -> int:
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)


def _random_date(rng: Random) -> date:
    month_ends = [
        date(2023, 2, 28),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 3, 31),
        date(2025, 2, 28),
    ]
    random_day = FIRST_DAY + timedelta(rng.randint(-5, (LAST_DAY - FIRST_DAY).days + 5))
    return rng.choice(month_ends) if rng.random() < 0.3 else random_day


def _random_raw_sale(rng: Random, edge_case_rate: float = 0.06) -> dict:
    customer_id = _random_skewed_id(rng, 40)
    sale = make_raw_sale(
        f"V{_random_skewed_id(rng, 900)}",
        sale_date=_random_date(rng).isoformat(),
        customer_id=str(customer_id),
        customer_name=f"Cliente {customer_id + (rng.random() < 0.2)}",
        product_id=str(_random_skewed_id(rng, 30)),
        seller_id=str(rng.randint(1, 30)),
        region_id=str(rng.randint(1, 90)),
        unit_price=rng.choice(["10.05", "99.99", "0.15"]),
        quantity=str(rng.randint(1, 5)),
        order_status=rng.choice(["Pago", "Pago", "Pago", "Devolvido"]),
    )
    overrides = {
        name: rng.choice(_EDGE_CASE_VALUES.get(name, _TEXTS))
        for name in RAW_COLUMNS
        if rng.random() < edge_case_rate
    }
    return sale | overrides


def _random_fact(rng: Random, sale_no: int) -> dict:
    sign = rng.choice([1, 1, 1, -1])
    quantity = rng.randint(0, 4)
    return make_fact(
        f"H{sale_no}",
        _random_date(rng),
        revenue=sign * Decimal(rng.choice(["0", "80", "80", "160", "0.07"])),
        profit=sign * Decimal(rng.choice(["0.01", "10.02", "-3"])),
        customer_id=_random_skewed_id(rng, 42),
        product_id=_random_skewed_id(rng, 22),
        seller_id=_random_skewed_id(rng, 7),
        region_id=rng.randint(1, 5),
        channel=rng.choice(["Site", "site", "Loja", ""]),
        order_status=rng.choice(
            ["Pago", " devolvido"] if sign > 0 else ["Devolvido", "DEVOLVIDO"]
        ),
        quantity=quantity,
        net_quantity=sign * quantity,
        discount_pct=Decimal(rng.choice(["0", "0.0001", "0.125", "1"])),
    )


def _random_staged_facts(rng: Random, existing_facts: list[dict]) -> list[dict]:
    edge_cases = {
        "sale_id": ["H1", "h1", "X" * 21, None],
        "channel": [EMOJI * 30, "x" * 31, None],
        "seller_id": [None, -1],
        "quantity": [2**31, -(2**31), None],
        "unit_price": [
            "7.334999999999999",
            f"{NO_BREAK_SPACE}7.335 ",
            "-0.0",
            "9999999999.995",
        ],
        "net_revenue": ["4e-05", "-1.005", "inf", "12,5", "", "1e12", None],
    }
    duplicates = [_random_fact(rng, 1) for _ in range(60)]
    rows = [
        *rng.sample(existing_facts, 30),
        *duplicates,
        *(_random_fact(rng, rng.randint(550, 700)) for _ in range(110)),
    ]
    rng.shuffle(rows)
    return [
        staged(row)
        | {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.08
        }
        for row in rows
    ]


def _random_csv_files(rng: Random) -> dict[str, list[str]]:
    def generate_sales(count, edge_case_rate):
        return [_random_raw_sale(rng, edge_case_rate) for _ in range(count)]

    files = {
        f"dirty_{index}.csv": to_csv_lines(
            generate_sales(4, 0.06), rng.sample(RAW_COLUMNS, 22)
        )
        for index in range(25)
    }
    valid_lines = to_csv_lines(generate_sales(12, 0))
    sale_with_remarks = make_raw_sale("E", remarks='a,"b"', city="NA", state="null")
    return files | {
        "blank_lines.csv": ["", *valid_lines[:5], "", *valid_lines[5:]],
        "short_line.csv": [
            *valid_lines,
            to_csv_lines([make_raw_sale("S")])[1].rsplit(",", 2)[0],
        ],
        "surplus.csv": [
            *valid_lines[:3],
            valid_lines[3] + ",",
            valid_lines[4] + ',"x,y"',
            *valid_lines[5:],
        ],
        "repeated_header.csv": [*valid_lines, valid_lines[0]],
        "extra_column.csv": to_csv_lines(
            [sale_with_remarks], ["remarks", *RAW_COLUMNS]
        ),
        "all_quoted.csv": [
            ",".join(f'"{field}"' for field in line.split(",")) for line in valid_lines
        ],
        "miscased.csv": [
            valid_lines[0].replace("city", "City").replace("channel", " channel"),
            *valid_lines[1:],
        ],
        "header_only.csv": valid_lines[:1],
        "empty.csv": [""],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = Random(seed)
    facts = [_random_fact(rng, sale_no) for sale_no in range(600)]
    customers = [
        (
            key,
            rng.choice(["Ana", "NA", ' a,"b"\r\n', ""]),
            rng.choice(["A", "a", "Unknown"]),
            "Recife",
            "PE",
        )
        for key in range(1, 41)
    ]
    customer_changes = [
        (key, "Nova", "A", rng.choice(["Natal", None]), rng.choice(["RN", "Unknown"]))
        for key in range(35, 50)
    ]
    staged_customers = (
        rng.sample(
            [*customers[1:], *customer_changes, (None, "Sem", "A", "Natal", "RN")], 50
        )
        + customers[:1]
    )
    deliveries = [
        make_delivery_row(
            3 * index,
            _random_raw_sale(rng),
            index // 40,
            datetime(2024, 2, 27, 23, 30) + timedelta(index // 40),
        )
        for index in range(320)
    ]
    deliveries += rng.sample(deliveries, 40)
    tables = {
        "raw_extract": add_row_numbers(_random_raw_sale(rng) for _ in range(700)),
        "raw_deliveries": deliveries,
        "raw_csv_lines": [
            (name, 50_000 * index, line)
            for name, lines in _random_csv_files(rng).items()
            for index, line in enumerate(lines)
        ],
        "staged_fact": add_row_numbers(_random_staged_facts(rng, facts)),
        "staged_customer": [
            (line_no, *row) for line_no, row in enumerate(staged_customers)
        ],
        "wh_fact": facts,
        "wh_customer": customers,
        "wh_product": [
            (key, f"Produto {key % 14}", "ABa"[key % 3], f"Sub {key % 2}")
            for key in range(1, 22)
        ],
        "wh_seller": [
            (key, f"Vendedor {key % 3}", f"Equipe {key % 4 // 3}")
            for key in range(1, 7)
        ],
        "wh_region": [
            (1, "Sul", "RS"),
            (2, "Sul", "RS"),
            (3, "Sudeste", "SP"),
            (4, "sul", "RS"),
            (9, "Norte", "AM"),
        ],
        "wh_date": make_calendar(FIRST_DAY, LAST_DAY),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
