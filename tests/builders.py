"""Builders for small test tables. All sales, names and places are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar.schema import CUSTOMER, FACT, RAW_COLUMNS
from tallystar.sources import dataset

SCHEMAS = {
    "raw_extract": dataset.EXTRACT_SCHEMA,
    "raw_deliveries": dataset.DELIVERY_SCHEMA,
    "raw_csv_lines": dataset.CSV_LINE_SCHEMA,
    "staged_fact": dataset.staged_schema(FACT),
    "staged_customer": dataset.staged_schema(CUSTOMER),
    **{name: table.ddl for table, name in dataset.WAREHOUSE_FILES.items()},
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(rows, ddl: str) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a Spark DDL schema."""
    fields = [field.split() for field in ddl.split(", ")]
    schema = pa.schema(
        (
            name,
            _ARROW_TYPES.get(dtype)
            or pa.decimal128(*map(int, re.findall(r"\d+", dtype))),
        )
        for name, dtype in fields
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, rows, ddl: str):
    return spark.createDataFrame(make_arrow_table(rows, ddl), ddl)


def write_dataset(folder: Path, **tables) -> str:
    """Write the tables to a dataset folder as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), ddl), folder / f"{name}.parquet"
        )
    return str(folder)


def make_raw_sale(sale_id, **overrides) -> dict:
    defaults = "2024-01-15,1,Ana,Varejo,Recife,PE,Nordeste,2,10,Mouse,Tech,Wired,100.00,2,0.10,60.00,7,Rui,A,Loja,Pago"
    return (
        {"sale_id": sale_id}
        | dict(zip(RAW_COLUMNS[1:], defaults.split(",")))
        | overrides
    )


def add_row_numbers(rows, column="line_no") -> list[dict]:
    return [{column: row_number} | row for row_number, row in enumerate(rows, 1)]


def extract(spark, *sales):
    return make_df(spark, add_row_numbers(sales), dataset.EXTRACT_SCHEMA)


def make_delivery_row(
    arrival_no, sale, delivery_id=1, received_at=datetime(2024, 1, 16, 2)
) -> dict:
    return {
        "arrival_no": arrival_no,
        "delivery_id": delivery_id,
        "received_at": received_at,
    } | sale


def to_csv_line(values) -> str:
    fields = [value or "" for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if re.search('[",\n]', field) else field
        for field in fields
    )


def to_csv_lines(sales, columns=RAW_COLUMNS) -> list[str]:
    return [
        to_csv_line(columns),
        *(to_csv_line(sale.get(name) for name in columns) for sale in sales),
    ]


def date_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def make_calendar(first: date, last: date) -> list[tuple]:
    def make_date_row(day):
        period_fields = (
            f"Q{(day.month + 2) // 3}",
            day.month,
            f"{day:%B}",
            f"{day:%Y-%m}",
        )
        return (
            date_id(day),
            day,
            day.year,
            *period_fields,
            day.day,
            day.isoweekday(),
            f"{day:%A}",
            day.isoweekday() > 5,
        )

    return [
        make_date_row(first + timedelta(offset))
        for offset in range((last - first).days + 1)
    ]


def make_fact(sale_id, day: date, revenue="100", profit="40", **overrides) -> dict:
    """Build a fact row that defaults to one unit sold at full price."""
    revenue = Decimal(revenue)
    profit = Decimal(profit)
    return {
        "sale_id": str(sale_id),
        "date_id": date_id(day),
        **dict.fromkeys(
            [
                "customer_id",
                "product_id",
                "seller_id",
                "region_id",
                "quantity",
                "net_quantity",
            ],
            1,
        ),
        "channel": "Loja",
        "order_status": "Pago",
        **dict.fromkeys(["unit_price", "gross_revenue", "net_revenue"], revenue),
        **dict.fromkeys(["discount_pct", "discount_amount"], Decimal(0)),
        **dict.fromkeys(["unit_cost", "total_cost"], revenue - profit),
        "gross_profit": profit,
        "margin_pct": round(profit / revenue, 2) if revenue else Decimal(0),
    } | overrides


def staged(row: dict) -> dict:
    """Convert a fact row to the staged export format, which stores decimals as strings."""
    return {
        name: str(value) if isinstance(value, Decimal) else value
        for name, value in row.items()
    }


def make_small_warehouse(
    facts, first=date(2023, 1, 1), last=date(2024, 12, 31), **tables
) -> dict:
    """Build warehouse tables from the facts, a date dimension and the dimension rows that ``make_fact`` references."""
    return {
        "wh_fact": facts,
        "wh_date": make_calendar(first, last),
        "wh_customer": [(1, "Ana", "Varejo", "Recife", "PE")],
        "staged_customer": [(1, 1, "Ana", "Varejo", "Recife", "PE")],
        "wh_product": [(1, "Mouse", "Tech", "Wired")],
        "wh_seller": [(1, "Rui", "A")],
        "wh_region": [(1, "Nordeste", "PE")],
    } | tables
