"""Columns of the raw sales extract and schemas of the six warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

UNIT_MONEY_TYPE = "decimal(12,2)"
LINE_MONEY_TYPE = "decimal(14,2)"
TOTAL_MONEY_TYPE = "decimal(24,2)"
DISCOUNT_TYPE = "decimal(8,4)"
LINE_MARGIN_TYPE = "decimal(8,2)"

# Default for a missing segment, or for a dimension attribute that no sale provides.
UNKNOWN = "Unknown"

# Corrupt record column of a CSV export: holds records with the wrong number of fields.
BAD_LINE = "bad_line"

# Parse error column of a raw CSV extract: holds records that cannot be split into fields.
PARSE_ERROR = "flaw"
PARSE_ERROR_TYPE = "struct<reason: string, text: string>"

# Partition column of the stored fact table: the sale month as yyyymm.
MONTH_COLUMN = "sale_month"

# Required columns of a raw extract, in their usual file order.
RAW_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_id",
    "customer_name",
    "customer_segment",
    "city",
    "state",
    "region",
    "region_id",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "unit_price",
    "quantity",
    "discount_pct",
    "unit_cost",
    "seller_id",
    "seller_name",
    "seller_team",
    "channel",
    "order_status",
)

# Raw columns grouped by validation rule, each group in validation order.
KEY_COLUMNS = ("sale_id", "customer_id", "product_id", "seller_id")
INTEGER_COLUMNS = ("customer_id", "region_id", "product_id", "quantity", "seller_id")
DECIMAL_COLUMNS = {
    "unit_price": UNIT_MONEY_TYPE,
    "discount_pct": DISCOUNT_TYPE,
    "unit_cost": UNIT_MONEY_TYPE,
}
TEXT_COLUMNS = tuple(
    name
    for name in RAW_COLUMNS
    if name not in ("sale_id", "sale_date", *INTEGER_COLUMNS, *DECIMAL_COLUMNS)
)


@dataclass(frozen=True)
class Field:
    """A non-nullable warehouse column. ``limit`` is the maximum string length in code points."""

    name: str
    type: str
    limit: int | None = None


@dataclass(frozen=True)
class Table:
    """A warehouse table, whose first field is its primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", "string", 100),
        Field("segment", "string", 30),
        Field("city", "string", 80),
        Field("state", "string", 2),
    ),
)

PRODUCT = Table(
    "dim_product",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string", 120),
        Field("category", "string", 60),
        Field("subcategory", "string", 60),
    ),
)

SELLER = Table(
    "dim_seller",
    (
        Field("seller_id", "bigint"),
        Field("seller_name", "string", 100),
        Field("seller_team", "string", 30),
    ),
)

REGION = Table(
    "dim_region",
    (
        Field("region_id", "bigint"),
        Field("region", "string", 30),
        Field("state", "string", 2),
    ),
)

CALENDAR = Table(
    "dim_date",
    (
        Field("date_id", "bigint"),
        Field("date", "date"),
        Field("year", "smallint"),
        Field("quarter", "string", 2),
        Field("month_number", "smallint"),
        Field("month_name", "string", 20),
        Field("year_month", "string", 7),
        Field("day", "smallint"),
        Field("weekday_number", "smallint"),
        Field("weekday_name", "string", 20),
        Field("is_weekend", "boolean"),
    ),
)

FACT = Table(
    "fact_sales",
    (
        Field("sale_id", "string", 20),
        Field("date_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("seller_id", "bigint"),
        Field("region_id", "bigint"),
        Field("channel", "string", 30),
        Field("order_status", "string", 20),
        Field("unit_price", UNIT_MONEY_TYPE),
        Field("quantity", "int"),
        Field("net_quantity", "int"),
        Field("discount_pct", DISCOUNT_TYPE),
        Field("gross_revenue", LINE_MONEY_TYPE),
        Field("discount_amount", LINE_MONEY_TYPE),
        Field("net_revenue", LINE_MONEY_TYPE),
        Field("unit_cost", UNIT_MONEY_TYPE),
        Field("total_cost", LINE_MONEY_TYPE),
        Field("gross_profit", LINE_MONEY_TYPE),
        Field("margin_pct", LINE_MARGIN_TYPE),
    ),
)

ENTITY_DIMENSIONS = (CUSTOMER, PRODUCT, SELLER, REGION)
DIMENSIONS = (*ENTITY_DIMENSIONS, CALENDAR)
TABLES = (*DIMENSIONS, FACT)
