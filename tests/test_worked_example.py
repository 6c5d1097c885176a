"""Run eleven synthetic rows end to end through the CLI and compare the output with hand-calculated results."""

from datetime import date

import pytest

from tallystar.cli import main
from tallystar.etl.facts import DERIVED_COLUMNS
from tallystar.reporting.slices import evaluate
from tallystar.reporting.standard import REPORTS
from tallystar.schema import CALENDAR, CUSTOMER, FACT, RAW_COLUMNS, REGION
from tallystar.sources.warehouse import Warehouse
from tests.comparing import collect_sorted_rows

SALES_CSV = """
V01,2023-01-15,1, Ana ,Varejo,Goiânia,go,CENTRO-OESTE,1,10,Mouse,Tech,Wired,100.00,2,0.10,60.00,100,Rui,A,Online,Pago
V01,2023-01-15,1,Ana,Varejo,Goiânia,GO,Centro-Oeste,1,10,Mouse,Tech,Wired,100.00,9,0.10,60.00,100,Rui,A,Online,Pago
V02,2023-02-28,1,Ana,,Goiânia,GO,centro-oeste,1,11,Desk,Office,Tables,50.00,1,0.00,30.00,100,Rui,A,Loja,Pago
V03,2022-12-01,9,Zoe,Varejo,Natal,RN,Nordeste,3,11,Desk,Office,Tables,50.00,1,0.00,30.00,100,Rui,A,Loja, CANCELADO
V03,2022-12-01,9,Zoe,Varejo,Natal,RN,Nordeste,3,11,Desk,Office,Tables,50.00,1,0.00,30.00,100,Rui,A,Loja,Pago
V04,2024-01-15,2,Bia,Corporativo,Recife,PE,nordeste,2,10,Mouse,Tech,Wired,100.00,3.0,0.00,60.00,101,Eva,B,Online,Pago
V05,2024-02-29,2,Bia,Corporativo,Recife,PE,Nordeste,2,10,Mouse,Tech,Wired,100.00,1,0.10,60.00,101,Eva,B,Online,devolvido
V06,2024-02-29,2,BIA,Corporativo,Recife,PE,Nordeste,2,11,Desk,Office,Tables,40.00,1,1.00,10.00,101,Eva,B,Brinde,Pago
V07,2024-04-10,3,Caio,Varejo,,PE,Nordeste,2,12,Mouse,Tech,Wireless,10.05,1,0.10,5.00,100,Rui,A,Loja,Pago
V08,2024-05-01,4,Davi,Varejo,Recife,PE,Nordeste,2,10,Mouse,Tech,Wired,100.00,1,0.00,60.00,100,Rui,A,Loja,
V09,2024-04-10,3,Caio,Varejo,,PE,Nordeste,2,11,Desk,Office,Tables,20.00,1,0.00,10.00,100,Rui,A,Loja,Pendente
"""


def format_rows(rows) -> list[str]:
    return [" ".join(map(str, row)) for row in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    (folder / "sales.csv").write_text(
        ",".join(RAW_COLUMNS) + SALES_CSV, encoding="utf-8"
    )
    paths = [f"{folder}/{name}" for name in ("sales.csv", "export", "warehouse")]
    assert main(["run-all", *paths, "--database", "worked"]) == 0
    return folder


@pytest.fixture
def star(spark, folder):
    return Warehouse(spark, f"{folder}/warehouse").star()


def test_facts(star):
    assert format_rows(
        collect_sorted_rows(star[FACT], "sale_id", *DERIVED_COLUMNS)
    ) == [
        "V01 2 200.00 20.00 180.00 120.00 60.00 0.33",
        "V02 1 50.00 0.00 50.00 30.00 20.00 0.40",
        "V04 3 300.00 0.00 300.00 180.00 120.00 0.40",
        "V05 -1 -100.00 -10.00 -90.00 -60.00 -30.00 0.33",
        "V06 1 40.00 40.00 0.00 10.00 -10.00 0.00",
        "V07 1 10.05 1.01 9.05 5.00 4.05 0.45",
        "V09 1 20.00 0.00 20.00 10.00 10.00 0.50",
    ]


def test_dimensions(star):
    expected_customers = [
        "1 Ana Unknown Goiânia GO",
        "2 Bia Corporativo Recife PE",
        "3 Caio Varejo Unknown PE",
    ]
    assert format_rows(collect_sorted_rows(star[CUSTOMER])) == expected_customers
    assert format_rows(collect_sorted_rows(star[REGION])) == [
        "1 Centro-Oeste GO",
        "2 Nordeste PE",
    ]
    calendar_rows = collect_sorted_rows(star[CALENDAR])
    assert len(calendar_rows) == 452
    assert calendar_rows[0] == (
        20230115,
        date(2023, 1, 15),
        2023,
        "Q1",
        1,
        "January",
        "2023-01",
        15,
        7,
        "Sunday",
        True,
    )


@pytest.mark.parametrize(
    "report, expected",
    [
        ("executive_kpis", ["469.05 174.05 37.11 7 67.01"]),
        ("top_products", ["Mouse Tech 399.05 154.05", "Desk Office 70.00 20.00"]),
        ("seller_ranking", ["Rui A 259.05 94.05 4", "Eva B 210.00 80.00 3"]),
        ("yearly_growth", ["2023 230.00 None", "2024 239.05 3.93"]),
        (
            "channel_margin",
            [
                "Online 390.00 150.00 38.46",
                "Loja 79.05 34.05 43.07",
                "Brinde 0.00 -10.00 None",
            ],
        ),
    ],
)
def test_report_returns_expected_rows_in_order(star, report, expected):
    assert format_rows(REPORTS[report].run(star).collect()) == expected


def test_monthly_view_is_queryable_with_sql(spark, folder):
    assert format_rows(
        spark.sql("SELECT * FROM worked.vw_sales_monthly ORDER BY year_month").collect()
    ) == [
        "2023 1 January 2023-01 180.00 60.00 33.33 2 1 1",
        "2023 2 February 2023-02 50.00 20.00 40.00 1 1 1",
        "2024 1 January 2024-01 300.00 120.00 40.00 3 1 1",
        "2024 2 February 2024-02 -90.00 -40.00 44.44 0 2 1",
        "2024 4 April 2024-04 29.05 14.05 48.36 2 2 1",
    ]


def test_time_measures_handle_month_without_sales(star):
    measures = [
        "revenue",
        "revenue_ytd",
        "revenue_prior_year",
        "revenue_prior_month",
        "revenue_mom",
        "revenue_label",
    ]
    assert format_rows(
        collect_sorted_rows(
            evaluate(star, measures, ["year_month"], where={"year": 2024})
        )
    ) == [
        "2024-01 300.00 300.00 180.00 None None ▲ 66,67% vs. ano anterior",
        "2024-02 -90.00 210.00 50.00 300.00 -1.3 ▼ 280,00% vs. ano anterior",
        "2024-03 None 210.00 None -90.00 -1.0 None",
        "2024-04 29.05 239.05 None None None None",
    ]


def test_cli_measure_command_saves_results(spark, folder, tmp_path):
    cli_args = "revenue revenue_prior_year --by channel --grains year --where year 2024 --where channel Loja Online"
    assert (
        main(
            [
                "measure",
                f"{folder}/warehouse",
                *cli_args.split(),
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    saved_df = spark.read.parquet(f"{tmp_path}/out")
    assert format_rows(collect_sorted_rows(saved_df)) == [
        "Loja year 2024 29.05 50.00",
        "Online year 2024 210.00 180.00",
    ]


def test_cli_reports_missing_input_with_nonzero_exit_code(spark, tmp_path, capsys):
    assert main(["rebuild", f"{tmp_path}/absent.csv", f"{tmp_path}/export"]) == 1
    assert "absent.csv" in capsys.readouterr().err
