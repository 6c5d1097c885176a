"""Tests for model accuracy on held-out data and model invariants on small synthetic warehouses."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tallystar import crosscheck
from tallystar.models import queries
from tests.awkward import LAST_DAY, generate_edge_case_tables
from tests.builders import date_id, make_fact, make_small_warehouse, write_dataset
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_broadcast_columns,
    connect_duckdb,
    get_query_plan,
    collect_sorted_rows,
)

EARLY_DATE = date(2023, 6, 1)


@pytest.fixture
def sample(data_dir):
    return f"{data_dir}/sf0.1"


def dated_facts(dataset_dir, columns):
    with connect_duckdb(dataset_dir) as connection:
        facts = connection.sql(crosscheck.statement("dated_facts"))
        facts = facts.join(connection.view("wh_product"), "product_id", "left")
        return facts.select(
            f"{columns}, date > (SELECT max(date) - 180 FROM wh_date) AS held_out"
        ).df()


def test_forecast_outperforms_monthly_mean_baseline(spark, sample):
    forecast_pdf = queries.revenue_forecast(spark, sample).toPandas()
    facts_pdf = dated_facts(sample, "category, year_month, net_revenue")
    monthly_revenue = facts_pdf.pivot_table(
        "net_revenue", "year_month", "category", "sum", fill_value=0
    )
    baseline = monthly_revenue.iloc[1:-7].mean()

    assert sorted(set(forecast_pdf.year_month)) == list(monthly_revenue.index[-7:-1])
    actual = forecast_pdf.actual_revenue.astype(float)
    assert list(actual) == pytest.approx(
        [
            monthly_revenue.at[row.year_month, row.category]
            for row in forecast_pdf.itertuples()
        ]
    )
    total_abs_error = (forecast_pdf.forecast_revenue - actual).abs().sum()
    assert (
        total_abs_error
        <= 0.9 * (forecast_pdf.category.map(baseline) - actual).abs().sum()
    )


def test_forecast_follows_trend_without_leaking_test_months(spark, tmp_path):
    months = [date(2023 + index // 12, index % 12 + 1, 1) for index in range(24)]
    facts = [
        make_fact(index, day, revenue=10 * index if index < 18 else 9999)
        for index, day in enumerate(months[:-1])
    ]
    result_df = queries.revenue_forecast(
        spark, write_dataset(tmp_path, **make_small_warehouse(facts))
    )
    expected = [
        ("Tech", f"{months[n]:%Y-%m}", 9999 if n < 23 else 0, 10.0 * n)
        for n in range(18, 24)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_outlook_starts_after_last_complete_month(spark, tmp_path):
    facts = [
        make_fact(month, date(2023, month, 20), revenue=10 * month)
        for month in range(1, 12)
    ]
    dataset_dir = write_dataset(
        tmp_path, **make_small_warehouse(facts, date(2023, 1, 2), date(2023, 11, 29))
    )
    months = ["2023-11", "2023-12", "2024-01", "2024-02", "2024-03", "2024-04"]
    expected = [("Tech", month, 10.0 * index) for index, month in enumerate(months, 11)]
    assert_same_rows(queries.revenue_outlook(spark, dataset_dir).collect(), expected)


def test_return_scores_meet_auc_threshold_and_are_calibrated(spark, sample):
    scores_pdf = queries.return_risk_scores(spark, sample).toPandas()
    assert sorted(scores_pdf.sale_id) == sorted(
        dated_facts(sample, "sale_id").query("held_out").sale_id
    )
    num_positives = scores_pdf.is_return.sum()
    num_negatives = (~scores_pdf.is_return).sum()
    rank_sum = scores_pdf.return_probability.rank()[scores_pdf.is_return].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.68
    assert scores_pdf.return_probability.mean() == pytest.approx(
        scores_pdf.is_return.mean(), abs=0.02
    )


def test_return_scores_have_no_label_leakage_from_status_or_signs(
    spark, awkward_dataset, tmp_path
):
    tables = generate_edge_case_tables()
    for row in tables["wh_fact"]:
        if row["date_id"] > date_id(LAST_DAY - timedelta(180)):
            row.update(
                order_status="Devolvido",
                net_quantity=-row["net_quantity"],
                net_revenue=-row["net_revenue"],
            )
    scores_before, scores_after = (
        collect_sorted_rows(
            queries.return_risk_scores(spark, dataset_dir),
            "sale_id",
            "return_probability",
        )
        for dataset_dir in (awkward_dataset, write_dataset(tmp_path, **tables))
    )
    assert_same_rows(scores_after, scores_before)
    assert scores_before and all(
        0 <= probability <= 1 for _, probability in scores_before
    )


def test_return_scores_sample_hot_keys_before_joins_and_push_down_date_filter(
    spark, awkward_dataset, as_if_large, monkeypatch
):
    sampled_plans = []
    monkeypatch.setattr(
        "tallystar.operators.joins.hot_keys",
        lambda df, key: sampled_plans.append(get_query_plan(df)) or [],
    )
    assert "GreaterThanOrEqual(date_id,20241002)" in get_query_plan(
        queries.return_risk_scores(spark, awkward_dataset)
    )
    assert sampled_plans and not any("Join" in plan for plan in sampled_plans)


def test_segment_prediction_meets_accuracy_threshold_on_labelled_customers(
    spark, sample
):
    customers_pdf = queries.missing_segment_prediction(spark, sample).toPandas()
    labelled_pdf = customers_pdf[customers_pdf.segment != "Unknown"]
    assert (labelled_pdf.predicted_segment == labelled_pdf.segment).mean() >= 0.8
    assert set(customers_pdf.predicted_segment) <= set(labelled_pdf.segment)
    assert customers_pdf.confidence.between(0, 1).all()


@pytest.mark.parametrize(
    "segments, expected",
    [
        (["Unknown", "Unknown", "Unknown"], [None, None, None]),
        (["Retail", "Unknown", "Unknown"], [None, "Retail", "Retail"]),
        (["Retail", "Trade", "Unknown"], ["Trade", "Retail", "Trade"]),
    ],
)
def test_segment_prediction_excludes_customers_own_label(
    spark, tmp_path, segments, expected
):
    facts = [
        make_fact(key, EARLY_DATE, customer_id=key, quantity=quantity)
        for key, quantity in enumerate([-1, 50, 50])
    ]
    customers = [
        (key, "Ana", segment, "Recife", "PE") for key, segment in enumerate(segments)
    ]
    dataset_dir = write_dataset(
        tmp_path, **make_small_warehouse(facts, wh_customer=customers)
    )
    predictions = collect_sorted_rows(
        queries.missing_segment_prediction(spark, dataset_dir)
    )
    assert [predicted for _, _, predicted, _ in predictions] == expected
    assert [confidence is None for *_, confidence in predictions] == [
        label is None for label in expected
    ]


def test_clusters_are_compact(spark, sample):
    clustered_df = queries.customer_behavior_clusters(spark, sample)
    assert_matches_sql(clustered_df.drop("cluster_id"), "customer_activity", sample)
    customers_pdf = clustered_df.toPandas()
    log_features = np.log1p(
        customers_pdf[["recency_days", "transactions", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_errors = (
        scaled_features
        - scaled_features.groupby(customers_pdf.cluster_id).transform("mean")
    ) ** 2
    assert set(customers_pdf.cluster_id) == set(range(6))
    assert (
        squared_errors.to_numpy().sum() <= 0.35 * (scaled_features**2).to_numpy().sum()
    )


def test_customers_with_identical_features_share_cluster_in_small_dataset(
    spark, tmp_path
):
    facts = [
        make_fact(key, EARLY_DATE, revenue, customer_id=key)
        for key, revenue in enumerate(["-5", "0", "900"])
    ]
    dataset_dir = write_dataset(tmp_path, **make_small_warehouse(facts))
    negative_cluster, zero_cluster, positive_cluster = (
        row[-1]
        for row in collect_sorted_rows(
            queries.customer_behavior_clusters(spark, dataset_dir)
        )
    )
    assert negative_cluster == zero_cluster != positive_cluster


def _get_recommendations_and_purchases(spark, dataset_dir):
    recommendations = defaultdict(list)
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for customer, rank, product in sorted(
        queries.product_recommendations(spark, dataset_dir).collect()
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    for row in dated_facts(
        dataset_dir, "customer_id, product_id, order_status"
    ).itertuples():
        if row.order_status.lower() != "devolvido":
            (test_purchases if row.held_out else train_purchases)[row.customer_id].add(
                row.product_id
            )
    return recommendations, train_purchases, test_purchases


def test_recommendations_outperform_popularity_baseline(spark, sample):
    recommendations, train_purchases, test_purchases = (
        _get_recommendations_and_purchases(spark, sample)
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        key: [p for p in best_sellers[: len(purchased) + 10] if p not in purchased][:10]
        for key, purchased in train_purchases.items()
    }

    def count_hits(products_by_customer):
        return sum(
            not test_purchases[customer].isdisjoint(products)
            for customer, products in products_by_customer.items()
        )

    assert count_hits(recommendations) > count_hits(baseline)


def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_dataset, as_if_large
):
    recommendations, train_purchases, _ = _get_recommendations_and_purchases(
        spark, awkward_dataset
    )
    all_products = set().union(*train_purchases.values())
    assert recommendations.keys() <= train_purchases.keys()
    for customer, purchased in train_purchases.items():
        assert set(recommendations[customer]) <= all_products - purchased
        assert (
            len(set(recommendations[customer]))
            == len(recommendations[customer])
            == min(10, len(all_products - purchased))
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "32k"])
def test_purchases_and_candidates_are_never_broadcast(
    spark, tmp_path, configure, broadcast_limit
):
    """At the lower threshold, the rankings are too large to broadcast but the candidates' estimated size is still small."""
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    facts = [
        make_fact(key, EARLY_DATE, customer_id=key % 20, product_id=key)
        for key in range(2000)
    ]
    dataset_dir = write_dataset(tmp_path, **make_small_warehouse(facts))
    rows = []
    broadcast_columns = get_broadcast_columns(
        spark,
        lambda: rows.extend(
            queries.product_recommendations(spark, dataset_dir).collect()
        ),
    )
    assert "customer_id" not in broadcast_columns
    assert (
        len(
            {
                (customer, product)
                for customer, _, product in rows
                if product % 20 != customer
            }
        )
        == len(rows)
        == 200
    )
