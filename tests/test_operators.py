from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, nullifzero, spark_partition_id

from tallystar.operators.baskets import Baskets
from tallystar.operators.components import connected_components
from tallystar.operators.joins import (
    flag_matches,
    hot_keys,
    bloom_semi_join,
    filter_matched_rows,
    join_lookup_tables,
)
from tallystar.operators.ranking import keep_first_per_key, running_totals
from tallystar.operators.reshape import fill_gaps
from tests.builders import make_df
from tests.comparing import assert_same_rows, get_query_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 10 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        join_lookup_tables(skewed, {"key": lookup_df}, "id", how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salting_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "16"})
    assert hot_keys(skewed, "key") == [0]
    joined_df = join_lookup_tables(skewed, {"key": spark.range(3000).toDF("key")}, "id")
    assert "Broadcast" not in get_query_plan(joined_df)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 3000 / 4


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_null_key_bypasses_shuffle_join(spark, skewed, as_if_large, configure, how):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = skewed.withColumn("key", nullifzero("key"))
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "1")
    joined_df = join_lookup_tables(
        df.repartition(8, "id"), {"key": lookup_df}, "id", how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 3000 / 8


def test_flag_matches_requires_checkpoint_dir_even_for_small_inputs(spark, monkeypatch):
    def raise_missing_dir(_):
        raise RuntimeError

    monkeypatch.setattr("tallystar.operators.joins.shared_folder", raise_missing_dir)
    with pytest.raises(RuntimeError):
        flag_matches(spark.range(1), {"id": spark.range(1)}, "id")


def test_bloom_semi_join_and_filter_matched_rows_equal_left_semi_join(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(0, 3000, 7).toDF("key")
    expected = collect_sorted_rows(
        skewed.join(lookup_df, "key", "left_semi"), "id", "key"
    )
    assert collect_sorted_rows(bloom_semi_join(skewed, lookup_df)) == expected
    assert (
        collect_sorted_rows(
            filter_matched_rows(skewed, {"key": lookup_df}, "id"), "id", "key"
        )
        == expected
    )


def test_only_tables_within_threshold_are_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    df = spark.range(10**6).selectExpr("id", "id AS key")
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup_tables(df, {"key": spark.range(10**5).toDF("key")}, "id")
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        join_lookup_tables(df, {"key": spark.range(10**6).toDF("key")}, "id")
    )


def test_flag_matches_against_large_table_does_not_shuffle_input(
    spark, skewed, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    flagged_df = flag_matches(
        skewed, {"key": spark.range(0, 10**6, 2).toDF("key")}, "id"
    )
    assert "Exchange hashpartitioning" not in get_query_plan(flagged_df, "simple")
    expected = [
        (row_id, key is not None and key % 2 == 0) for row_id, key in skewed.collect()
    ]
    assert_same_rows(collect_sorted_rows(flagged_df, "id", "key_found"), expected)


def test_keep_first_per_key_deduplicates_before_shuffle(skewed):
    deduplicated_df = keep_first_per_key(skewed, ["key"], [desc("id")])
    assert collect_sorted_rows(deduplicated_df.where("key = 0")) == [(2997, 0)]
    assert "row_number(), 1, Partial" in get_query_plan(deduplicated_df)


def test_running_totals_carry_across_partitions(spark, as_if_large):
    rng = Random(1)
    rows = [
        ("big" if number % 5 else "small", number, rng.randint(-9, 9))
        for number in range(500)
    ]
    unordered_df = make_df(
        spark, rng.sample(rows, len(rows)), "team string, number bigint, amount bigint"
    )
    expected = []
    for team in ("big", "small"):
        ordered_rows = [row for row in reversed(rows) if row[0] == team]
        totals = list(accumulate(amount for _, _, amount in ordered_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(ordered_rows, totals)
        ]
    result_df = running_totals(
        unordered_df, [desc("number")], {"total": col("amount")}, within=["team"]
    )
    assert_same_rows(result_df.collect(), expected)


def test_fills_leading_interior_and_trailing_gaps(spark):
    series_df = make_df(
        spark, [("a", 2, 20), ("a", 4, 40)], "member string, step int, value int"
    )
    filled_df = fill_gaps(series_df, ["member"], "step", lit(1), lit(5))
    assert collect_sorted_rows(filled_df, "step", "value") == [
        (1, None),
        (2, 20),
        (3, None),
        (4, 40),
        (5, None),
    ]


def test_connected_components_handles_long_chains_and_hubs(spark, as_if_large):
    chain = Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, spoke) for spoke in range(480, 520)),
        (7, -7),
        (-7, 7),
        (9, 9),
    ]
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys(range(481, 520), 480)
        | {7: -7}
    )
    assert (
        dict(
            connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
        )
        == expected
    )


def _make_baskets(spark, basket_items, **options):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(basket_items)
        for item in items
    ]
    return Baskets(make_df(spark, rows, "basket string, item bigint"), **options)


@pytest.mark.parametrize("small_basket", [3, 1000])
def test_repeated_pairs_match_brute_force(spark, small_basket):
    rng = Random(1)
    weights = [1 / rank for rank in range(1, 121)]
    basket_items = [
        rng.choices(range(120), weights, k=rng.choice([1, 2, 3, 5, 9, 40]))
        for _ in range(90)
    ]
    basket_items += [list(range(200, 215))] * 4 + [
        [300, 301, *range(310, 330)],
        [300, 301, *range(330, 360)],
    ]
    pair_counts = defaultdict(int)
    for items in basket_items:
        for pair in combinations(sorted(set(items)), 2):
            pair_counts[pair] += 1

    baskets = _make_baskets(spark, basket_items, small_basket=small_basket)
    assert_same_rows(
        baskets.repeated_pairs().collect(),
        [(*pair, n) for pair, n in pair_counts.items() if n > 1],
    )
    assert dict(baskets.support().collect()) == Counter(
        item for items in basket_items for item in set(items)
    )
    assert baskets.count() == len(basket_items)


def test_repeated_pairs_handles_large_basket_without_enumerating_all_pairs(spark):
    baskets = _make_baskets(spark, [range(100_000), [5, 99_999], [6, -1]])
    assert collect_sorted_rows(baskets.repeated_pairs()) == [(5, 99_999, 2)]
