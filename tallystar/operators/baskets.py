"""Exact co-occurrence counts for item pairs that appear in two or more baskets, for any basket size.

*Small* baskets enumerate all their pairs, at a bounded cost per item. Most pairs in a *large* basket occur nowhere
else, so candidates are generated from the cheaper side, following Chiba and Nishizeki's four-cycle listing
("Arboricity and Subgraph Listing Algorithms", 1985):

- An item is *frequent* in a large basket if its support among large baskets, times a fixed factor, is at least
  that basket's size. The larger the basket, the fewer such items can exist, and only they are paired with the rest.
- A pair of *rare* items matters only if it also occurs in another basket. So the basket is only probed for pairs
  that were already counted, and for those in its intersection with another large basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallystar.operators.joins import join_lookup_tables
from tallystar.sources.scratch import stage

MAX_SMALL_BASKET_SIZE = 32

PAIR_COLUMNS = ["item_a", "item_b"]


def _count_by(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(count_col))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))


def _generate_pairs(
    left_items: DataFrame, right_items: DataFrame, rank: Column
) -> DataFrame:
    """Pair each left item with the right items of lower ``rank`` in its basket, salting the join to avoid skew."""
    num_salts = ceil(col("size") / MAX_SMALL_BASKET_SIZE)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    item_salt = pmod(xxhash64("item"), num_salts)
    left = left_items.select("basket", all_salts, "item", rank).toDF(
        "basket", "slice", "item", "rank"
    )
    right = right_items.select("basket", item_salt, "item", rank).toDF(
        "basket", "slice", "partner", "partner_rank"
    )
    return (
        left.join(right.hint("merge"), ["basket", "slice"])
        .where("partner_rank < rank")
        .selectExpr(
            "least(item, partner) AS item_a",
            "greatest(item, partner) AS item_b",
            "1 AS baskets",
        )
    )


def _overlap_pairs(large_baskets: DataFrame, rare_items: DataFrame) -> DataFrame:
    """Generate the pairs of rare items that a large basket shares with a smaller large basket."""
    other_baskets = large_baskets.selectExpr(
        "item", "basket AS other", "size AS other_size"
    )
    shared_items = stage(
        join_lookup_tables(rare_items, {"item": other_baskets}, spread_by="basket")
        .where("other_size < size OR (other_size = size AND other < basket)")
        .select("basket", "other", "size", "item")
    )
    overlaps = stage(
        shared_items.groupBy("basket", "other")
        .agg(F.count("*").alias("overlap"))
        .where("overlap > 1")
    )
    costs = overlaps.groupBy("basket").agg(F.sum(F.pow("overlap", 2)).alias("effort"))
    # Merge a basket's overlaps if enumerating them separately, with duplicates, costs at least as much as the whole basket.
    group_key = struct(
        "basket", when(col("effort") < F.pow("size", 2), col("other")).alias("other")
    )
    grouped = (
        shared_items.join(overlaps, ["basket", "other"])
        .join(costs, "basket")
        .select(group_key.alias("basket"), "item")
    )
    group_items = stage(grouped.distinct())
    items_with_size = group_items.join(
        _count_by(group_items, "basket", "size"), "basket"
    )
    return _generate_pairs(items_with_size, items_with_size, col("item"))


def _add_large_basket_counts(
    pair_counts: DataFrame, items: DataFrame, support_factor: int
) -> DataFrame:
    degrees = {
        "basket": _count_by(items, "basket", "size"),
        "item": _count_by(items, "item", "support"),
    }
    large_baskets = stage(
        join_lookup_tables(items, degrees, spread_by=struct("basket", "item"))
    )
    is_frequent = col("support") * support_factor >= col("size")
    frequent_items = large_baskets.where(is_frequent)
    rare_items = large_baskets.where(~is_frequent)
    pair_counts = stage(
        _sum_pair_counts(
            pair_counts.union(
                _generate_pairs(
                    frequent_items, large_baskets, struct("support", "item")
                )
            )
        )
    )

    rare_lookups = {
        column: rare_items.select(col("item").alias(column)).distinct()
        for column in PAIR_COLUMNS
    }
    rare_pairs = join_lookup_tables(
        pair_counts, rare_lookups, spread_by=struct(*PAIR_COLUMNS), how="left_semi"
    )
    candidates = stage(
        rare_pairs.select(PAIR_COLUMNS)
        .union(_overlap_pairs(large_baskets, rare_items).select(PAIR_COLUMNS))
        .distinct()
    )
    matched_a = join_lookup_tables(
        candidates,
        {"item_a": rare_items.selectExpr("item AS item_a", "basket")},
        spread_by="item_b",
    )
    matched_both = matched_a.join(
        rare_items.selectExpr("item AS item_b", "basket"),
        ["item_b", "basket"],
        "left_semi",
    )
    return pair_counts.union(matched_both.select(*PAIR_COLUMNS, lit(1)))


class Baskets:
    """Market basket counts over rows of a string ``basket`` and an ``item``; duplicates within a basket count once."""

    def __init__(
        self, line_items: DataFrame, small_basket: int = MAX_SMALL_BASKET_SIZE
    ):
        self._small_basket = small_basket
        large_ids = stage(
            _count_by(line_items, "basket", "lines")
            .where(col("lines") > small_basket)
            .select("basket")
        )
        self._large_count = large_ids.count()
        small_basket_items = line_items
        self._large = line_items.limit(0)
        if self._large_count:
            small_basket_items = join_lookup_tables(
                line_items, {"basket": large_ids}, spread_by="item", how="left_anti"
            )
            self._large = stage(
                join_lookup_tables(
                    line_items, {"basket": large_ids}, spread_by="item", how="left_semi"
                ).distinct()
            )
        # Only small baskets are collected into arrays, so the array size is bounded.
        item_sets = small_basket_items.groupBy("basket").agg(
            sort_array(collect_set("item")).alias("items")
        )
        self._small = stage(item_sets.select("items"))

    def count(self) -> int:
        return self._small.count() + self._large_count

    def support(self) -> DataFrame:
        """Return the number of ``baskets`` that contain each ``item``."""
        items = self._small.select(explode("items").alias("item")).union(
            self._large.select("item")
        )
        return _count_by(items, "item", "baskets")

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs (``item_a`` < ``item_b``) found in at least two baskets, with their count in ``baskets``."""
        pairs = self._small.selectExpr(
            "items", "posexplode(items) AS (place, item_a)"
        ).selectExpr(
            "item_a",
            "explode(slice(items, place + 2, size(items))) AS item_b",
            "1 AS baskets",
        )
        if self._large_count:
            pairs = _add_large_basket_counts(pairs, self._large, self._small_basket)
        return _sum_pair_counts(pairs).where("baskets > 1")
