"""Product recommendations: the best sellers among similar customers, excluding products already purchased.

Customers are clustered with a mixture model over customer-product purchases. Each component (``taste`` in column
names) is initialized from the buyers of one best seller, then refined by alternately updating product weights and
customer memberships. There is no customer-product cross join, so the cost is linear in the number of purchases.

Purchases and candidates use sort-merge joins, which can spill to disk. Without hints, Spark would estimate their size
from the Parquet files or before the explode, and collect many times that amount in one process to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    posexplode,
    sequence,
    try_divide,
    zeroifnull,
)

from tallystar.functions.dates import explode_range
from tallystar.functions.status import is_return
from tallystar.operators.joins import fits_broadcast, hot_keys, salted_join
from tallystar.operators.ranking import top_n_per_group, with_row_number
from tallystar.sources.scratch import stage
from tallystar.star import Star

NUM_RECOMMENDATIONS = 10
HOLDOUT_DAYS = 180
NUM_COMPONENTS = 12
NUM_ITERATIONS = 3

PRIOR_BUYERS = 10.0
"""Pseudo-count of average buyers added to every product, which smooths the lift of rarely purchased products."""

FULL_WEIGHT_PRODUCTS = 50
"""Customers with more products are down-weighted, so an account that buys everything cannot distort a component."""

_RANKS_PER_ROW = 4096


class _MixtureModel:
    """Mixture model over distinct ``(customer_id, product_id)`` pairs. Its tables have one column per component."""

    def __init__(self, interactions: DataFrame, best_sellers: list[Row]):
        self._bought = interactions
        self._seeds = {
            f"taste_{index}": seed for index, seed in enumerate(best_sellers)
        }
        self._hot = {key: hot_keys(interactions, key) for key in interactions.columns}
        self.tastes = list(self._seeds)
        self._all_tastes = expr(" + ".join(self.tastes))

    def fit(self) -> tuple[DataFrame, DataFrame]:
        """Return each product's weighted buyer count and each customer's log score, by component."""
        odds = self._seeded_odds()
        for _ in range(NUM_ITERATIONS):
            product_weights = stage(self._buyers_by_taste(odds))
            log_scores = self._log_fits(product_weights)
            max_score = array_max(array(*self.tastes))
            odds = log_scores.withColumns(
                {
                    component: exp(col(component) - max_score)
                    for component in self.tastes
                }
            )
        return product_weights, log_scores

    def _seeded_odds(self) -> DataFrame:
        seed_weights = [
            (count_if(col("product_id") == product_id) / num_buyers).alias(component)
            for component, (product_id, num_buyers) in self._seeds.items()
        ]
        return self._bought.groupBy("customer_id").agg(
            count("*").alias("purchases"), *seed_weights
        )

    def _pass_along(
        self, weights: DataFrame, join_key: str, group_key: str
    ) -> DataFrame:
        """Join ``weights`` to the purchases on ``join_key`` and sum them by ``group_key``."""
        joined = salted_join(
            self._bought.hint("merge"),
            weights,
            join_key,
            self._hot[join_key],
            spread_by=group_key,
        )
        sums = [F.sum(component).alias(component) for component in self.tastes]
        return joined.groupBy(group_key).agg(count("*").alias("purchases"), *sums)

    def _buyers_by_taste(self, odds: DataFrame) -> DataFrame:
        scale = try_divide(
            least(lit(1.0), FULL_WEIGHT_PRODUCTS / col("purchases")), self._all_tastes
        )
        memberships = odds.withColumns(
            {component: zeroifnull(scale * col(component)) for component in self.tastes}
        )
        return self._pass_along(memberships, "customer_id", "product_id")

    def _log_fits(self, product_weights: DataFrame) -> DataFrame:
        """Sum the log lift of each customer's purchased products, per component."""
        sizes = [
            size + 1 for size in product_weights.agg(*map(F.sum, self.tastes)).first()
        ]
        baseline = self._all_tastes + PRIOR_BUYERS
        log_lifts = {
            component: log(
                (col(component) * (sum(sizes) / size) + PRIOR_BUYERS) / baseline
            )
            for component, size in zip(self.tastes, sizes)
        }
        return self._pass_along(
            product_weights.withColumns(log_lifts), "product_id", "customer_id"
        )


def _generate_candidate_ranks(customers: DataFrame, top_n: int) -> DataFrame:
    """Generate ranks 1 to ``purchases + top_n`` per customer, enough for ``top_n`` new products if that many exist.

    Ranks are generated in chunks that are repartitioned to avoid skew, as one account may have bought every product.
    """
    start = col("start")
    max_rank = col("purchases") + top_n
    chunks = customers.withColumn(
        "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = explode_range(start, least(start + (_RANKS_PER_ROW - 1), max_rank))
    return chunks.repartition("customer_id", "start").select(
        "customer_id", "taste", ranks.alias("rank")
    )


def _component_rank_key(rank_col: str) -> Column:
    """Encode a component and a rank within it as a single join key, ``slot``."""
    return (col(rank_col) * NUM_COMPONENTS + col("taste")).alias("slot")


def _join_ranked_products(
    candidates: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Join candidates to products on ``slot``. Candidates must not be broadcast, however small their size estimate."""
    if fits_broadcast(ranked_products):
        return candidates.join(broadcast(ranked_products), "slot")
    return salted_join(
        candidates.hint("merge"),
        ranked_products,
        "slot",
        hot_keys(candidates, "slot"),
        spread_by="customer_id",
    )


def recommend_products(
    star: Star, top_n: int = NUM_RECOMMENDATIONS, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each customer's ``top_n`` unpurchased products, holding out the calendar's last ``holdout_days``."""
    purchases = star.facts("date").where(
        ~is_return() & (col("date") <= star.last_day - holdout_days)
    )
    interactions = stage(purchases.select("customer_id", "product_id").distinct())
    best_sellers = (
        interactions.groupBy("product_id")
        .count()
        .orderBy(desc("count"), "product_id")
        .take(NUM_COMPONENTS)
    )
    if not best_sellers:
        return interactions.select(
            "customer_id", lit(1).alias("position"), "product_id"
        )

    model = _MixtureModel(interactions, best_sellers)
    product_weights, log_scores = model.fit()
    component_scores = array(*model.tastes)
    best_component = array_position(component_scores, array_max(component_scores)) - 1
    customers = stage(
        log_scores.select("customer_id", "purchases", best_component.alias("taste"))
    )
    product_scores = product_weights.select(
        "product_id", "purchases", posexplode(component_scores).alias("taste", "appeal")
    )
    rankings = with_row_number(
        product_scores,
        [desc("appeal"), desc("purchases"), "product_id"],
        within=["taste"],
    )

    ranked_products = stage(
        rankings.select(_component_rank_key("position"), "product_id")
    )
    candidates = _generate_candidate_ranks(customers, top_n).select(
        "*", _component_rank_key("rank")
    )
    unpurchased = _join_ranked_products(candidates, ranked_products).join(
        interactions.hint("merge"), interactions.columns, "left_anti"
    )
    recommendations = top_n_per_group(
        unpurchased, ["customer_id"], ["rank"], top_n, "position"
    )
    return recommendations.select("customer_id", "position", "product_id")
