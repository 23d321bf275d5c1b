"""Recommend products that a customer has not yet purchased.

A product's score for a customer is its popularity (the share of all customers who bought it) plus the scaled
mean affinity from the customer's purchased products to it. Affinity ("pull") is the added value of the
association rule source -> target, measured over carts: P(target | source) - P(target). Affinities are sparse,
and products without any are ranked by popularity alone, so the exact top k can be found without scoring
every product for every customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import itemsets
from strata.operators.joins import lookup_join, union_all
from strata.operators.ranking import top_k_per_group
from strata.operators.running import add_row_number_by_count
from strata.scratch import materialized, materialize_with_count

# Affinity is measured per cart and popularity per customer; this approximate cart count makes them comparable.
PULL_WEIGHT = 10.0


class ProductRecommender:
    """Recommends `k` products per customer, trained on Silver cart line items.

    `most_popular` is the baseline: for each customer, the `k` unpurchased products with the most buyers.
    An association rule is kept only if its support is at least `min_carts` carts and its affinity is at least
    `min_affinity`.
    """

    def __init__(
        self,
        items: DataFrame,
        k: int = 5,
        min_carts: int = 3,
        min_affinity: float = 0.005,
    ) -> None:
        self._k = k
        self._min_carts = min_carts
        self._min_pull = min_affinity
        self._purchases = materialized(
            items.select("cart_id", "user_id", "product_id").distinct()
        )
        self._n_carts = self._purchases.select("cart_id").distinct().count()
        self._owned = materialized(
            self._purchases.select("user_id", "product_id").distinct()
        )
        product_counts = self._owned.groupBy("user_id").agg(
            F.count("*").alias("n_products")
        )
        self._sizes, self._n_users = materialize_with_count(product_counts)
        buyer_counts = materialized(
            self._owned.groupBy("product_id").agg(F.count("*").alias("n_buyers"))
        )
        self._popular = materialized(
            add_row_number_by_count(buyer_counts, "place", "n_buyers", "product_id")
        )
        self.most_popular = materialized(self._most_popular())

    def recommend(self) -> DataFrame:
        """Return each customer's `k` highest-scoring unpurchased products, or all of them if fewer remain.

        Candidates far outnumber customers and products, so scoring features are joined before candidate generation.
        Candidates scoring below the lowest popularity in the customer's `most_popular` are pruned before ranking.
        """
        buyer_counts = self._popular.select("product_id", "n_buyers")
        baseline = lookup_join(self.most_popular, buyer_counts, ["product_id"])
        thresholds = baseline.groupBy("user_id").agg(
            F.min("n_buyers").alias("least_buyers")
        )
        user_stats = materialized(
            lookup_join(self._sizes, thresholds, ["user_id"], "inner")
        )
        affinities = lookup_join(self._pulls(), buyer_counts, ["product_id"])
        sources = lookup_join(
            self._owned.toDF("user_id", "source"), user_stats, ["user_id"], "inner"
        )
        affinity_candidates = lookup_join(
            sources, affinities, ["source"], "inner"
        ).drop("source")
        purchased = self._owned.withColumn("is_owned", F.lit(True))
        signals = union_all(
            [
                affinity_candidates,
                lookup_join(baseline, user_stats, ["user_id"]),
                purchased,
            ]
        )
        passthrough_aggs = [
            F.max(name).alias(name)
            for name in ("n_buyers", "n_products", "least_buyers", "is_owned")
        ]
        score = F.col("n_buyers") / self._n_users + PULL_WEIGHT * F.col(
            "pull_ppb"
        ) / 1e9 / F.col("n_products")
        # Repartition first: candidates rarely repeat within a task, so map-side aggregation would only waste memory.
        candidates = (
            signals.repartition("user_id", "product_id")
            .groupBy("user_id", "product_id")
            .agg(F.zeroifnull(F.sum("pull_ppb")).alias("pull_ppb"), *passthrough_aggs)
            .where(F.col("is_owned").isNull())
            .withColumn("score", score)
        )
        if self._min_pull >= 0:
            candidates = candidates.where(
                F.col("score") >= F.col("least_buyers") / self._n_users
            )
        top_k = top_k_per_group(
            candidates, ["user_id"], ["score DESC", "product_id"], self._k
        )
        return top_k.select("user_id", "row_rank", "product_id", "score")

    def _most_popular(self) -> DataFrame:
        """Return each customer's `k` most popular unpurchased products.

        Each one ranks at most `k` positions after rank 0 or after a purchased product. For a customer with n
        purchased products, they all fall within the top n + k ranks, so later ranks can be ignored.
        """
        ranked = lookup_join(
            lookup_join(self._owned, self._popular, ["product_id"]),
            self._sizes,
            ["user_id"],
        )
        purchased_ranks = ranked.where(
            F.col("place") <= F.col("n_products") + self._k
        ).select("user_id", "place")
        unpurchased_ranks = (
            purchased_ranks.unionByName(
                self._sizes.select("user_id", F.lit(0).alias("place"))
            )
            .withColumn("step", F.explode(F.lit(list(range(self._k + 1)))))
            .groupBy("user_id", (F.col("place") + F.col("step")).alias("place"))
            .agg(F.min("step").alias("step"))
            .where(F.col("step") > 0)
        )
        top_ranks = top_k_per_group(unpurchased_ranks, ["user_id"], ["place"], self._k)
        return lookup_join(top_ranks, self._popular, ["place"], "inner").select(
            "user_id", "product_id"
        )

    def _pulls(self) -> DataFrame:
        """Return affinities from `source` to `product_id` as integer parts per billion, for order-independent sums."""
        basket_items = materialized(
            self._purchases.selectExpr(
                "cart_id AS basket", "product_id AS item"
            ).distinct()
        )
        item_counts = itemsets.count_frequent_items(basket_items, self._min_carts)
        both_directions = "stack(2, a, b, b, a) AS (source, product_id)"
        pairs = itemsets.count_frequent_pairs(basket_items, self._min_carts).selectExpr(
            both_directions, "n_baskets"
        )
        pairs = lookup_join(pairs, item_counts.toDF("source", "n_source"), ["source"])
        pairs = lookup_join(
            pairs, item_counts.toDF("product_id", "n_target"), ["product_id"]
        )
        affinity = (
            F.col("n_baskets") / F.col("n_source") - F.col("n_target") / self._n_carts
        )
        strong_rules = pairs.where(affinity >= self._min_pull)
        return strong_rules.select(
            "source", "product_id", F.floor(affinity * 1e9).alias("pull_ppb")
        )


def count_hits(
    holdout_items: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """For each named set of recommendations, count those that the customer later added to a cart."""
    recommended = union_all(
        df.withColumn("name", F.lit(name)) for name, df in recommendations.items()
    )
    purchased = holdout_items.select("user_id", "product_id").distinct()
    hits = (
        recommended.join(purchased, ["user_id", "product_id"]).groupBy("name").count()
    )
    return dict.fromkeys(recommendations, 0) | dict(hits.collect())
