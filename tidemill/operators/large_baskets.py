"""Exact co-occurrence counts for baskets that are too large to enumerate all product pairs.

Two optimizations limit the cost. Products that appear in exactly the same large baskets are equivalent
and share a *profile*, so pairs are generated between profiles. Each profile's largest baskets are used
only for lookups, never for pair generation, so an order of a million products costs a million rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.operators.joins import look_up
from tidemill.runtime import materialize
from tidemill.session import task_count

_PRODUCTS = ["product_a", "product_b"]
_PROFILES = ["profile_a", "profile_b"]


@dataclass(frozen=True)
class LargeBaskets:
    """Large baskets, with their products grouped into profiles.

    `contents` has `order_id`, `product_id` and the basket's `size`; `members` has the same per `profile`.
    """

    contents: DataFrame
    profiles: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, items: DataFrame) -> LargeBaskets:
        """Build from the `order_id` and `product_id` of the items in large orders."""
        distinct_items = materialize(items.distinct(), "large-baskets")
        basket_sizes = distinct_items.groupBy("order_id").agg(
            F.count("*").alias("size")
        )
        contents = materialize(
            look_up(distinct_items, basket_sizes, ["order_id"], "product_id"),
            "large-baskets",
        )

        # A profile is identified by its basket count and a 128-bit fingerprint of the order IDs.
        fingerprint_parts = [
            F.bit_xor(F.xxhash64(F.lit(part), "order_id")).alias(part)
            for part in ("high", "low")
        ]
        profile = F.struct(F.count("*").alias("baskets"), *fingerprint_parts).alias(
            "profile"
        )
        profiles = materialize(contents.groupBy("product_id").agg(profile), "profiles")
        members = (
            contents.join(profiles, "product_id")
            .select("order_id", "profile", "size")
            .distinct()
        )
        return cls(contents, profiles, materialize(members, "profile-baskets"))

    def with_shared_orders(self, pairs: DataFrame) -> DataFrame:
        """Add `large_orders`, the count of shared large orders, to distinct (`product_a`, `product_b`) pairs."""
        pairs_with_profiles = (
            pairs.select(_PRODUCTS)
            .join(self._profiles("a"), "product_a")
            .join(self._profiles("b"), "product_b")
        )
        shared_counts = pairs_with_profiles.join(
            self._count_shared(pairs_with_profiles.select(_PROFILES).distinct()),
            _PROFILES,
        )
        pairs_with_counts = pairs.join(shared_counts, _PRODUCTS, "left")
        return pairs_with_counts.select(
            *pairs.columns, F.zeroifnull("large_orders").alias("large_orders")
        )

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return all `product_a` < `product_b` pairs that share at least `min_orders` large baskets.

        This uses prefix filtering. Both products have at least `min_orders` - 1 baskets ranked above their
        smallest shared one, so excluding that many of each profile's largest baskets loses no pairs.
        """
        remaining_members = self._without_largest(min_orders - 1)
        return (
            self._count_shared(
                _find_cooccurring_profiles(remaining_members, remaining_members)
            )
            .where(F.col("large_orders") >= min_orders)
            .join(self._profiles("a"), "profile_a")
            .repartition(task_count(remaining_members.sparkSession), "product_a")
            .join(self._profiles("b"), "profile_b")
            .where("product_a < product_b")
            .select(_PRODUCTS)
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring products (`neighbours`) per `product_id`.

        The count is the other products in its largest basket, plus those found only in its remaining baskets.
        """
        largest_baskets = self._largest(1).withColumnRenamed("profile", "profile_a")
        extra_neighbours = (
            _find_cooccurring_profiles(self._without_largest(1), self.members)
            .join(largest_baskets, "profile_a")
            .join(self._members("profile_b"), ["order_id", "profile_b"], "left_anti")
            .join(self._profiles("b").groupBy("profile_b").count(), "profile_b")
            .groupBy("profile_a")
            .agg(F.sum("count").alias("added"))
        )
        neighbour_count = (F.col("size") - 1 + F.zeroifnull("added")).alias(
            "neighbours"
        )
        counts_by_profile = largest_baskets.join(
            extra_neighbours, "profile_a", "left"
        ).select(F.col("profile_a").alias("profile"), neighbour_count)
        return look_up(
            self.profiles, counts_by_profile, ["profile"], "product_id"
        ).drop("profile")

    def _profiles(self, suffix: str) -> DataFrame:
        return self.profiles.toDF(f"product_{suffix}", f"profile_{suffix}")

    def _members(self, profile_alias: str) -> DataFrame:
        return self.members.select("order_id", F.col("profile").alias(profile_alias))

    def _largest(self, top_n: int) -> DataFrame:
        size_rank = F.row_number().over(
            Window.partitionBy("profile").orderBy(F.desc("size"), "order_id")
        )
        return (
            self.members.withColumn("place", size_rank)
            .where(F.col("place") <= top_n)
            .drop("place")
        )

    def _without_largest(self, top_n: int) -> DataFrame:
        return self.members.join(
            self._largest(top_n), ["order_id", "profile"], "left_anti"
        )

    def _count_shared(self, profile_pairs: DataFrame) -> DataFrame:
        """Count shared baskets per pair by expanding the profile with fewer baskets and probing the other."""
        shared_baskets = (
            profile_pairs.withColumns(
                {"fewer": F.least(*_PROFILES), "more": F.greatest(*_PROFILES)}
            )
            .join(self._members("fewer"), "fewer")
            .join(self._members("more"), ["order_id", "more"])
        )
        return materialize(
            shared_baskets.groupBy(_PROFILES).agg(F.count("*").alias("large_orders")),
            "shared-baskets",
        )


def _find_cooccurring_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the (left, right) profile pairs that share an order, salting the join to distribute it across tasks."""
    num_salts = task_count(left.sparkSession)
    salted_left = left.select(
        "order_id", "profile", F.pmod(F.hash("profile"), F.lit(num_salts))
    )
    salted_left = salted_left.toDF("order_id", "profile_a", "block")
    replicated_right = right.withColumnRenamed("profile", "profile_b").join(
        salted_left.drop("profile_a").distinct(), "order_id"
    )
    joined = salted_left.repartition(num_salts, "order_id", "block").join(
        replicated_right, ["order_id", "block"]
    )
    return joined.select(_PROFILES).distinct()
