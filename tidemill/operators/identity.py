"""Identity resolution for accounts that have ever used the same email address."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.changes import WRITE_OPS, filter_by_tables
from tidemill.operators.hot_keys import HotKeys
from tidemill.operators.joins import look_up
from tidemill.runtime import materialize, union_all
from tidemill.schema import CUSTOMERS


def resolve_identities(events: DataFrame) -> DataFrame:
    """Return every customer ever written, with the minimum key and size of their group of linked accounts.

    Emails are compared after trimming spaces and lowercasing ASCII letters.
    """
    normalized_email = F.translate(
        F.trim("row_after.email"), string.ascii_uppercase, string.ascii_lowercase
    )
    writes = filter_by_tables(events, [CUSTOMERS]).where(F.col("op").isin(*WRITE_OPS))
    customer_emails = materialize(
        writes.select(
            F.col("row_key").alias("node"), normalized_email.alias("address")
        ).distinct(),
        "addresses",
    )

    # Link customers who share an email to the lowest key among them, so each needs only one edge.
    non_empty_emails = customer_emails.where(F.col("address") != "")
    email_stats = non_empty_emails.groupBy("address").agg(
        F.min("node").alias("parent"), F.count("*").alias("users")
    )
    edges = look_up(
        non_empty_emails, email_stats.where("users > 1"), ["address"], "node"
    ).where("node > parent")
    components = connected_components(edges.select("node", "parent"))

    group_sizes = components.groupBy("parent").agg((F.count("*") + 1).alias("size"))
    linked_accounts = union_all(
        [
            look_up(components, group_sizes, ["parent"], "node"),
            group_sizes.withColumn("node", F.col("parent")),
        ]
    )
    return (
        customer_emails.select("node")
        .distinct()
        .join(linked_accounts, "node", "left")
        .select(
            F.col("node").alias("customer_id"),
            F.coalesce("parent", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite `node` > `parent` edges until every node points directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration halves a chain's length.
    """
    bidirectional_edge = F.stack(F.lit(2), "node", "parent", "parent", "node").alias(
        "node", "neighbour"
    )
    while True:
        edges = materialize(edges.distinct(), "edges")
        adjacency = edges.select(bidirectional_edge)
        node_stats = adjacency.groupBy("node").agg(
            F.min(F.least("neighbour", "node")).alias("lowest"),
            F.count("*").alias("degree"),
        )
        if node_stats.where("lowest < node AND degree > 1").isEmpty():
            return edges
        hot_keys = HotKeys.of(adjacency, ["node"], "neighbour")

        # Large-star: link each node's larger neighbours to the minimum of the node and its neighbours.
        larger_neighbours = hot_keys.join(
            adjacency.where("neighbour > node"), node_stats
        )
        edges = larger_neighbours.select("neighbour", "lowest").toDF("node", "parent")

        # Small-star: link each node and its other parents to its minimum parent.
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        source_node = F.when(
            F.col("parent") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("parent"))
        edges = (
            hot_keys.join(edges, min_parents, spread_by="parent")
            .select(source_node, "lowest")
            .toDF("node", "parent")
        )
