"""Connected components of a link table, and the groups that account openings form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.session import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type, in any order and direction; links to
    oneself or to null are ignored.  Returns ``node, component``, one row per
    node that has a smaller one in reach.

    Alternates two steps until only stars are left: every node hangs its larger
    neighbours on the smallest node it knows, then does the same with its
    smaller ones.  The rounds grow with the logarithm of the longest chain.
    Each minimum is a partial aggregation written out before it is joined back,
    so that a hub's rows can be split between tasks.
    """
    a, b = links.columns
    stars = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    while _tangled(stars):
        both = stars.select("node", F.col("root").alias("other")).unionByName(
            stars.select(F.col("root").alias("node"), F.col("node").alias("other"))
        )
        lowest = staged(both.groupBy("node").agg(F.min("other").alias("root")), "lowest").select(
            "node", F.least("node", "root").alias("root")
        )
        hung = staged(
            both.where(F.col("other") > F.col("node"))
            .join(lowest, "node")
            .select(F.col("other").alias("node"), "root")
            .distinct(),
            "links",
        )
        lowest = staged(hung.groupBy("node").agg(F.min("root").alias("low")), "lowest")
        stars = staged(
            hung.join(lowest, "node")
            .where(F.col("root") != F.col("low"))
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(lowest.select("node", F.col("low").alias("root")))
            .distinct(),
            "links",
        )
    return stars.withColumnRenamed("root", "component")


def _tangled(stars: DataFrame) -> bool:
    """Whether a node still has two roots, or is both a leaf and a root."""
    ends = stars.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        stars.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not counts.where(F.col("up") + F.col("down") > 1).isEmpty()


def account_link_components(accounts: DataFrame) -> DataFrame:
    """Label every account and customer with the smallest node text of its group."""
    links = accounts.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        F.concat(F.lit("account:"), "account_id").alias("a"),
        F.concat(F.lit("customer:"), "customer_id").alias("b"),
    )
    leaves = connected_components(links)
    labels = leaves.unionByName(leaves.select(F.col("component").alias("node"), "component").distinct())
    sizes = staged(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "sizes")
    return labels.join(sizes, "component").select(
        "node",
        F.when(F.col("node").startswith("account:"), F.lit("account")).otherwise(F.lit("customer")).alias("kind"),
        "component",
        "size",
    )
