"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotmarket.session import saved


def components(members: DataFrame) -> DataFrame:
    """Label the nodes of groups that overlap: ``node`` and ``component``, its smallest reachable node.

    ``members`` has a row (``link``, ``node``) for each node of each group;
    an edge is a group of two. Every round gives each group the smallest
    label of its nodes, each node the smallest label of its groups, and
    then follows labels one step further, so long chains shorten quickly.
    """
    labels = saved(members.groupBy("node").agg(F.min("node").alias("component")), "labels")
    while True:
        least = members.join(labels, "node").groupBy("link").agg(F.min("component").alias("least"))
        offered = members.join(least, "link").groupBy("node").agg(F.min("least").alias("offered"))
        nearer = labels.join(offered, "node").select("node", F.col("component").alias("was"), F.least("component", "offered").alias("next"))
        onward = nearer.select(F.col("node").alias("next"), F.col("next").alias("onward"))
        step = nearer.join(onward, "next").select("node", "was", F.least("next", "onward").alias("component"))
        step = saved(step, "labels")
        labels = step.select("node", "component")
        if step.filter("component < was").isEmpty():
            return labels
