"""Near-duplicate clusters, computed as the connected components of the similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.operators.components import component_groups
from tricorn.plans.scratch import materialize
from tricorn.plans.skew import HotKeys, lookup_join


def with_cluster_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``leader`` to ``(node, first)`` rows: the minimum ``first`` in the connected component.

    ``edges`` must already be materialized.
    """
    components = component_groups(edges).toDF("node", "group")
    clustered = nodes.join(components, "node", "left").withColumn(
        "group", F.nvl("group", "node")
    )
    representatives = materialize(
        nodes.join(components, "node")
        .groupBy("group")
        .agg(F.min("first").alias("leader"), F.count("*").alias("members"))
    )
    hot_keys = HotKeys(representatives.select("group", "members"))
    joined = lookup_join(
        clustered, representatives.select("group", "leader"), ["group"], hot_keys
    )
    return joined.select(*nodes.columns, F.nvl("leader", "first").alias("leader"))
