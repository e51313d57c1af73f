"""Models trained on triangle features. Ids divisible by five are held out for evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.operators import learning, roles
from tricorn.queries.inputs import load_follower_graph
from tricorn.sources.tables import read_table


def spam_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a spam classifier on edge and triangle features, and score every account."""
    follows = read_table(spark, data_dir, "follow_edges")
    accounts = read_table(spark, data_dir, "accounts")
    return learning.predict_spam_scores(
        follows, accounts, held_out=F.col("account_id") % 5 == 0
    )


def link_acceptance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an acceptance model on triadic closure features, and score every follow offer."""
    offers = read_table(spark, data_dir, "follow_offers")
    graph = load_follower_graph(spark, data_dir)
    return learning.predict_acceptance_scores(
        graph, offers, held_out=F.col("offer_id") % 5 == 0
    )


def structural_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five structural roles using degree and triangle features."""
    return roles.structural_roles(load_follower_graph(spark, data_dir), roles=5)
