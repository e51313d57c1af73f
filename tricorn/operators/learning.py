"""Classifiers that use triangle features to predict spam accounts and follow offer acceptance."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricorn.functions.numbers import clustering_coefficient
from tricorn.operators.edges import SOLE_FOLLOWER_SQL
from tricorn.operators.graph import Graph
from tricorn.operators.overlaps import pair_similarity
from tricorn.operators.triangles import corners, triangles
from tricorn.plans.scratch import store
from tricorn.plans.summaries import union_by_name

ACCOUNT_FEATURES = {
    "has links": "int(degree > 0)",
    "neighbours": "log1p(degree)",
    "followers": "log1p(followers)",
    "followees": "log1p(followees)",
    "share of mutual ties": "(followers + followees - degree) / greatest(degree, 1)",
    "has triangles": "int(triangles > 0)",
    "triangles": "log1p(triangles)",
    "clustering": "clustering",
    "popularity of neighbours": "neighbor_popularity",
}

OFFER_FEATURES = {
    "already linked": "int(linked)",
    "closes a triangle": "int(common_neighbors > 0)",
    "triangles closed": "log1p(common_neighbors)",
    "Jaccard index": "jaccard",
    "Adamic-Adar index": "log1p(adamic_adar)",
    "neighbours of the viewer": "log1p(degree_src)",
    "neighbours of the proposed account": "log1p(degree_dst)",
}


def build_account_features(follows: DataFrame) -> DataFrame:
    """Compute per-vertex degree and triangle features from directed ``(src, dst)`` edges."""
    graph = Graph.from_rows(follows, label=F.expr(SOLE_FOLLOWER_SQL))
    neighbors = graph.oriented().selectExpr(
        "stack(2, low, high, degree_high, high, low, degree_low) AS (vertex, neighbor, popularity)",
        "label",
    )
    return (
        union_by_name(neighbors, corners(triangles(graph)).select("vertex"))
        .groupBy("vertex")
        .agg(
            F.expr("count(neighbor) AS degree"),
            F.expr("count_if(nvl(label, neighbor) = neighbor) AS followers"),
            F.expr("count_if(nvl(label, vertex) <> neighbor) AS followees"),
            F.expr("count_if(neighbor IS NULL) AS triangles"),
            F.expr("avg(ln(popularity)) AS neighbor_popularity"),
        )
        .withColumn("clustering", clustering_coefficient())
    )


def predict_spam_scores(
    follows: DataFrame, accounts: DataFrame, held_out: Column
) -> DataFrame:
    """Train on ``(account_id, is_spam)`` and return ``(account_id, triangles, held_out, score)``."""
    features = build_account_features(follows).withColumnRenamed("vertex", "account_id")
    labels = _mask_held_out_labels(accounts, "is_spam", held_out).select(
        "account_id", "held_out", "label"
    )
    examples = labels.join(features, "account_id", "left").fillna(0, features.columns)
    scored = fit_and_score(examples, ACCOUNT_FEATURES)
    return scored.select("account_id", "triangles", "held_out", "score")


def predict_acceptance_scores(
    graph: Graph, offers: DataFrame, held_out: Column
) -> DataFrame:
    """Train on ``offers.accepted`` and return ``(offer_id, common_neighbors, held_out, score)``."""
    examples = pair_similarity(
        graph, _mask_held_out_labels(offers, "accepted", held_out)
    )
    scored = fit_and_score(examples, OFFER_FEATURES)
    return scored.select("offer_id", "common_neighbors", "held_out", "score")


def fit_and_score(examples: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Fit a logistic regression on labeled rows and add ``score``, the probability of label 1.

    ``features`` maps descriptions to SQL expressions. Quadratic and interaction terms are included
    because both very low and very high triangle counts can be predictive. The score is constant
    unless both classes are present.
    """
    table = store(examples, share=F.avg("label"))
    positive_rate = table.metrics["share"]
    if positive_rate in (None, 0, 1):
        return table.rows.withColumn(
            "score", F.lit(0.5 if positive_rate is None else positive_rate)
        )
    terms = [f"double({expression})" for expression in features.values()]
    terms += [f"{x} * {y}" for x, y in combinations_with_replacement(terms, 2)]
    feature_vector = array_to_vector(F.expr(f"array({', '.join(terms)})"))
    train_df = table.rows.filter("label IS NOT NULL").select(
        "label", feature_vector.alias("features")
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        train_df
    )
    # Inline the coefficients so scoring compiles into the query plan and needs no model object.
    weighted_terms = map("{} * {:.17e}".format, terms, model.coefficients.toArray())
    margin = F.expr(" + ".join(weighted_terms)) + model.intercept
    return table.rows.withColumn("score", 1 / (1 + F.exp(-margin)))


def _mask_held_out_labels(
    df: DataFrame, target_col: str, held_out: Column
) -> DataFrame:
    """Null out held-out labels and drop ``target_col`` to prevent downstream label leakage."""
    label = F.when(~held_out, F.col(target_col).cast("double"))
    return df.withColumns({"held_out": held_out, "label": label}).drop(target_col)
