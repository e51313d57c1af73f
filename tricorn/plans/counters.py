"""Metrics observed during a write, without side effects on the caller's session."""

from __future__ import annotations

from functools import lru_cache

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Collect the row count and ``metrics`` during the next action, avoiding a second scan.

    Observe after the last shuffle: only in a job's final stage does Spark count a retried task
    exactly once.
    """
    spark = df.sparkSession
    observation = Observation()
    exprs = [
        F.expr("count(*) AS rows"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    registry = _separate_observation_registry(spark._jsparkSession)
    if registry is None:
        return df.observe(observation, *exprs), observation
    observation._jvm, observation._jo = (
        spark._jvm,
        spark._jvm.org.apache.spark.sql.Observation(),
    )
    registry.register(observation._jo, df._jdf)
    return df.observe(observation._jo.name(), *exprs), observation


@lru_cache(maxsize=32)
def _separate_observation_registry(session: JavaObject) -> JavaObject | None:
    """Return a separate ``ObservationManager``, or ``None`` if the session's own is safe to use.

    Spark 4.1.2 keeps its manager in a non-transient field. Once it is initialised the session is no
    longer serialisable, so a ``LogisticRegressionModel`` fitted in that session cannot be applied.
    """
    jvm = SparkContext._jvm
    for field in session.getClass().getDeclaredFields():
        if (
            field.getName() == "observationManager"
            and "transient" not in field.toString()
        ):
            return jvm.org.apache.spark.sql.classic.ObservationManager(session)
    return None
