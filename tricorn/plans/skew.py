"""Hot key detection and skew-tolerant joins.

A materialized table within Spark's broadcast threshold is broadcast. A larger one uses a shuffle
join, with each hot key salted across several shards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricorn.session import HOT_KEY_ROWS, SHUFFLE_PARTITIONS

# Any key outside the top 4 * num_partitions has under a quarter of an average partition's rows.
_HOT_KEYS_PER_PARTITION = 4

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Maximum on-disk bytes per partition for a shuffle hash join, which avoids sorting the other side.
_HASHED_PARTITION_BYTES = 16 << 20


class HotKeys:
    """The few keys with too many rows for a single task, detected lazily on first use.

    ``key_counts`` has the key columns followed by each key's row count. Key columns are matched by
    position, so one instance can be reused for any columns that hold the same keys. The choice of
    hot keys only affects load balancing, never results.
    """

    def __init__(self, key_counts: DataFrame):
        self._sizes = key_counts

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Estimate the hot values of ``keys`` from a sample of ``df``."""
        fraction = min(
            1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS.get(df.sparkSession)
        )
        sample = df.select(*keys).sample(fraction, seed=0)
        return cls(sample.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows")))

    @cached_property
    def _shards(self) -> DataFrame | None:
        """Hot keys and their shard counts, capped at a few rows per shuffle partition."""
        spark = self._sizes.sparkSession
        *keys, count_col = self._sizes.columns
        threshold = HOT_KEY_ROWS.get(spark)
        max_keys = _HOT_KEYS_PER_PARTITION * SHUFFLE_PARTITIONS.get(spark)
        candidates = self._sizes.filter(F.col(count_col) > threshold)
        top_keys = candidates.orderBy(F.desc(count_col)).limit(max_keys).toArrow()
        if not top_keys.num_rows:
            return None
        shard_rows = max(threshold, sum(top_keys[count_col].to_pylist()) / max_keys)
        return spark.createDataFrame(top_keys).select(
            *keys, F.ceil(F.col(count_col) / shard_rows)
        )

    def __bool__(self) -> bool:
        return self._shards is not None

    @cached_property
    def values(self) -> list:
        """The hot key values. Only applies to single-column keys."""
        return [row[0] for row in self._shards.collect()] if self else []

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        tagged = self._with_shards(df, keys)
        regular_df = tagged.filter("_shards IS NULL")
        hot_df = tagged.filter("_shards IS NOT NULL")
        return regular_df.select(*df.columns), hot_df.select(*df.columns)

    def marked(self, df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether each row's key is hot."""
        if not self:
            return df.withColumn(flag_col, F.lit(False))
        tagged = self._with_shards(df, keys)
        return tagged.select(*df.columns, F.isnotnull("_shards").alias(flag_col))

    def salt(
        self, df: DataFrame, other: DataFrame, keys: Sequence[str], salt_col: str
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys in ``df`` and replicate their rows in ``other`` for every salt value.

        Returns both sides and the extra join keys, which are empty if no key is hot. The salt is a
        hash of the row, so it is deterministic across task retries.
        """
        if not self:
            return df, other, []
        row_salt = F.zeroifnull(F.pmod(F.xxhash64(*df.columns), "_shards"))
        salts = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
        salted = self._with_shards(df, keys).select(
            *df.columns, row_salt.alias(salt_col)
        )
        replicated = self._with_shards(other, keys).select(
            *other.columns, salts.alias(salt_col)
        )
        return salted, replicated, [salt_col]

    def _with_shards(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.join(
            F.broadcast(self._shards.toDF(*keys, "_shards")), list(keys), "left"
        )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a stored table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcastable_fraction(table: DataFrame) -> float:
    """Return the broadcastable fraction of a materialized table; negative if broadcasts are off."""
    return table.sparkSession._jconf.autoBroadcastJoinThreshold() / max(
        estimate_size_bytes(table), 1
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` table with at most one row per join key.

    ``hot`` holds the hot keys of ``df``. If omitted, an extra pass detects them when needed.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), "left")
    join_hint = choose_shuffle_join_hint(lookup)
    df, lookup, salt_cols = _resolve_hot_keys(df, keys, hot).salt(
        df, lookup, keys, "_salt"
    )
    return df.join(lookup.hint(join_hint), [*keys, *salt_cols], "left").drop(*salt_cols)


def lookup_join_each(
    df: DataFrame,
    lookup: DataFrame,
    lookup_key: str,
    columns: Sequence[str],
    scope: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join a materialized ``lookup`` table once for each of ``columns``.

    Each join matches that column to ``lookup_key``, with ``scope`` as additional join keys. A
    lookup column ``x`` is added as ``x_<column>`` and is null for unmatched rows.
    """
    value_cols = [name for name in lookup.columns if name not in (*scope, lookup_key)]
    joined = df
    for column in columns:
        keys = [*scope, column]
        renames = {
            lookup_key: column,
            **{name: f"{name}_{column}" for name in value_cols},
        }
        joined = lookup_join(
            joined,
            lookup.withColumnsRenamed(renames),
            keys,
            _resolve_hot_keys(df, keys, hot),
        )
    return joined


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Inner-join two materialized tables whose join keys may be skewed on either or both sides."""
    columns = [
        *keys,
        *[name for name in left.columns + right.columns if name not in keys],
    ]
    sides = [
        (left, HotKeys.of(left, keys)),
        (right, _resolve_hot_keys(right, keys, right_hot)),
    ]
    (small, small_hot), (large, large_hot) = sorted(
        sides, key=lambda side: estimate_size_bytes(side[0])
    )
    if fits_broadcast(small):
        return large.join(F.broadcast(small), list(keys)).select(*columns)
    join_hint = choose_shuffle_join_hint(small)
    large, small, large_salt = large_hot.salt(large, small, keys, "_large_salt")
    small, large, small_salt = small_hot.salt(small, large, keys, "_small_salt")
    return large.join(small.hint(join_hint), [*keys, *large_salt, *small_salt]).select(
        *columns
    )


def choose_shuffle_join_hint(table: DataFrame) -> str:
    """Choose a shuffle hash or sort-merge join hint for a table that is too large to broadcast.

    Without a hint, Spark might broadcast the other side instead, because it estimates exploded rows
    to be as small as their source arrays.
    """
    partition_bytes = estimate_size_bytes(table) // SHUFFLE_PARTITIONS.get(
        table.sparkSession
    )
    return "shuffle_hash" if partition_bytes <= _HASHED_PARTITION_BYTES else "merge"


def _resolve_hot_keys(
    df: DataFrame, keys: Sequence[str], precomputed: HotKeys | None
) -> HotKeys:
    return HotKeys.of(df, keys) if precomputed is None else precomputed


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes.

    This is the file size for a materialized table, but a large overestimate for an unevaluated join.
    """
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
