"""Follow recommendations, ranked by how many of an account's followees follow each candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricorn.functions.numbers import total
from tricorn.operators.edges import deduplicate_directed_edges
from tricorn.operators.overlaps import find_shared_items
from tricorn.plans.ordering import with_row_number
from tricorn.plans.scratch import MaterializedTable, materialize, store
from tricorn.plans.skew import HotKeys, skew_join, lookup_join
from tricorn.session import HOT_KEY_ROWS, get_num_partitions

# A circle's lower bound is seeded with this many times ``depth`` audiences per prolific account.
_SEED_DEPTHS = 8


def suggest_follows(
    df: DataFrame, limit: int = 5, prolific_above: int = 1000
) -> DataFrame:
    """Return each account's exact top candidates as ``(account_id, place, candidate_id, paths)``.

    ``paths`` counts the account's followees that follow the candidate; ties go to the smaller id.

    Enumerating all two-hop paths is quadratic at an account with many followers and followees.
    Paths through *prolific* accounts, which follow more than ``prolific_above`` others, are therefore
    counted between groups. An account's *circle* is the set of prolific accounts that it follows,
    and a candidate's *audience* is the set of those that follow it. Candidates with the same
    audience tie, so only the first few are enumerated, and each circle prunes the audiences whose
    upper bound is below its lower bound. The threshold affects only the cost, not the result.

    An account that is not prolific and follows no prolific account has few paths, and is processed
    in a single shuffle.
    """
    follows = materialize(deduplicate_directed_edges(df))
    out_degrees = materialize(
        follows.groupBy("src").agg(F.count("*").alias("following"))
    )
    hot_src_keys = HotKeys(out_degrees)
    hot_dst_keys = HotKeys.of(follows, ["dst"])
    prolific = materialize(out_degrees.filter(F.col("following") > prolific_above))
    prolific = prolific.toDF("via", "following")
    second_hops = follows.toDF("via", "candidate_id")
    first_hops = lookup_join(
        follows.toDF("account_id", "via"), prolific, ["via"], hot_dst_keys
    )
    tagged_second_hops = lookup_join(second_hops, prolific, ["via"], hot_src_keys)

    high_fanout_accounts = (
        first_hops.dropna()
        .select("account_id")
        .union(prolific.select("via"))
        .distinct()
    )
    first_hops = lookup_join(
        first_hops,
        materialize(high_fanout_accounts.withColumn("wide", F.lit(True))),
        ["account_id"],
        hot_src_keys,
    )
    adjacency_candidates = _generate_adjacency_candidates(
        first_hops.filter("wide IS NULL"), tagged_second_hops, hot_dst_keys
    )
    high_fanout_hops = store(
        first_hops.filter("wide").drop("wide"), prolific=F.count("following")
    )
    if not high_fanout_hops.count:
        return _select_top_candidates(adjacency_candidates, limit)
    non_prolific_paths = skew_join(
        high_fanout_hops.rows.filter("following IS NULL"),
        second_hops,
        ["via"],
        hot_src_keys,
    )
    grouped_candidates = _generate_grouped_candidates(
        high_fanout_hops,
        non_prolific_paths,
        tagged_second_hops.dropna(),
        out_degrees,
        hot_src_keys,
        limit,
    )
    return _select_top_candidates(adjacency_candidates, limit).unionByName(
        _select_top_candidates(grouped_candidates, limit)
    )


def _generate_adjacency_candidates(
    first_hops: DataFrame, second_hops: DataFrame, hot_dst_keys: HotKeys
) -> DataFrame:
    """Generate candidates from followees' adjacency lists, exploding them only after the shuffle."""
    adjacency = store(
        second_hops.filter("following IS NULL")
        .repartition("via")
        .groupBy("via")
        .agg(F.collect_list("candidate_id").alias("onward")),
        expected_paths=total(F.expr("bigint(size(onward)) * size(onward)")),
    )
    num_partitions = get_num_partitions(
        first_hops.sparkSession, adjacency.metrics["expected_paths"]
    )
    candidates_sql = (
        "posexplode(concat(array(via), nvl(onward, array()))) AS (step, candidate_id)"
    )
    return (
        lookup_join(
            first_hops.select("account_id", "via"),
            adjacency.rows,
            ["via"],
            hot_dst_keys,
        )
        .repartition(num_partitions, "account_id")
        .selectExpr("account_id", candidates_sql)
        .filter("account_id <> candidate_id")
        .groupBy("account_id", "candidate_id")
        .agg(F.count("*").alias("paths"), F.expr("min(step) = 0 AS followed"))
        .filter("NOT followed")
        .drop("followed")
    )


def _generate_grouped_candidates(
    high_fanout_hops: MaterializedTable,
    non_prolific_paths: DataFrame,
    prolific_follows: DataFrame,
    out_degrees: DataFrame,
    hot_src_keys: HotKeys,
    limit: int,
) -> DataFrame:
    """Generate candidates that may rank in the top ``limit`` for high-fanout accounts.

    ``high_fanout_hops`` holds these accounts' follows, ``non_prolific_paths`` their paths through
    non-prolific accounts, and ``prolific_follows`` the outgoing edges of prolific accounts.
    """
    first_hops = high_fanout_hops.rows.select("account_id", "via")
    paths = non_prolific_paths.selectExpr("account_id", "candidate_id", "1 AS paths")
    if not high_fanout_hops.metrics["prolific"]:
        return _aggregate_candidates(first_hops, paths)

    circles, circle_vias = _group_by_prolific_set(
        high_fanout_hops.rows.dropna(), "account_id", "circle"
    )
    audiences, audience_vias = _group_by_prolific_set(
        prolific_follows, "candidate_id", "audience"
    )
    # Only the account and its followees can be excluded. A candidate ranked beyond their count plus
    # the limit can qualify only through a non-prolific path, in which case it is already included.
    depths = out_degrees.selectExpr(
        "src AS account_id", f"following + 1 + {limit} AS wanted"
    )
    account_depths = materialize(circles.join(depths, "account_id"))
    top_audiences = _find_top_audiences(account_depths, circle_vias, audience_vias)
    top_candidates = _join_up_to_rank(
        account_depths, _rank_circle_candidates(top_audiences, audiences), "circle"
    )

    paths = paths.union(
        top_candidates.selectExpr("account_id", "candidate_id", "0 AS paths")
    )
    candidates = materialize(
        lookup_join(
            _aggregate_candidates(first_hops, paths),
            circles,
            ["account_id"],
            hot_src_keys,
        )
    )
    circle_candidates = materialize(
        lookup_join(candidates.dropna(), audiences, ["candidate_id"])
    )
    shared_paths = materialize(
        _count_shared_paths(circle_candidates, circle_vias, audience_vias)
    )
    path_totals = lookup_join(
        circle_candidates, shared_paths, ["circle", "audience"]
    ).selectExpr(
        "account_id", "candidate_id", "paths + zeroifnull(shared_paths) AS paths"
    )
    return path_totals.unionByName(candidates.filter("circle IS NULL").drop("circle"))


def _group_by_prolific_set(
    edges: DataFrame, member_col: str, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Group members by their set of prolific ``via`` accounts.

    Returns materialized ``(member_col, group_col)`` and ``(group_col, least, via)`` tables, where
    ``least`` is the group's smallest member id.

    Sets are never collected into a single row. Each is identified by its kind, its ``size``, a
    128-bit hash and a ``mask``, in which each of its accounts sets one of 64 bits.
    """
    hash_exprs = [
        f"bit_xor(xxhash64('{half}', via)) AS {half}" for half in ("high", "low")
    ]
    mask = "bit_or(shiftleft(1L, pmod(hash(via), 64))) AS mask"
    fields = map(
        F.expr, [f"'{group_col}' AS kind", "count(*) AS size", *hash_exprs, mask]
    )
    memberships = materialize(
        edges.groupBy(member_col).agg(F.struct(*fields).alias(group_col))
    )
    representatives = (
        memberships.groupBy(group_col)
        .agg(F.min(member_col).alias(member_col))
        .join(edges, member_col)
    )
    return memberships, materialize(
        representatives.select(group_col, F.col(member_col).alias("least"), "via")
    )


def _find_top_audiences(
    account_depths: DataFrame, circle_vias: DataFrame, audience_vias: DataFrame
) -> DataFrame:
    """Return each circle's top ``depth`` audiences, with their ``shared_paths`` and ``place``.

    The largest audiences of a circle's prolific accounts give it a lower bound. A bit set in only one
    of two masks implies an account the sets do not share, which gives each audience an upper bound.
    The bounds are compared in the join, so pruned pairs are never counted, shuffled or ranked.
    """
    depths = materialize(
        account_depths.groupBy("circle").agg(F.max("wanted").alias("depth"))
    )
    audience_counts = materialize(audience_vias.groupBy("via").count())
    # Pre-rank circles that match very many audiences in several slices to limit skew.
    num_slices = F.ceil(
        F.sum("count") / HOT_KEY_ROWS.get(account_depths.sparkSession)
    ).alias("slices")
    slice_counts = (
        lookup_join(circle_vias, audience_counts, ["via"])
        .groupBy("circle")
        .agg(num_slices)
    )
    circles = materialize(depths.join(slice_counts, "circle"))
    probes = materialize(lookup_join(circle_vias.drop("least"), circles, ["circle"]))

    ranked_audiences = with_row_number(
        audience_vias, [F.desc("audience.size"), "least"], "rank", ["via"]
    )
    seeds = _join_up_to_rank(
        probes.withColumn("wanted", _SEED_DEPTHS * F.col("depth")),
        ranked_audiences,
        "via",
    )
    cutoff_rows = _top_audiences_by_count(seeds).filter("place = depth")
    lower_bounds = materialize(
        cutoff_rows.selectExpr("circle", "shared_paths AS floor", "least AS floor_id")
    )

    def upper_bound_sql(set_col: str, other_col: str) -> str:
        return f"{set_col}.size - bit_count({set_col}.mask & ~{other_col}.mask)"

    upper_bound = f"least({upper_bound_sql('circle', 'audience')}, {upper_bound_sql('audience', 'circle')})"
    bounded_probes = materialize(lookup_join(probes, lower_bounds, ["circle"]))
    matches = skew_join(
        bounded_probes, audience_vias, ["via"], HotKeys(audience_counts)
    )
    return _top_audiences_by_count(
        matches.filter(
            f"floor IS NULL OR {upper_bound} >= floor + int(least > floor_id)"
        )
    )


def _top_audiences_by_count(matches: DataFrame) -> DataFrame:
    """Count rows per circle and audience, and keep each circle's top ``depth`` audiences."""
    order = [F.desc("shared_paths"), "least"]
    slice_window = Window.partitionBy(
        "circle", F.expr("pmod(hash(least), slices)")
    ).orderBy(*order)
    top_per_slice = materialize(
        matches.groupBy("circle", "depth", "slices", "audience", "least")
        .agg(F.count("*").alias("shared_paths"))
        .withColumn("place", F.row_number().over(slice_window))
        .filter("place <= depth")
        .drop("place", "slices")
    )
    return with_row_number(top_per_slice, order, "place", keys=["circle"]).filter(
        "place <= depth"
    )


def _count_shared_paths(
    candidates: DataFrame, circle_vias: DataFrame, audience_vias: DataFrame
) -> DataFrame:
    """Return ``(audience, circle, shared_paths)`` for only the pairs present in ``candidates``."""
    sizes = "circle.size AS size_u", "audience.size AS size_v"
    pairs = materialize(
        candidates.selectExpr("circle AS u", "audience AS v", *sizes).distinct()
    )
    vias = circle_vias.union(audience_vias).selectExpr("circle AS vertex", "via")
    shared_vias = find_shared_items(pairs, vias, "via", HotKeys.of(vias, ["vertex"]))
    return (
        shared_vias.groupBy("u", "v").count().toDF("audience", "circle", "shared_paths")
    )


def _rank_circle_candidates(
    top_audiences: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Return ``(circle, candidate_id, rank)`` by shared paths, to the deepest rank any account needs."""
    # Each higher-ranked audience has a candidate that outranks all candidates of this audience.
    audience_limits = top_audiences.selectExpr(
        "circle", "audience", "shared_paths", "depth - place + 1 AS wanted"
    )
    members = with_row_number(audiences, ["candidate_id"], "rank", keys=["audience"])
    candidates = materialize(_join_up_to_rank(audience_limits, members, "audience"))
    order = [F.desc("shared_paths"), "candidate_id"]
    return with_row_number(candidates, order, "rank", keys=["circle"]).select(
        "circle", "candidate_id", "rank"
    )


def _join_up_to_rank(
    rank_limits: DataFrame, ranked: DataFrame, join_key: str
) -> DataFrame:
    """Join materialized ``rank_limits`` to ``ranked`` on ``join_key`` where ``rank <= wanted``.

    Ranks are bucketed by powers of two, so the join produces at most twice the rows needed.
    """
    banded_limits = rank_limits.selectExpr(
        "*", "explode(sequence(1, length(bin(wanted)))) AS band"
    )
    banded_ranks = ranked.selectExpr("*", "length(bin(rank)) AS band")
    joined = skew_join(
        materialize(banded_limits), materialize(banded_ranks), [join_key, "band"]
    )
    return joined.filter("rank <= wanted").drop("band", "rank", "wanted")


def _aggregate_candidates(first_hops: DataFrame, paths: DataFrame) -> DataFrame:
    """Sum the paths per account and candidate, excluding the account itself and its followees."""
    followed = first_hops.selectExpr(
        "account_id", "via AS candidate_id", "NULL AS paths"
    )
    return (
        paths.filter("account_id <> candidate_id")
        .unionByName(followed)
        .groupBy("account_id", "candidate_id")
        .agg(
            F.sum("paths").alias("paths"),
            F.bool_or(F.isnull("paths")).alias("followed"),
        )
        .filter("NOT followed")
        .drop("followed")
    )


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    # Spark applies the per-account limit within each task before this window's shuffle.
    window = Window.partitionBy("account_id").orderBy(F.desc("paths"), "candidate_id")
    return candidates.select(
        "account_id",
        F.row_number().over(window).alias("place"),
        "candidate_id",
        "paths",
    ).filter(F.col("place") <= limit)
