"""Triangle-based metrics for the follower graph: clustering, tie strength, motifs and breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricorn.jobs.derived_graphs import write_backbone
from tricorn.operators import (
    breakdowns,
    closure,
    clustering,
    motifs,
    overlaps,
    suggestions,
    ties,
)
from tricorn.operators.graph import Graph
from tricorn.plans.scratch import new_scratch_path
from tricorn.queries.inputs import FOLLOWER_GRAPH_CTE, load_follower_graph
from tricorn.sources.tables import read_table


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    return clustering.local_clustering(load_follower_graph(spark, data_dir))


LOCAL_CLUSTERING_SQL = f"WITH {FOLLOWER_GRAPH_CTE} SELECT * FROM vertices"


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the graph's transitivity and average clustering coefficient."""
    return clustering.global_clustering(load_follower_graph(spark, data_dir))


GLOBAL_CLUSTERING_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT count(*) AS vertices, (SELECT count(*) FROM triangles) AS triangles,
       coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS neighbor_pairs,
       coalesce(sum(triangles) / nullif(neighbor_pairs, 0), 0) AS transitivity,
       coalesce(avg(clustering), 0) AS average_clustering
FROM vertices"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vertex counts, triangle counts and clustering coefficients by degree."""
    return clustering.clustering_by_degree(load_follower_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles > 0) AS vertices_in_triangles,
       sum(triangles)::BIGINT AS triangle_corners, avg(clustering) AS average_clustering
FROM vertices GROUP BY degree"""


def top_triangle_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by triangle count."""
    return clustering.top_triangle_vertices(
        load_follower_graph(spark, data_dir), limit=100
    )


TOP_TRIANGLE_VERTICES_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT (row_number() OVER (ORDER BY triangles DESC, vertex))::INTEGER AS place, vertex, degree,
       triangles, triangles / (SELECT count(*) FROM triangles) AS triangle_share
FROM vertices WHERE triangles > 0 QUALIFY place <= 100"""


def ego_network_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size, edge counts and conductance of each account's ego network."""
    return clustering.ego_networks(load_follower_graph(spark, data_dir))


EGO_NETWORK_STATS_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
volumes AS (
  SELECT links.vertex, (count(*) + sum(degree))::BIGINT AS volume
  FROM links JOIN degrees ON degrees.vertex = neighbor GROUP BY ALL)
SELECT vertex, degree + 1 AS members, degree + triangles AS inner_edges,
       volume - 2 * inner_edges AS boundary_edges,
       boundary_edges / nullif(least(volume, (SELECT count(*) FROM links) - volume), 0)
         AS conductance
FROM vertices JOIN volumes USING (vertex)"""


def triangle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores to detect unusually star-like or clique-like ego networks."""
    return clustering.density_outliers(load_follower_graph(spark, data_dir))


TRIANGLE_OUTLIERS_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
egos AS (
  SELECT vertex, degree, degree + triangles AS ego_edges, ln(degree) AS x, ln(ego_edges) AS y
  FROM vertices),
fitted AS (
  SELECT vertex, degree, ego_edges,
         exp(avg(y) OVER () + (x - avg(x) OVER ())
             * if(min(x) OVER () < max(x) OVER (), regr_slope(y, x) OVER (), 0)) AS expected_edges
  FROM egos)
SELECT *, greatest(ego_edges, expected_edges) / least(ego_edges, expected_edges) AS score
FROM fitted"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edge's support (triangle count); an edge with zero support is a local bridge."""
    return ties.tie_strength(load_follower_graph(spark, data_dir))


EDGE_SUPPORT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT u, v, support,
       coalesce(support / nullif(x.degree + y.degree - 2 - support, 0), 0) AS overlap
FROM supports JOIN degrees x ON x.vertex = u JOIN degrees y ON y.vertex = v"""


def triangle_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the graph to each account's highest-support edges and write the edge list."""
    return write_backbone(
        load_follower_graph(spark, data_dir), new_scratch_path(spark, "backbone")
    )


TRIANGLE_BACKBONE_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
picks AS (
  SELECT u, v, support
  FROM (SELECT *, unnest([u, v]) AS vertex, unnest([v, u]) AS other FROM supports)
  JOIN degrees USING (vertex) WHERE support > 0
  QUALIFY row_number() OVER (PARTITION BY vertex ORDER BY support DESC, other)
          <= ceil(sqrt(degree)))
SELECT u, v, support, count(*) = 2 AS picked_by_both FROM picks GROUP BY ALL"""


def hub_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges and triangles after removing the top 0, 1, 10, 100 and 1,000 accounts by degree."""
    return breakdowns.hub_removal_impact(load_follower_graph(spark, data_dir))


HUB_REMOVAL_IMPACT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
places AS (SELECT vertex, row_number() OVER (ORDER BY degree DESC, vertex) AS place FROM degrees),
parts AS (SELECT [u, v] AS ends FROM edges UNION ALL SELECT [a, b, c] FROM triangles),
firsts AS (
  SELECT ends, min(place) AS place
  FROM (SELECT ends, unnest(ends) AS vertex FROM parts) JOIN places USING (vertex) GROUP BY ends)
SELECT top_k, count(*) FILTER (len(ends) = 2) AS edges,
       count(*) FILTER (len(ends) = 3) AS triangles
FROM (VALUES (0), (1), (10), (100), (1000)) AS cuts(top_k) LEFT JOIN firsts ON place > top_k
GROUP BY top_k"""


def triangles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles within and across the accounts' regions."""
    accounts = read_table(spark, data_dir, "accounts")
    return breakdowns.triangles_by_region(
        load_follower_graph(spark, data_dir), accounts
    )


TRIANGLES_BY_REGION_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
placed AS (
  SELECT list_sort(list(coalesce(nullif(lower(trim(region, ' ')), ''), 'unknown'))) AS regions
  FROM (SELECT *, unnest([a, b, c]) AS account_id FROM triangles)
  LEFT JOIN accounts USING (account_id) GROUP BY a, b, c)
SELECT regions[1] AS region_a, regions[2] AS region_b, regions[3] AS region_c,
       count(*) AS triangles
FROM placed GROUP BY ALL"""


def triangle_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new edges and triangles per month, with a cumulative triangle count."""
    return breakdowns.growth_by_month(_load_timestamped_graph(spark, data_dir))


_DATED_CTE = f"""{FOLLOWER_GRAPH_CTE},
dated AS (
  SELECT list(since ORDER BY since DESC NULLS LAST) AS times
  FROM (SELECT *, unnest([a, a, b]) AS u, unnest([b, c, c]) AS v FROM triangles)
  JOIN edges USING (u, v) GROUP BY a, b, c)"""

TRIANGLE_GROWTH_BY_MONTH_SQL = f"""
WITH {_DATED_CTE},
months AS (
  SELECT strftime(since, '%Y-%m') AS month, count(*) FILTER (is_edge) AS new_edges,
         count(*) FILTER (NOT is_edge) AS new_triangles
  FROM (SELECT since, true AS is_edge FROM edges UNION ALL SELECT times[1], false FROM dated)
  GROUP BY ALL)
SELECT coalesce(month, 'undated') AS year_month, new_edges, new_triangles,
       (sum(new_triangles) OVER (ORDER BY month NULLS FIRST))::BIGINT AS total_triangles
FROM months"""


def triangle_closure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket triangles by closure delay, the time between their second and third edges."""
    return breakdowns.closure_delays(_load_timestamped_graph(spark, data_dir))


TRIANGLE_CLOSURE_DELAY_SQL = f"""
WITH {_DATED_CTE},
banded AS (
  SELECT times[1] - times[2] AS delay, 1 AS found,
         CASE WHEN times[3] IS NULL THEN 'undated' WHEN times[1] = times[2] THEN 'instant'
              WHEN delay < INTERVAL 1 HOUR THEN 'hour' WHEN delay < INTERVAL 24 HOURS THEN 'day'
              WHEN delay < INTERVAL 7 DAYS THEN 'week' WHEN delay < INTERVAL 30 DAYS THEN 'month'
              ELSE 'longer' END AS band
  FROM dated)
SELECT band, count(found) AS triangles
FROM (SELECT unnest(['undated', 'instant', 'hour', 'day', 'week', 'month', 'longer']) AS band)
LEFT JOIN banded USING (band) GROUP BY band"""


def directed_triangle_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by directed triad type: transitive, cyclic and those with mutual edges."""
    return motifs.directed_triad_census(read_table(spark, data_dir, "follow_edges"))


DIRECTED_TRIANGLE_CENSUS_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
out_degrees AS (
  SELECT a, b, c, count(*) AS n, count(back.src) AS mutual
  FROM (SELECT *, unnest([a, a, b, b, c, c]) AS src, unnest([b, c, a, c, a, b]) AS dst
        FROM triangles) arcs
  SEMI JOIN follows USING (src, dst)
  LEFT JOIN follows back ON back.src = arcs.dst AND back.dst = arcs.src
  GROUP BY a, b, c, arcs.src),
found AS (
  SELECT a, CASE sum(n) WHEN 6 THEN '300' WHEN 5 THEN '210'
                        WHEN 3 THEN if(max(n) = 1, '030C', '030T')
                        ELSE CASE max(n) FILTER (mutual = 0)
                               WHEN 2 THEN '120D' WHEN 1 THEN '120C' ELSE '120U' END
            END AS pattern
  FROM out_degrees GROUP BY a, b, c)
SELECT pattern, count(a) AS triangles
FROM (SELECT unnest(['030C', '030T', '120C', '120D', '120U', '210', '300']) AS pattern)
LEFT JOIN found USING (pattern) GROUP BY pattern"""


def four_clique_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cliques (fully connected groups of four accounts) in the follower graph."""
    return motifs.count_four_cliques(load_follower_graph(spark, data_dir))


FOUR_CLIQUE_COUNT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE}
SELECT (SELECT count(*) FROM triangles) AS triangles, count(*) AS four_cliques
FROM triangles x JOIN triangles y ON y.a = x.b AND y.b = x.c
SEMI JOIN edges ON u = x.a AND v = y.c"""


def four_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 4-cycles in the follower graph, to complement the triangle count."""
    return motifs.count_four_cycles(load_follower_graph(spark, data_dir))


FOUR_CYCLE_COUNT_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
diagonals AS (
  SELECT count(*) AS paths
  FROM links x JOIN links y ON x.vertex = y.vertex AND x.neighbor < y.neighbor
  WHERE x.neighbor < x.vertex GROUP BY x.neighbor, y.neighbor)
SELECT coalesce(sum(paths * (paths - 1) // 2), 0)::BIGINT AS four_cycles FROM diagonals"""


def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles within each group to identify cohesive communities."""
    memberships = read_table(spark, data_dir, "group_members")
    return overlaps.group_cohesion(load_follower_graph(spark, data_dir), memberships)


GROUP_COHESION_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
members AS (SELECT DISTINCT group_id, account_id FROM group_members),
parts AS (SELECT [u, v] AS ends FROM edges UNION ALL SELECT [a, b, c] FROM triangles),
inside AS (
  SELECT group_id, ends
  FROM (SELECT ends, unnest(ends) AS account_id FROM parts) JOIN members USING (account_id)
  GROUP BY group_id, ends HAVING count(*) = len(ends)),
counted AS (
  SELECT group_id, count(DISTINCT ends) FILTER (len(ends) = 2) AS e,
         count(DISTINCT ends) FILTER (len(ends) = 3) AS t,
         count(DISTINCT vertex) FILTER (len(ends) = 3) AS n
  FROM (SELECT *, unnest(ends) AS vertex FROM inside) GROUP BY group_id)
SELECT group_id, members, coalesce(e, 0) AS edges, coalesce(t, 0) AS triangles,
       coalesce(n, 0) AS members_in_triangles,
       members_in_triangles / nullif(members, 0) AS participation
FROM (SELECT group_id, count(account_id) AS members FROM members GROUP BY group_id)
LEFT JOIN counted USING (group_id)"""


def pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each follow offer by common neighbours, Jaccard similarity and Adamic-Adar index."""
    offers = read_table(spark, data_dir, "follow_offers")
    scored_offers = overlaps.pair_similarity(
        load_follower_graph(spark, data_dir), offers
    )
    return scored_offers.select(
        "offer_id", "linked", "common_neighbors", "jaccard", "adamic_adar"
    )


PAIR_SIMILARITY_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
offers AS (SELECT * FROM follow_offers WHERE src <> dst),
around AS (
  SELECT offer_id, neighbor AS vertex, count(*) = 2 AS shared
  FROM (SELECT offer_id, unnest([src, dst]) AS vertex FROM offers) JOIN links USING (vertex)
  GROUP BY offer_id, neighbor)
SELECT offer_id, coalesce(bool_or(vertex = dst), false) AS linked,
       count(*) FILTER (shared) AS common_neighbors,
       coalesce(common_neighbors / nullif(count(vertex), 0), 0) AS jaccard,
       coalesce(sum(1 / ln(degree)) FILTER (shared), 0) AS adamic_adar
FROM offers LEFT JOIN around USING (offer_id) LEFT JOIN degrees USING (vertex) GROUP BY offer_id"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top five follows per account, ranked by the number of wedges each would close."""
    return suggestions.suggest_follows(
        read_table(spark, data_dir, "follow_edges"), limit=5
    )


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
reached AS (
  SELECT x.src, y.dst, count(*) AS paths
  FROM follows x JOIN follows y ON y.src = x.dst WHERE x.src <> y.dst GROUP BY ALL)
SELECT src AS account_id,
       (row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst))::INTEGER AS place,
       dst AS candidate_id, paths
FROM reached ANTI JOIN follows USING (src, dst) QUALIFY place <= 5"""


def triadic_closure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which unlinked account pairs later connect, by common neighbour count."""
    follows = read_table(spark, data_dir, "follow_events").filter("op = 'follow'")
    return closure.closure_rates(load_follower_graph(spark, data_dir), follows)


TRIADIC_CLOSURE_RATES_SQL = f"""
WITH {FOLLOWER_GRAPH_CTE},
shared AS (
  SELECT x.neighbor AS u, y.neighbor AS v, count(*) AS n
  FROM links x JOIN links y ON x.vertex = y.vertex AND x.neighbor < y.neighbor GROUP BY ALL),
later AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v, true AS linked
  FROM follow_events WHERE op = 'follow' AND src <> dst),
pairs AS (SELECT x.vertex AS u, y.vertex AS v FROM degrees x JOIN degrees y ON x.vertex < y.vertex)
SELECT coalesce(n, 0) AS common_neighbors, count(*) AS open_pairs, count(linked) AS linked_pairs,
       count(linked) / count(*) AS closure_rate
FROM pairs ANTI JOIN edges USING (u, v) LEFT JOIN shared USING (u, v) LEFT JOIN later USING (u, v)
GROUP BY ALL"""


def _load_timestamped_graph(spark: SparkSession, data_dir: str) -> Graph:
    follows = read_table(spark, data_dir, "follow_edges")
    return Graph.from_rows(follows, label=F.min("followed_at"))
