"""Clustering metrics for vertices, edges, ego networks, areas and whole graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wedgework.operators import areas, clustering, egos, propagation
from wedgework.plans.checkpoints import new_output_path
from wedgework.plans.totals import union_all
from wedgework.queries.inputs import (
    FOLLOW_TABLES,
    FRIEND_TABLES,
    follow_graph,
    friend_graph,
)
from wedgework.sources.dataset import read_table
from wedgework.sources.tables import write_table


def vertex_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of every account in the follower graph.

    ``clustering`` is the fraction of an account's neighbour pairs that are linked, or 0 with a single neighbour.
    """
    return clustering.local_clustering(follow_graph(spark, data_dir))


VERTEX_CLUSTERING_SQL = f"WITH {FOLLOW_TABLES} SELECT x AS vertex, degree, triangles, clustering FROM vertex_counts"


def vertex_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local closure coefficient: the fraction of its two-hop paths that end at a neighbour.

    Each triangle closes two of the account's ``paths``. Unlike clustering, ``closure`` does not penalise a high
    degree.
    """
    return clustering.local_closure(follow_graph(spark, data_dir))


VERTEX_CLOSURE_SQL = f"""WITH {FOLLOW_TABLES},
walks AS (SELECT p.x, count(*) FILTER (q.y <> p.x) AS paths FROM arcs p JOIN arcs q ON q.x = p.y GROUP BY p.x)
SELECT x AS vertex, degree, paths, triangles, if(paths > 0, 2 * triangles / paths, 0) AS closure
FROM vertex_counts JOIN walks USING (x)"""


def triangle_centrality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangle centrality, a non-iterative measure of the share of all triangles around each account.

    ``centrality`` ranges from 0 to 1. It includes the neighbours' triangles, so an account that connects
    dense groups scores high.
    """
    return propagation.triangle_centrality(follow_graph(spark, data_dir))


TRIANGLE_CENTRALITY_SCORES_SQL = f"""WITH {FOLLOW_TABLES}
SELECT own.x AS vertex, own.triangles,
       (own.triangles / 3 + sum(other.triangles / if(support > 0, 3, 1))) / (SELECT greatest(count(*), 1) FROM trios)
           AS centrality
FROM vertex_counts own JOIN arcs USING (x) JOIN vertex_counts other ON other.x = y
JOIN edge_counts ON u = least(own.x, y) AND v = greatest(own.x, y) GROUP BY own.x, own.triangles"""


def edge_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each follow edge's triangle support and overlap, to distinguish embedded ties from local bridges.

    ``support`` counts the endpoints' common neighbours, and ``overlap`` is their fraction of all other neighbours of
    either endpoint. ``is_local_bridge`` flags edges with no common neighbours.
    """
    edges = clustering.edge_overlap(follow_graph(spark, data_dir))
    return edges.selectExpr(
        "u", "v", "support", "overlap", "support = 0 AS is_local_bridge"
    )


EDGE_SUPPORT_SQL = (
    f"WITH {FOLLOW_TABLES} SELECT *, support = 0 AS is_local_bridge FROM edge_counts"
)


def triangle_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparsify the follower graph to each account's highest-overlap edges and write the result.

    Each account selects its top ``ceil(sqrt(degree))`` edges by overlap, breaking ties by smaller neighbour id. An
    edge is kept if either endpoint selects it, which preserves communities at a fraction of the size.
    """
    return write_table(
        clustering.backbone(follow_graph(spark, data_dir)),
        new_output_path(spark, "backbone"),
    )


TRIANGLE_BACKBONE_SQL = f"""WITH {FOLLOW_TABLES},
picks AS (
    SELECT u, v, support, overlap
    FROM arcs JOIN degrees USING (x) JOIN edge_counts ON u = least(x, y) AND v = greatest(x, y)
    QUALIFY row_number() OVER (PARTITION BY x ORDER BY overlap DESC, y) <= ceil(sqrt(degree)))
SELECT u, v, support, overlap, count(*)::INT AS picked_by FROM picks GROUP BY ALL"""


def graph_cohesion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the follower and friendship graphs by size, transitivity and observed versus expected triangles.

    ``transitivity`` weights neighbour pairs equally, so hubs dominate it; ``mean_clustering`` weights accounts
    equally. ``chance_triangles`` is the expected count in a random graph with the same mean degree.
    """
    graphs = {
        "follow": follow_graph(spark, data_dir),
        "friend": friend_graph(spark, data_dir),
    }
    summaries = {
        name: clustering.cohesion_summary(graph) for name, graph in graphs.items()
    }
    return union_all(
        *(
            summary.select(lit(name).alias("graph_name"), "*")
            for name, summary in summaries.items()
        )
    )


_SUMMARY_COLUMNS = """
    count(*) AS vertices, (SELECT count(*) FROM edges) AS edges, (SELECT count(*) FROM trios) AS triangles,
    coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT AS neighbor_pairs,
    3 * (SELECT count(*) FROM trios) / nullif(sum(degree * (degree - 1) // 2), 0) AS transitivity,
    avg(clustering) AS mean_clustering,
    pow(2 * (SELECT count(*) FROM edges) / nullif(count(*), 0), 3) / 6 AS chance_triangles"""
GRAPH_COHESION_SUMMARY_SQL = f"""
(WITH {FOLLOW_TABLES} SELECT 'follow' AS graph_name, {_SUMMARY_COLUMNS} FROM vertex_counts)
UNION ALL
(WITH {FRIEND_TABLES} SELECT 'friend' AS graph_name, {_SUMMARY_COLUMNS} FROM vertex_counts)"""


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the follower graph's degree distribution and clustering by degree.

    Returns one row per distinct degree, with the number of accounts, the number in no triangle, the sum of their
    triangle counts and their mean clustering coefficient.
    """
    return clustering.degree_profile(follow_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""WITH {FOLLOW_TABLES}
SELECT degree, count(*) AS vertices, count(*) FILTER (triangles = 0) AS triangle_free,
       sum(triangles)::BIGINT AS triangle_sum, avg(clustering) AS mean_clustering
FROM vertex_counts GROUP BY degree"""


def hub_removal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the follower graph after removing its 0, 1, 10, 100 and 1,000 highest-degree accounts.

    The five rows show how much of the triangle count depends on a few hubs. Accounts are ranked once, by degree in
    the full graph and then by smaller id.
    """
    return clustering.hub_removal(follow_graph(spark, data_dir))


HUB_REMOVAL_CURVE_SQL = f"""WITH {FOLLOW_TABLES},
steps AS (SELECT unnest([0, 1, 10, 100, 1000]) AS removed),
kept AS (
    SELECT removed AS step, x
    FROM steps JOIN (SELECT x, row_number() OVER (ORDER BY degree DESC, x) AS place FROM degrees) ON place > removed),
kept_degrees AS (
    SELECT p.step, count(*) AS d FROM arcs JOIN kept p ON p.x = arcs.x JOIN kept q ON q.x = y AND q.step = p.step
    GROUP BY p.step, p.x),
kept_trios AS (
    SELECT step FROM (SELECT a, b, c, unnest([a, b, c]) AS x FROM trios) JOIN kept USING (x)
    GROUP BY step, a, b, c HAVING count(*) = 3),
counted AS (SELECT removed, (SELECT count(*) FROM kept_trios WHERE step = removed) AS triangles FROM steps)
SELECT removed, coalesce(sum(d) // 2, 0)::BIGINT AS edges, triangles,
       3 * triangles / nullif(sum(d * (d - 1) // 2), 0) AS transitivity
FROM counted LEFT JOIN kept_degrees ON step = removed GROUP BY removed, triangles"""


def top_triangle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten open accounts by triangle count in each home area.

    Triangles are counted across the whole graph, and ties are broken by smaller id. Accounts without an area are
    ranked as one group, and accounts with no triangles are excluded.
    """
    return areas.top_accounts_by_area(
        follow_graph(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


TOP_TRIANGLE_ACCOUNTS_SQL = f"""WITH {FOLLOW_TABLES}
SELECT account_id, home_area,
       (row_number() OVER (PARTITION BY home_area ORDER BY triangles DESC, account_id))::INT AS place, triangles, degree
FROM accounts JOIN vertex_counts ON x = account_id WHERE closed_at IS NULL AND triangles > 0 QUALIFY place <= 10"""


def area_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each home area's cohesion as a community by comparing internal and cut triangles.

    A triangle is cut if the area contains one or two of its vertices. ``transitivity`` uses only the area's internal
    edges. Accounts with no known area stay in the graph, but produce no output row.
    """
    return areas.area_summary(
        follow_graph(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


AREA_COHESION_SQL = f"""WITH {FOLLOW_TABLES},
homes AS (SELECT x, home_area FROM degrees JOIN accounts ON x = account_id WHERE home_area IS NOT NULL),
inner_degrees AS (
    SELECT p.home_area, count(q.x) AS d
    FROM homes p JOIN arcs USING (x) LEFT JOIN homes q ON q.x = y AND q.home_area = p.home_area
    GROUP BY p.home_area, p.x),
touches AS (
    SELECT home_area, count(*) AS inside FROM (SELECT a, b, c, unnest([a, b, c]) AS x FROM trios) JOIN homes USING (x)
    GROUP BY home_area, a, b, c),
cuts AS (
    SELECT home_area, count(*) FILTER (inside = 3) AS whole, count(*) FILTER (inside < 3) AS cut
    FROM touches GROUP BY home_area)
SELECT home_area, count(*) AS vertices, (sum(d) // 2)::BIGINT AS inner_edges,
       coalesce(whole, 0) AS inner_triangles, coalesce(cut, 0) AS cut_triangles,
       3 * coalesce(whole, 0) / nullif(sum(d * (d - 1) // 2), 0) AS transitivity
FROM inner_degrees LEFT JOIN cuts USING (home_area) GROUP BY home_area, whole, cut"""


def area_triangle_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles by the home areas of their three vertices, to show mixing between areas.

    The three areas are sorted, so each triangle is counted in one row. An unknown area is the empty string.
    """
    return areas.area_mix(
        follow_graph(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


AREA_TRIANGLE_MIX_SQL = f"""WITH {FOLLOW_TABLES},
mixes AS (
    SELECT list_sort(list(coalesce(home_area, ''))) AS areas
    FROM (SELECT a, b, c, unnest([a, b, c]) AS account_id FROM trios) LEFT JOIN accounts USING (account_id)
    GROUP BY a, b, c)
SELECT areas[1] AS area_1, areas[2] AS area_2, areas[3] AS area_3, count(*) AS triangles FROM mixes GROUP BY ALL"""


def ego_network_conductance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conductance of each account's ego network and flag local minima as community seeds.

    Low ``conductance`` means that few edges leave the ego network. It is null when the ego network covers the
    whole graph. A seed has no neighbour with a lower value.
    """
    return egos.ego_conductance(follow_graph(spark, data_dir))


EGO_NETWORK_CONDUCTANCE_SQL = f"""WITH {FOLLOW_TABLES},
volumes AS (
    SELECT members.x, sum(degree)::BIGINT AS volume
    FROM (FROM arcs UNION ALL SELECT x, x FROM degrees) members JOIN degrees ON degrees.x = y GROUP BY members.x),
scores AS (
    SELECT x, degree + triangles AS inner_edges, volume - 2 * inner_edges AS boundary_edges,
           boundary_edges / nullif(least(volume, (SELECT count(*) FROM arcs) - volume), 0) AS conductance
    FROM vertex_counts JOIN volumes USING (x))
SELECT p.x AS vertex, p.inner_edges, p.boundary_edges, p.conductance,
       p.conductance IS NOT NULL AND count(*) FILTER (q.conductance < p.conductance) = 0 AS is_seed
FROM scores p JOIN arcs USING (x) JOIN scores q ON q.x = y GROUP BY 1, 2, 3, 4"""


def structural_hole_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Burt's effective size and constraint, to find accounts whose neighbours are not linked to each other.

    ``effective_size`` discounts each neighbour by its ties to the others. ``network_constraint`` is high when an
    account's neighbours are interconnected. Brokers have high effective size and low constraint.
    """
    return egos.structural_holes(follow_graph(spark, data_dir))


STRUCTURAL_HOLE_BROKERS_SQL = f"""WITH {FOLLOW_TABLES},
detours AS (SELECT u, v, sum(1 / degree) AS s FROM corners JOIN degrees USING (x) GROUP BY u, v)
SELECT x AS vertex, degree, degree - 2 * triangles / degree AS effective_size,
       sum(pow((1 + coalesce(s, 0)) / degree, 2)) AS network_constraint
FROM vertex_counts JOIN arcs USING (x) LEFT JOIN detours ON u = least(x, y) AND v = greatest(x, y)
GROUP BY x, degree, triangles"""


def ego_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalously star-like or clique-like each account's ego network is for its degree.

    A power law from degree to ``ego_edges`` is fitted over all accounts with two or more neighbours. ``score``
    grows with both the ratio and the absolute difference between ``ego_edges`` and ``expected_edges``.
    """
    return egos.ego_anomalies(follow_graph(spark, data_dir))


EGO_ANOMALY_SCORES_SQL = f"""WITH {FOLLOW_TABLES},
egos AS (SELECT x AS vertex, degree, degree + triangles AS ego_edges FROM vertex_counts WHERE degree >= 2),
law AS (
    SELECT if(min(degree) < max(degree), regr_slope(ln(ego_edges), ln(degree)), 0) AS slope,
           avg(ln(ego_edges)) AS mean_y, avg(ln(degree)) AS mean_x
    FROM egos)
SELECT egos.*, exp(mean_y - slope * mean_x) * pow(degree, slope) AS expected_edges,
       greatest(ego_edges, expected_edges) / least(ego_edges, expected_edges)
           * ln(1 + abs(ego_edges - expected_edges)) AS score
FROM egos, law"""
