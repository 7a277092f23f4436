"""Queries for directed, weighted, signed, multilayer and temporal triangles, plus motifs and cliques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from wedgework.functions.arithmetic import to_long_checked
from wedgework.functions.text import join_with_commas
from wedgework.operators import (
    cliques,
    clustering,
    directed,
    events,
    layers,
    motifs,
    temporal,
)
from wedgework.operators.graph import Graph
from wedgework.queries.inputs import (
    FOLLOW_TABLES,
    FRIEND_TABLES,
    GRAPH_TABLES,
    TRIANGLE_EDGES_JOIN,
    directed_follow_graph,
    follow_graph,
    friend_graph,
)
from wedgework.sources.dataset import read_table

STRONG_TIE_MESSAGES = 10


def _message_weighted_graph(spark: SparkSession, data_dir: str) -> Graph:
    return friend_graph(
        spark, data_dir, expr("1 + greatest(max(messages), 0) AS weight")
    )


def _timed_follow_graph(spark: SparkSession, data_dir: str) -> Graph:
    return temporal.timed_graph(
        read_table(spark, data_dir, "follow_edges"),
        "user_id",
        "follower_id",
        "followed_at",
    )


def directed_triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the connected triads in the directed follow graph by triad type.

    Always returns 13 rows. The digits of ``triad_type`` count the mutual, one-way and unconnected pairs, and the
    letter stands for down, up, cyclic or transitive.
    """
    return directed.triad_census(directed_follow_graph(spark, data_dir))


DIRECTED_TRIAD_CENSUS_SQL = f"""WITH {FOLLOW_TABLES},
ties AS (
    SELECT x, y, if(count(*) = 2, '<>', min(arrow)) AS tie
    FROM (SELECT src AS x, dst AS y, '>' AS arrow FROM follows UNION ALL SELECT dst, src, '<' FROM follows)
    GROUP BY x, y),
paths AS (
    SELECT p.tie AS ab, q.tie AS bc, coalesce(r.tie, '') AS ac, count(*) AS found
    FROM ties p JOIN ties q ON q.x = p.y AND q.y <> p.x LEFT JOIN ties r ON r.x = p.x AND r.y = q.y GROUP BY ALL),
shapes(triad_type, ab, bc, ac, symmetries) AS (VALUES
    ('021D', '<', '>', '', 2), ('021U', '>', '<', '', 2), ('021C', '>', '>', '', 1), ('111D', '<>', '<', '', 1),
    ('111U', '<>', '>', '', 1), ('201', '<>', '<>', '', 2), ('030T', '>', '<', '>', 1), ('030C', '>', '>', '<', 3),
    ('120D', '<', '>', '<>', 2), ('120U', '>', '<', '<>', 2), ('120C', '>', '>', '<>', 1),
    ('210', '<>', '<>', '>', 1), ('300', '<>', '<>', '<>', 6))
SELECT triad_type, coalesce(found, 0) // symmetries AS triads FROM shapes LEFT JOIN paths USING (ab, bc, ac)"""


def directed_triangle_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's directed triangle counts by role and its directed clustering coefficient.

    In a cycle, all three accounts have the same role. Otherwise, the source follows both others, the sink is followed
    by both, and the remaining account is the middle. With mutual follows, one triangle can count in several roles.
    """
    return directed.triangle_roles(directed_follow_graph(spark, data_dir))


DIRECTED_TRIANGLE_ROLES_SQL = f"""WITH {FOLLOW_TABLES},
paths AS (SELECT p.src AS s, p.dst AS m, q.dst AS t FROM follows p JOIN follows q ON q.src = p.dst),
shortcuts AS (SELECT s, m, t FROM paths JOIN follows ON src = s AND dst = t),
roles AS (
    SELECT x AS vertex,
           (SELECT count(*) FROM paths JOIN follows ON src = t AND dst = s WHERE s = x) AS in_cycle,
           (SELECT count(*) FROM shortcuts WHERE s = x) AS as_source,
           (SELECT count(*) FROM shortcuts WHERE m = x) AS as_middle,
           (SELECT count(*) FROM shortcuts WHERE t = x) AS as_sink,
           d * (d - 1) - 2 * (d - degree) AS possible
    FROM degrees JOIN (SELECT x, count(*) AS d FROM (SELECT unnest([src, dst]) AS x FROM follows) GROUP BY x) USING (x))
SELECT * EXCLUDE possible, if(possible > 0, (in_cycle + as_source + as_middle + as_sink) / possible, 0) AS clustering
FROM roles"""


def mutual_tie_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors that support each mutual follow, as a measure of tie strength.

    Returns one row per mutual pair, counting the accounts that follow both, are followed by both, and are mutual
    with both.
    """
    return directed.mutual_ties(directed_follow_graph(spark, data_dir))


MUTUAL_TIE_SUPPORT_SQL = f"""WITH {FOLLOW_TABLES},
thirds AS (
    SELECT u, v,
           EXISTS (FROM follows WHERE src = x AND dst = u) AND EXISTS (FROM follows WHERE src = x AND dst = v) AS fan,
           EXISTS (FROM follows WHERE src = u AND dst = x) AND EXISTS (FROM follows WHERE src = v AND dst = x) AS idol
    FROM corners),
mutual AS (SELECT src AS u, dst AS v FROM follows WHERE src < dst INTERSECT SELECT dst, src FROM follows)
SELECT u, v, count(*) FILTER (fan AND idol) AS mutual_thirds,
       count(*) FILTER (fan) AS common_followers, count(*) FILTER (idol) AS common_followed
FROM mutual LEFT JOIN thirds USING (u, v) GROUP BY u, v"""


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's local clustering coefficient, weighted by message count.

    An edge's weight is 1 plus its maximum message count. ``closed_weight`` sums the weights of the account's two
    edges in each of its triangles. With equal weights, this reduces to the unweighted coefficient.
    """
    return clustering.weighted_local_clustering(
        _message_weighted_graph(spark, data_dir)
    )


WEIGHTED_CLUSTERING_SQL = f"""WITH {FRIEND_TABLES}
SELECT x AS vertex, count(*) AS degree, sum(weight)::BIGINT AS strength, sum(weight * support)::BIGINT AS closed_weight,
       if(count(*) > 1, sum(weight * support) / (sum(weight) * (count(*) - 1)), 0) AS clustering
FROM (SELECT unnest([u, v]) AS x, weight, support FROM edges JOIN edge_counts USING (u, v)) GROUP BY x"""


def strong_tie_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triadic closure rate of the friendship graph by tie strength.

    Two-edge paths are grouped by their number of strong ties (edges with ten or more messages). Each group reports
    the fraction of paths closed by a third edge.
    """
    is_strong = expr(f"count_if(messages >= {STRONG_TIE_MESSAGES}) > 0 AS is_strong")
    return clustering.closure_by_strength(friend_graph(spark, data_dir, is_strong))


STRONG_TIE_CLOSURE_SQL = f"""WITH {FRIEND_TABLES},
ties AS (SELECT unnest([u, v]) AS x, unnest([v, u]) AS y, (weight > {STRONG_TIE_MESSAGES})::INT AS strong FROM edges)
SELECT p.strong + q.strong AS strong_ties, count(*) AS paths, count(u) AS closed_paths,
       count(u) / count(*) AS closed_share
FROM ties p JOIN ties q ON p.x = q.x AND p.y < q.y LEFT JOIN edges ON u = p.y AND v = q.y GROUP BY 1"""


def heaviest_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 friendship triangles by minimum edge weight.

    An edge's weight is 1 plus its maximum message count. Ties are broken by descending ``total_weight``, then by
    ascending IDs.
    """
    return layers.strongest_triangles(_message_weighted_graph(spark, data_dir))


HEAVIEST_TRIANGLES_SQL = f"""WITH {FRIEND_TABLES},
weighed AS (
    SELECT a, b, c, least(ab.weight, ac.weight, bc.weight) AS min_weight,
           ab.weight + ac.weight + bc.weight AS total_weight
    FROM {TRIANGLE_EDGES_JOIN})
SELECT (row_number() OVER (ORDER BY min_weight DESC, total_weight DESC, a, b, c))::INT AS place, *
FROM weighed QUALIFY place <= 100"""


def two_layer_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in the combined follow and friendship graph, grouped by the layers of their edges.

    Returns one row per combination of edge layers. Triangles with both a ``follow_only`` and a ``friend_only`` edge
    do not appear in either graph alone.
    """
    follows_df = read_table(spark, data_dir, "follow_edges").select(
        "user_id", "follower_id"
    )
    friends_df = read_table(spark, data_dir, "friend_edges").select(
        "user_id", "friend_id"
    )
    return layers.layered_triangles(follows_df, friends_df).toDF(
        "follow_only", "friend_only", "in_both", "triangles"
    )


TWO_LAYER_TRIANGLES_SQL = f"""WITH
pairs AS (SELECT user_id AS x, follower_id AS y, 'follow' AS layer FROM follow_edges
          UNION ALL SELECT user_id, friend_id, 'friend' FROM friend_edges),
edges AS (
    SELECT least(x, y) AS u, greatest(x, y) AS v, if(count(DISTINCT layer) = 2, 'both', min(layer)) AS layer
    FROM pairs WHERE x <> y GROUP BY ALL),
{GRAPH_TABLES},
mixes AS (
    SELECT count_if(layer = 'follow')::INT AS follow_only, count_if(layer = 'friend')::INT AS friend_only,
           count_if(layer = 'both')::INT AS in_both
    FROM (SELECT a, b, c, unnest([ab.layer, ac.layer, bc.layer]) AS layer FROM {TRIANGLE_EDGES_JOIN}) GROUP BY a, b, c)
SELECT follow_only, friend_only, in_both, count(*) AS triangles FROM mixes GROUP BY ALL"""


def signed_triangle_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure structural balance by counting triangles by their number of negative edges.

    A follow edge is negative if the change feed has a ``mute`` or ``unfollow`` between its endpoints. Returns four
    rows, for 0 to 3 negative edges, each with the observed count and the count expected under random signs.
    """
    tables = (
        read_table(spark, data_dir, name) for name in ("follow_edges", "follow_events")
    )
    return layers.signed_census(events.signed_graph(*tables))


SIGNED_TRIANGLE_BALANCE_SQL = f"""WITH {FOLLOW_TABLES},
signs AS (
    SELECT u, v, EXISTS (FROM follow_events WHERE kind IN ('mute', 'unfollow')
                         AND least(user_id, follower_id) = u AND greatest(user_id, follower_id) = v)::INT AS negative
    FROM edges),
mixes AS (SELECT sum(negative) AS found FROM corners JOIN signs USING (u, v) GROUP BY list_sort([x, u, v])),
chance AS (SELECT coalesce(avg(negative), 0) AS p FROM signs)
SELECT k::INT AS negative_sides, k % 2 = 0 AS is_balanced, (SELECT count(*) FROM mixes WHERE found = k) AS triangles,
       (SELECT count(*) FROM trios) * [1, 3, 3, 1][k + 1] * pow(p, k) * pow(1 - p, 3 - k) AS expected
FROM range(4) kinds(k), chance"""


def triangle_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly edge and triangle growth for the follow graph.

    An edge is dated by its earliest follow and a triangle by its latest edge. Edges without a timestamp are excluded.
    Returns one row per UTC month with a new edge, containing that month's additions and the running totals.
    """
    return temporal.monthly_growth(_timed_follow_graph(spark, data_dir))


TRIANGLE_GROWTH_BY_MONTH_SQL = f"""WITH {FOLLOW_TABLES},
births AS (
    SELECT since, true AS is_edge FROM edges WHERE since IS NOT NULL
    UNION ALL
    SELECT greatest(ab.since, ac.since, bc.since), false FROM {TRIANGLE_EDGES_JOIN}
    WHERE ab.since IS NOT NULL AND ac.since IS NOT NULL AND bc.since IS NOT NULL),
monthly AS (
    SELECT strftime(make_timestamp(epoch_us(since)), '%Y-%m') AS year_month,
           count(*) FILTER (is_edge) AS new_edges, count(*) FILTER (NOT is_edge) AS new_triangles
    FROM births GROUP BY 1)
SELECT *, (sum(new_edges) OVER (ORDER BY year_month))::BIGINT AS total_edges,
       (sum(new_triangles) OVER (ORDER BY year_month))::BIGINT AS total_triangles
FROM monthly"""


def closure_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly median and 90th percentile of wedge closure delay in the follow graph.

    The delay is the time in whole seconds from a triangle's second edge to its third, grouped by the third edge's
    UTC month. ``triangles`` is exact; the quantiles are approximated with a sketch but are always observed values.
    """
    return temporal.closure_delays(_timed_follow_graph(spark, data_dir))


def fast_follow_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account follow cycles formed within one hour, a sign of coordinated activity.

    ``a`` is the smallest ID and follows ``b``, which follows ``c``. Each follow uses its earliest timestamp, and
    ``span_seconds`` is the time between the first and last of the three follows.
    """
    return temporal.find_cycles_in_window(
        read_table(spark, data_dir, "follow_edges"),
        "follower_id",
        "user_id",
        "followed_at",
    )


FAST_FOLLOW_RINGS_SQL = f"""WITH {FOLLOW_TABLES},
timed AS (SELECT src, dst, epoch_us(since) AS t FROM follows WHERE since IS NOT NULL),
rings AS (
    SELECT p.src AS a, q.src AS b, r.src AS c, greatest(p.t, q.t, r.t) - least(p.t, q.t, r.t) AS span
    FROM timed p JOIN timed q ON q.src = p.dst JOIN timed r ON r.src = q.dst AND r.dst = p.src)
SELECT a, b, c, span // 1000000 AS span_seconds FROM rings WHERE a < b AND a < c AND span <= 3600000000"""


def referred_follower_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each account's followers gained through referrals.

    Returns one row per account with a timestamped incoming follow. A follower counts as referred if, when it
    followed the account, it already followed one of the account's existing followers.
    """
    follows_df = read_table(spark, data_dir, "follow_edges")
    referrals_df = temporal.referred_links(
        follows_df, "follower_id", "user_id", "followed_at"
    )
    return referrals_df.toDF(
        "user_id", "followers", "referred_followers", "referred_share"
    )


REFERRED_FOLLOWER_SHARES_SQL = f"""WITH {FOLLOW_TABLES},
referrals AS (
    SELECT DISTINCT r.src, r.dst, true AS is_referred
    FROM follows p JOIN follows q ON q.src = p.dst JOIN follows r ON r.src = p.src AND r.dst = q.dst
    WHERE p.since < r.since AND q.since < r.since)
SELECT dst AS user_id, count(*) AS followers, count(is_referred) AS referred_followers,
       count(is_referred) / count(*) AS referred_share
FROM follows LEFT JOIN referrals USING (src, dst) WHERE since IS NOT NULL GROUP BY dst"""


def follow_butterfly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's butterflies (two accounts following the same two accounts) by role.

    Purchased followers follow the same accounts without following each other, so they form butterflies but no
    triangles. Returns one row per account with an incoming or outgoing follow.
    """
    return motifs.count_butterflies(directed_follow_graph(spark, data_dir)).toDF(
        "vertex", "as_follower", "as_followed"
    )


FOLLOW_BUTTERFLY_COUNTS_SQL = f"""WITH {FOLLOW_TABLES},
roles AS (
    SELECT src AS x, dst AS y, true AS is_follower FROM follows UNION ALL SELECT dst, src, false FROM follows),
twins AS (
    SELECT p.x, is_follower, count(*) * (count(*) - 1) // 2 AS found
    FROM roles p JOIN roles q USING (y, is_follower) WHERE p.x <> q.x GROUP BY p.x, q.x, is_follower)
SELECT x AS vertex, coalesce(sum(found) FILTER (is_follower), 0)::BIGINT AS as_follower,
       coalesce(sum(found) FILTER (NOT is_follower), 0)::BIGINT AS as_followed
FROM degrees LEFT JOIN twins USING (x) GROUP BY x"""


def four_clique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 4-cliques in the undirected follow graph for each account that belongs to a triangle.

    ``clique_closure`` is the probability that one of the account's triangles and another of its neighbors form a
    4-clique.
    """
    return motifs.four_cliques(follow_graph(spark, data_dir))


FOUR_CLIQUE_COUNTS_SQL = f"""WITH {FOLLOW_TABLES},
seats AS (
    SELECT unnest([p.a, p.b, p.c, q.c]) AS member
    FROM trios p JOIN trios q USING (a, b) JOIN edges ON u = p.c AND v = q.c)
SELECT x AS vertex, degree, triangles, count(member) AS four_cliques,
       if(degree > 2, 3 * count(member) / (triangles * (degree - 2)), 0) AS clique_closure
FROM vertex_counts LEFT JOIN seats ON member = x WHERE triangles > 0 GROUP BY x, degree, triangles"""


def four_vertex_motif_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the six connected four-vertex motifs in the friendship graph.

    Always returns six rows: path, star, cycle, tailed triangle, diamond and clique. Each set of four vertices is
    counted once, by its induced subgraph.
    """
    return motifs.motif_census(friend_graph(spark, data_dir)).withColumn(
        "occurrences", to_long_checked("occurrences")
    )


FOUR_VERTEX_MOTIF_CENSUS_SQL = f"""WITH {FRIEND_TABLES},
threes AS (SELECT DISTINCT list_sort([p.x, p.y, q.y]) AS ids FROM arcs p JOIN arcs q ON p.x = q.x AND p.y < q.y),
fours AS (
    SELECT DISTINCT list_sort(list_append(ids, y)) AS ids
    FROM (SELECT ids, unnest(ids) AS x FROM threes) JOIN arcs USING (x) WHERE NOT list_contains(ids, y)),
slots AS (
    SELECT number, unnest([ids[1], ids[1], ids[1], ids[2], ids[2], ids[3]]) AS u,
           unnest([ids[2], ids[3], ids[4], ids[3], ids[4], ids[4]]) AS v
    FROM (SELECT row_number() OVER () AS number, ids FROM fours)),
inner_degrees AS (
    SELECT number, count(*) AS d FROM (SELECT number, unnest([u, v]) AS x FROM slots JOIN edges USING (u, v))
    GROUP BY number, x),
found AS (SELECT sum(d) // 2 AS size, max(d) AS top_degree, number FROM inner_degrees GROUP BY number),
shapes(motif, size, top_degree) AS (VALUES
    ('path', 3, 2), ('star', 3, 3), ('cycle', 4, 2), ('tailed_triangle', 4, 3), ('diamond', 5, 3), ('clique', 6, 3))
SELECT motif, count(number) AS occurrences FROM shapes LEFT JOIN found USING (size, top_degree) GROUP BY motif"""


def maximal_cliques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all maximal cliques of three or more accounts in the friendship graph.

    ``members`` is a comma-separated list of IDs in ascending order. Cliques may overlap and have no size limit.
    """
    cliques_df = cliques.find_maximal_cliques(friend_graph(spark, data_dir))
    return cliques_df.select(
        join_with_commas(col("members")).alias("members"),
        size("members").alias("clique_size"),
    )


MAXIMAL_CLIQUES_SQL = f"""WITH RECURSIVE {FRIEND_TABLES},
lists AS (SELECT x, list(y) AS neighbors FROM arcs GROUP BY x),
grown(ids, joiners) AS (
    SELECT [x], neighbors FROM lists
    UNION ALL
    SELECT list_append(ids, x), list_intersect(joiners, neighbors)
    FROM (SELECT ids, joiners, unnest(joiners) AS x FROM grown) JOIN lists USING (x) WHERE x > ids[-1])
SELECT array_to_string(ids, ',') AS members, len(ids)::INT AS clique_size
FROM grown WHERE len(ids) >= 3 AND len(joiners) = 0"""
