"""Compare queries with their reference SQL, where available, on real, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from wedgework.queries import cohesion, links, patterns, upkeep, uploads

SQL_BY_QUERY = {
    uploads.upload_triangle_totals: uploads.UPLOAD_TRIANGLE_TOTALS_SQL,
    uploads.upload_validation_report: uploads.UPLOAD_VALIDATION_REPORT_SQL,
    uploads.upload_quarantine_load: uploads.UPLOAD_QUARANTINE_LOAD_SQL,
    uploads.legacy_total_audit: uploads.LEGACY_TOTAL_AUDIT_SQL,
    cohesion.vertex_clustering: cohesion.VERTEX_CLUSTERING_SQL,
    cohesion.vertex_closure: cohesion.VERTEX_CLOSURE_SQL,
    cohesion.triangle_centrality_scores: cohesion.TRIANGLE_CENTRALITY_SCORES_SQL,
    cohesion.edge_support: cohesion.EDGE_SUPPORT_SQL,
    cohesion.triangle_backbone: cohesion.TRIANGLE_BACKBONE_SQL,
    cohesion.graph_cohesion_summary: cohesion.GRAPH_COHESION_SUMMARY_SQL,
    cohesion.clustering_by_degree: cohesion.CLUSTERING_BY_DEGREE_SQL,
    cohesion.hub_removal_curve: cohesion.HUB_REMOVAL_CURVE_SQL,
    cohesion.top_triangle_accounts: cohesion.TOP_TRIANGLE_ACCOUNTS_SQL,
    cohesion.area_cohesion: cohesion.AREA_COHESION_SQL,
    cohesion.area_triangle_mix: cohesion.AREA_TRIANGLE_MIX_SQL,
    cohesion.ego_network_conductance: cohesion.EGO_NETWORK_CONDUCTANCE_SQL,
    cohesion.structural_hole_brokers: cohesion.STRUCTURAL_HOLE_BROKERS_SQL,
    cohesion.ego_anomaly_scores: cohesion.EGO_ANOMALY_SCORES_SQL,
    patterns.directed_triad_census: patterns.DIRECTED_TRIAD_CENSUS_SQL,
    patterns.directed_triangle_roles: patterns.DIRECTED_TRIANGLE_ROLES_SQL,
    patterns.mutual_tie_support: patterns.MUTUAL_TIE_SUPPORT_SQL,
    patterns.weighted_clustering: patterns.WEIGHTED_CLUSTERING_SQL,
    patterns.strong_tie_closure: patterns.STRONG_TIE_CLOSURE_SQL,
    patterns.heaviest_triangles: patterns.HEAVIEST_TRIANGLES_SQL,
    patterns.two_layer_triangles: patterns.TWO_LAYER_TRIANGLES_SQL,
    patterns.signed_triangle_balance: patterns.SIGNED_TRIANGLE_BALANCE_SQL,
    patterns.triangle_growth_by_month: patterns.TRIANGLE_GROWTH_BY_MONTH_SQL,
    patterns.fast_follow_rings: patterns.FAST_FOLLOW_RINGS_SQL,
    patterns.referred_follower_shares: patterns.REFERRED_FOLLOWER_SHARES_SQL,
    patterns.follow_butterfly_counts: patterns.FOLLOW_BUTTERFLY_COUNTS_SQL,
    patterns.four_clique_counts: patterns.FOUR_CLIQUE_COUNTS_SQL,
    patterns.four_vertex_motif_census: patterns.FOUR_VERTEX_MOTIF_CENSUS_SQL,
    patterns.maximal_cliques: patterns.MAXIMAL_CLIQUES_SQL,
    links.friend_suggestions: links.FRIEND_SUGGESTIONS_SQL,
    links.triadic_closure_rate: links.TRIADIC_CLOSURE_RATE_SQL,
    links.lookalike_follower_pairs: links.LOOKALIKE_FOLLOWER_PAIRS_SQL,
    upkeep.follow_table_merge: upkeep.FOLLOW_TABLE_MERGE_SQL,
    upkeep.vertex_triangle_upsert: upkeep.VERTEX_TRIANGLE_UPSERT_SQL,
    upkeep.daily_triangle_balance: upkeep.DAILY_TRIANGLE_BALANCE_SQL,
    upkeep.closed_account_purge: upkeep.CLOSED_ACCOUNT_PURGE_SQL,
}

# Session and data directory fixture names for each test case.
CASES = {
    "small": ("spark", "small_dir"),
    "odd_and_salted": ("strained", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module", params=CASES)
def checks(request):
    """Run the selected queries concurrently, since running them sequentially would leave most cores idle."""
    spark, data_dir = map(request.getfixturevalue, CASES[request.param])

    def check_query(query):
        row_count = assert_matches_sql(
            query(spark, data_dir), SQL_BY_QUERY[query], data_dir
        )
        assert row_count or request.param == "empty"

    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.path == request.path
    }
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(check_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query):
    checks[query].result()
