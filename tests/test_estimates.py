"""Test sampled and approximate results against exact values."""

from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations
from math import comb

import pytest

from tests.support import brute, tables
from tests.support.compare import rows
from wedgework.queries import patterns


@pytest.fixture(params=["medium", "odd", "empty"])
def case(request, spark, strained):
    """Return the Spark session and data directory for each test dataset."""
    return strained if request.param == "odd" else spark, request.getfixturevalue(
        f"{request.param}_dir"
    )


def test_closure_delay_quantiles(case):
    first_followed_at, delays = {}, defaultdict(list)
    for *pair, followed_at in tables.read(
        case[1], "follow_edges", "user_id", "follower_id", "followed_at"
    ):
        if None not in (*pair, followed_at):
            edge = tuple(sorted(pair))
            first_followed_at[edge] = min(
                followed_at, first_followed_at.get(edge, followed_at)
            )
    for triangle in brute.triangles(brute.build_adjacency(first_followed_at)):
        _, opened_at, closed_at = sorted(
            first_followed_at[edge] for edge in combinations(triangle, 2)
        )
        delays[f"{closed_at:%Y-%m}"].append(
            int((closed_at - opened_at).total_seconds())
        )
    actual = rows(patterns.closure_delay_quantiles(*case))
    assert Counter(row[:2] for row in actual) == Counter(
        (month, len(values)) for month, values in delays.items()
    )
    for month, count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9), quantiles):
            assert quantile in delays[month]
            assert (
                sum(delay < quantile for delay in delays[month])
                <= (probability + 0.01) * count
            )
            assert (
                sum(delay <= quantile for delay in delays[month])
                >= (probability - 0.01) * count
            )
