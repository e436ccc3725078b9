"""Test analytics queries that have no SQL equivalent against exact reference results."""

from collections import Counter
from datetime import date
from itertools import pairwise

import pytest

from tests.brute_force import find_connected_components, solve_pagerank
from tests.support import assert_same_rows, get_sample_dir, fetch_sql_rows
from tillhouse.analytics.customers import device_user_identity
from tillhouse.analytics.products import sku_browse_rank


@pytest.fixture(params=["odd", "sample"])
def source_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.01")


def test_identities_match_connected_components_of_user_device_graph(spark, source_dir):
    edges = fetch_sql_rows(
        "page_views",
        source_dir,
        "DISTINCT user_id, mid_id",
        "WHERE user_id NOTNULL AND mid_id NOTNULL",
    )
    expected = []
    for component in find_connected_components(edges):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_same_rows(device_user_identity(spark, source_dir).collect(), expected)


def test_browse_rank_matches_pagerank_of_product_transitions(spark, source_dir):
    views = fetch_sql_rows(
        "page_views",
        source_dir,
        "DISTINCT session_id, ts, page_item::BIGINT",
        """WHERE page_id = 'good_detail' AND page_item_type = 'sku_id' AND session_id NOTNULL AND ts NOTNULL
           AND regexp_full_match(page_item, '-?[0-9]+')""",
    )
    transitions = Counter(
        (a[2], b[2])
        for a, b in pairwise(sorted(views))
        if a[0] == b[0] and a[2] != b[2]
    )
    assert dict(sku_browse_rank(spark, source_dir).collect()) == pytest.approx(
        solve_pagerank(transitions), abs=1e-9
    )
