import math

import pytest

from tallyrec.limits import TILE_PRODUCTS
from tallyrec.operators import recommend
from tallyrec.operators.backtest import backtest
from tallyrec.operators.ratings import purchases_as_ratings
from tallyrec.operators.similarity import (
    ITEMS,
    USERS,
    find_mutual_neighbours,
    find_nearest_neighbours,
    collect_neighbour_lists,
)
from tallyrec.session import session_settings
from tallyrec.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import RATINGS_SCHEMA, assert_rows, make_edge_case_ratings, table

SMALL_RATINGS = [
    (1, 10, 5.0),
    (1, 20, 3.0),
    (2, 10, 4.0),
    (2, 30, 2.0),
    (3, 20, 4.0),
    (3, 30, 4.0),
    (3, 40, 3.0),
]
NEIGHBOURS_SCHEMA = "item_id bigint, item_v bigint, cosine double, rank int"
RECOMMENDATIONS_SCHEMA = "user_id bigint, item_id bigint, score double, rank int"


@pytest.mark.parametrize(
    "axis, k, expected",
    [
        (
            ITEMS,
            10,
            [
                (1, 30, 3.543486),
                (1, 40, 2.4),
                (2, 20, 3.305169),
                (2, 40, 1.788854),
                (3, 10, 2.991574),
            ],
        ),
        (ITEMS, 1, [(1, 40, 2.4), (2, 20, 1.874085), (2, 40, 1.788854)]),
        (
            USERS,
            10,
            [
                (1, 30, 2.819542),
                (1, 40, 0.964209),
                (2, 20, 3.418383),
                (2, 40, 0.838116),
                (3, 10, 2.724503),
            ],
        ),
    ],
    ids=["items", "neighbours are cut before rated items go", "users"],
)
def test_scores_match_hand_computed_values(spark, axis, k, expected):
    assert_rows(
        recommend.recommend(table(spark, SMALL_RATINGS, RATINGS_SCHEMA), axis, k).drop(
            "rank"
        ),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("axis", [ITEMS, USERS], ids=["items", "users"])
def test_edge_case_ratings_match_brute_force_when_users_span_tiles(spark, axis):
    ratings = make_edge_case_ratings()
    with session_settings(spark, {TILE_PRODUCTS.key: 100}):
        result = recommend.recommend(
            table(spark, ratings, RATINGS_SCHEMA), axis, k=4, n=3
        )
        assert_rows(
            result,
            brute_force.compute_recommendations(ratings, axis is ITEMS, k=4, n=3),
        )


def test_supports_string_ids(spark):
    ratings = [
        (f"user {user}", f"a_{item}", rating) for user, item, rating in SMALL_RATINGS
    ]
    result = recommend.recommend(
        table(spark, ratings, "user_id string, item_id string, rating double"), ITEMS
    )
    assert_rows(result, brute_force.compute_recommendations(ratings, True, k=10, n=10))


def test_explain_candidates_reports_top_contributing_item(spark):
    ratings = table(spark, SMALL_RATINGS, RATINGS_SCHEMA)
    result = recommend.explain_candidates(
        ratings, find_nearest_neighbours(ratings, ITEMS), ITEMS
    ).drop("score")
    assert_rows(
        result,
        [
            (1, 30, 2, 20),
            (1, 40, 1, 20),
            (2, 20, 2, 10),
            (2, 40, 1, 30),
            (3, 10, 2, 20),
        ],
    )


def test_popularity_fallback_fills_lists_until_unrated_items_are_exhausted(
    spark, any_limits
):
    ratings = [(user, item, 0.0) for user in range(1, 5) for item in range(10 * user)]
    recommendations = table(
        spark,
        [(1, 39, -2.0, 1), (3, 30, 1.0, 1), (3, 31, 0.5, 2)],
        RECOMMENDATIONS_SCHEMA,
    )
    result = recommend.fill_with_popular(
        recommendations, table(spark, ratings, RATINGS_SCHEMA), n=2
    )
    expected = [
        (1, 39, "neighbours", 1),
        (1, 10, "popular", 2),
        (2, 20, "popular", 1),
        (2, 21, "popular", 2),
    ]
    assert_rows(
        result.drop("score"),
        expected + [(3, 30, "neighbours", 1), (3, 31, "neighbours", 2)],
    )


def test_blending_treats_missing_rank_as_max_rank_plus_one(spark):
    item_based = table(spark, [(1, 5, 9.0, 1), (1, 6, 8.0, 2)], RECOMMENDATIONS_SCHEMA)
    user_based = table(spark, [(1, 4, 9.0, 1), (1, 6, 8.0, 2)], RECOMMENDATIONS_SCHEMA)
    assert_rows(
        recommend.blend_recommendations(item_based, user_based),
        [(1, 6, 2, 2, 1), (1, 4, None, 1, 2), (1, 5, 1, None, 3)],
    )


def test_purchase_ratings_use_max_valid_quantity(spark):
    orders = table(spark, [(1, 7), (2, 7), (3, None)], SCHEMAS["orders"])
    line_items = [
        (1, 5, 10.0),
        (2, 5, 10.5),
        (2, 5, float("nan")),
        (2, None, 1.0),
        (3, 5, 1.0),
        (4, 5, 1.0),
        (1, 6, None),
    ]
    assert_rows(
        purchases_as_ratings(orders, table(spark, line_items, SCHEMAS["lineitem"])),
        [(7, 5, 2.0)],
    )


def test_item_exposure_counts_raters_recommendations_and_top_ranks(spark):
    recommendations = table(
        spark,
        [(1, 30, 2.0, 1), (1, 40, 1.0, 2), (2, 40, 3.0, 1)],
        RECOMMENDATIONS_SCHEMA,
    )
    result = recommend.compute_item_exposure(
        recommendations, table(spark, SMALL_RATINGS, RATINGS_SCHEMA)
    )
    assert_rows(result, [(10, 2, 0, 0), (20, 2, 0, 0), (30, 2, 1, 1), (40, 1, 2, 1)])


def test_unseen_neighbour_items_with_and_without_pagination(spark):
    ratings = table(spark, [*SMALL_RATINGS, (4, 10, 0.0)], RATINGS_SCHEMA)
    neighbours = table(
        spark,
        [(1, 3, 0.5, 1), (1, 4, 0.25, 2)],
        NEIGHBOURS_SCHEMA.replace("item", "user"),
    )
    expected_items = [(1, 3, 0.5, [(30, 4.0), (40, 3.0)]), (1, 4, 0.25, [])]
    assert_rows(
        recommend.unseen_items_of_neighbours(ratings, neighbours), expected_items
    )
    expected_pages = [
        (1, 3, 1, 0.5, 1, [(30, 4.0)]),
        (1, 3, 2, 0.5, 0, [(40, 3.0)]),
        (1, 4, 1, 0.25, 1, []),
    ]
    assert_rows(
        recommend.unseen_pages_of_neighbours(ratings, neighbours, size=2),
        expected_pages,
    )


def test_neighbour_pages_are_filtered_without_explode_or_array_sort(spark, capsys):
    neighbours = table(
        spark, [(1, 3, 0.5)], "user_id bigint, user_v bigint, cosine double"
    )
    for operator in (
        recommend.unseen_items_of_neighbours,
        recommend.unseen_pages_of_neighbours,
    ):
        operator(table(spark, SMALL_RATINGS, RATINGS_SCHEMA), neighbours).explain()
        assert (
            "Generate" not in (plan := capsys.readouterr().out)
            and "sort_array" not in plan
        )


def test_unseen_items_for_users_with_many_or_no_ratings(spark):
    rows = [(1, item, 1.0) for item in range(1_500)] + [(2, 7, 2.0), (2, 2_000, 3.0)]
    ratings = table(spark, rows, RATINGS_SCHEMA)
    pairs = [(1, 2, 0.5), (2, 1, 0.5), (8, 2, 0.1), (2, 9, 0.1)]
    neighbours = table(spark, pairs, "user_id bigint, user_v bigint, cosine double")
    unseen = [
        [(2_000, 3.0)],
        [(item, 1.0) for item in range(1_500) if item != 7],
        [(7, 2.0), (2_000, 3.0)],
        [],
    ]
    expected_items = [(*pair, items) for pair, items in zip(pairs, unseen)]
    assert_rows(
        recommend.unseen_items_of_neighbours(ratings, neighbours), expected_items
    )
    expected_pages = [(1, 2, 1, 0.5, 1, unseen[0]), (8, 2, 1, 0.1, 0, unseen[2])]
    expected_pages += [
        (2, 1, 1, 0.5, 1, unseen[1][:999]),
        (2, 1, 2, 0.5, 0, unseen[1][999:]),
    ]
    assert_rows(
        recommend.unseen_pages_of_neighbours(ratings, neighbours, size=1_000),
        expected_pages,
    )


def test_more_neighbours_improve_holdout_recall(spark):
    held_out = table(spark, [(1, 30, 1.0), (1, 99, 1.0)], RATINGS_SCHEMA)
    result = recommend.accuracy_by_neighbour_count(
        table(spark, SMALL_RATINGS, RATINGS_SCHEMA), held_out, ITEMS, (1, 10)
    )
    assert_rows(result, [(1, 2, 1, 0, 0.0, 0.0), (10, 2, 2, 1, 0.5, 0.5)])


def test_neighbour_lists_keep_rank_order_and_mutual_neighbours_require_positive_similarity(
    spark,
):
    rows = [
        (1, 2, 0.5, 2),
        (1, 3, 0.75, 1),
        (2, 1, 0.5, 1),
        (3, 4, 0.0, 1),
        (4, 3, 0.0, 1),
    ]
    neighbours = table(spark, rows, NEIGHBOURS_SCHEMA)
    assert_rows(
        collect_neighbour_lists(neighbours, ITEMS).filter("item_id < 3"),
        [(1, [(3, 0.75), (2, 0.5)]), (2, [(1, 0.5)])],
    )
    assert_rows(find_mutual_neighbours(neighbours, ITEMS), [(1, 2)])


def test_backtest_evaluates_only_first_ratings_by_known_users(spark):
    later_ratings = [
        (1, 40, 1.0, 10),
        (1, 40, 2.0, 11),
        (1, 10, 1.0, 10),
        (3, 99, 1.0, 19),
        (9, 10, 1.0, 10),
    ]
    ratings = table(
        spark,
        [(*row, None) for row in SMALL_RATINGS] + later_ratings,
        SCHEMAS["ratings"],
    )
    rank_2_discount = 1 / math.log2(3)
    expected = [
        (1, method, 2, 2, 1, rank_2_discount / 2) for method in ("item_cf", "popular")
    ]
    expected += [(2, method, 0, 0, 0, None) for method in ("item_cf", "popular")]
    assert_rows(backtest(ratings, [10, 20, 30]), expected)
