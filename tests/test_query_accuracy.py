"""Check the approximate and model-based built-in queries against exact results or held-out ratings."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyrec.limits import HOT_FEATURE_RATINGS
from tallyrec.plans import (
    collaborative,
    collaborative_sql,
    feeds,
    feeds_sql,
    rating_streams,
    rating_streams_sql,
    ratings,
    ratings_sql,
)
from tallyrec.session import session_settings
from tests.support import assert_matches_sql, data_dir, run_duckdb

PAIR_KEYS = ["user_id", "item_id"]


@pytest.fixture
def run(spark):
    return (
        lambda query, scale="sf0.01": query(spark, data_dir(scale))
        .toArrow()
        .to_pandas()
    )


def run_reference_query(sql: str, scale: str = "sf0.01") -> pd.DataFrame:
    return run_duckdb(data_dir(scale), sql).to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_ranked(df: pd.DataFrame, score_column: str) -> None:
    by_user = df.sort_values("rank").groupby("user_id")
    assert (by_user.cumcount() + 1).sort_index().tolist() == df["rank"].tolist()
    assert by_user[score_column].diff().max() <= 1e-9


@pytest.fixture(scope="module")
def kept() -> pd.DataFrame:
    return run_reference_query(ratings_sql.RATINGS_TIME_SPLIT)


@pytest.mark.parametrize(
    "query, sql",
    [
        (ratings.ratings_profile_approx, ratings_sql.EXACT_WEEKLY_PROFILE),
        (feeds.stream_distinct_visitors_approx, feeds_sql.EXACT_VISITORS_PER_MINUTE),
    ],
    ids=["ratings", "visitors"],
)
def test_approx_distinct_counts_are_within_five_percent(run, query, sql):
    result, exact = (
        df.set_index(df.columns[0]).sort_index()
        for df in (run(query), run_reference_query(sql))
    )
    assert (
        list(result.columns) == list(exact.columns)
        and (result.index.values == exact.index.values).all()
    )
    assert result.iloc[:, 0].tolist() == exact.iloc[:, 0].tolist()
    assert (
        abs(result.values - exact.values) <= np.maximum(2, 0.05 * exact.values)
    ).all()


def test_all_heavy_hitters_are_found_with_bounded_count_error(run):
    exact = run_reference_query(feeds_sql.WORD_TOTALS).set_index("word")["total"]
    result = run(feeds.stream_heavy_words_approx).set_index("word")
    total = exact.sum()
    assert (
        set(exact[exact >= total / 1000].index)
        <= set(result.index)
        <= set(exact[exact >= total / 2000].index)
    )
    assert (result.n_tokens == total).all() and (
        abs(result.estimate - exact[result.index]) <= total / 2000
    ).all()


def test_random_split_preserves_ratings_and_matches_target_proportions(run, kept):
    result = run(ratings.ratings_random_split)
    assert (
        len(result.merge(kept, on=[*PAIR_KEYS, "rating"])) == len(result) == len(kept)
    )
    for subset in (
        result,
        result[result.rating == 3],
        result[result.item_id == result.item_id.mode()[0]],
    ):
        sizes = Counter(subset.split)
        for split, fraction in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
            assert abs(sizes[split] - fraction * len(subset)) <= 3 * len(subset) ** 0.5


def test_approx_item_similarity_includes_all_high_similarity_pairs(run):
    exact = run_reference_query(
        f"FROM ({collaborative_sql.ITEM_SIMILARITY}) WHERE item_id < item_v AND cosine >= 0.2",
        "sf0.1",
    )
    exact = exact.set_index(["item_id", "item_v"]).cosine
    result = (
        run(collaborative.item_similarity_approx, "sf0.1")
        .set_index(["item_id", "item_v"])
        .cosine
    )
    assert result.index.is_unique and set(exact[exact >= 0.4].index) <= set(
        result.index
    )
    assert result.min() >= 0.3 and abs(result - exact[result.index]).max() <= 0.1


def test_approx_user_neighbours_stay_accurate_with_many_hot_items(spark, run):
    with session_settings(spark, {HOT_FEATURE_RATINGS.key: 200}):
        result = run(collaborative.user_neighbours_approx, "sf0.1")
    exact = run_reference_query(collaborative_sql.USER_NEIGHBOURS, "sf0.1").query(
        "cosine > 0"
    )
    exact_cosines = result.merge(
        run_reference_query(collaborative_sql.USER_SIMILARITY, "sf0.1"),
        how="left",
        on=["user_id", "user_v"],
    ).cosine_y
    by_rank = exact.merge(result, how="left", on=["user_id", "rank"])
    assert (by_rank.cosine_y >= 0.9 * by_rank.cosine_x - 1e-8).all()
    assert (
        result.cosine.tolist() == pytest.approx(exact_cosines.tolist())
        and result.cosine.min() > 0
    )
    assert (
        result.cosine.sum() >= 0.9 * exact.cosine.sum()
        and result.user_id.nunique() >= 0.95 * exact.user_id.nunique()
    )
    assert_ranked(result, "cosine")


def test_stream_scoring_counts_each_rating_once_and_beats_mean_baseline(spark):
    daily_metrics = rating_streams.stream_als_scoring(spark, data_dir("sf0.1"))
    assert_matches_sql(
        daily_metrics.drop("rmse"),
        data_dir("sf0.1"),
        rating_streams_sql.DAILY_COVERAGE_AND_BASELINE,
    )
    daily_metrics = daily_metrics.toArrow().to_pandas()
    assert (daily_metrics.n_scored * daily_metrics.rmse**2).sum() < (
        daily_metrics.n_scored * daily_metrics.baseline_rmse**2
    ).sum()
