"""Check each deterministic built-in query against its reference SQL."""

import pytest

from tallyrec.plans import (
    collaborative,
    collaborative_sql,
    durations,
    durations_sql,
    feeds,
    feeds_sql,
    rating_streams,
    rating_streams_sql,
    ratings,
    ratings_sql,
)
from tests.support import assert_matches_sql, data_dir

QUERIES = {
    collaborative.item_cf_recommendations: collaborative_sql.ITEM_CF_RECOMMENDATIONS,
    collaborative.user_cf_recommendations: collaborative_sql.USER_CF_RECOMMENDATIONS,
    collaborative.purchase_recommendations: collaborative_sql.PURCHASE_RECOMMENDATIONS,
    collaborative.item_similarity: collaborative_sql.ITEM_SIMILARITY,
    collaborative.user_similarity: collaborative_sql.USER_SIMILARITY,
    collaborative.item_neighbour_lists: collaborative_sql.ITEM_NEIGHBOUR_LISTS,
    collaborative.user_neighbours: collaborative_sql.USER_NEIGHBOURS,
    collaborative.user_neighbour_unseen_items: collaborative_sql.USER_NEIGHBOUR_UNSEEN_ITEMS,
    collaborative.user_neighbour_unseen_pages: collaborative_sql.USER_NEIGHBOUR_UNSEEN_PAGES,
    collaborative.item_cf_explained_candidates: collaborative_sql.ITEM_CF_EXPLAINED_CANDIDATES,
    collaborative.item_neighbours_refresh: collaborative_sql.ITEM_NEIGHBOURS_REFRESH,
    collaborative.item_neighbour_groups: collaborative_sql.ITEM_NEIGHBOUR_GROUPS,
    collaborative.item_cf_neighbour_tuning: collaborative_sql.ITEM_CF_NEIGHBOUR_TUNING,
    collaborative.user_cf_holdout_accuracy: collaborative_sql.USER_CF_HOLDOUT_ACCURACY,
    collaborative.item_cf_rating_rmse: collaborative_sql.ITEM_CF_RATING_RMSE,
    collaborative.user_cf_rating_rmse: collaborative_sql.USER_CF_RATING_RMSE,
    collaborative.cf_blended_recommendations: collaborative_sql.CF_BLENDED_RECOMMENDATIONS,
    collaborative.item_cf_popular_fallback: collaborative_sql.ITEM_CF_POPULAR_FALLBACK,
    collaborative.item_cf_catalog_exposure: collaborative_sql.ITEM_CF_CATALOG_EXPOSURE,
    collaborative.recommender_backtest: collaborative_sql.RECOMMENDER_BACKTEST,
    ratings.rating_lines_load: ratings_sql.RATING_LINES_LOAD,
    ratings.ratings_current: ratings_sql.RATINGS_CURRENT,
    ratings.rating_lines_merge: ratings_sql.RATING_LINES_MERGE,
    ratings.ratings_profile: ratings_sql.RATINGS_PROFILE,
    ratings.ratings_time_split: ratings_sql.RATINGS_TIME_SPLIT,
    ratings.ratings_split_sizes: ratings_sql.RATINGS_SPLIT_SIZES,
    ratings.mean_baseline_rmse: ratings_sql.MEAN_BASELINE_RMSE,
    ratings.user_histories: ratings_sql.USER_HISTORIES,
    ratings.user_history_pages: ratings_sql.USER_HISTORY_PAGES,
    ratings.rating_norms: ratings_sql.RATING_NORMS,
    rating_streams.stream_ratings_upsert: rating_streams_sql.ITEM_STATS,
    rating_streams.stream_item_cf_suggestions: rating_streams_sql.ITEM_SUGGESTIONS,
    rating_streams.stream_recommendation_serving: rating_streams_sql.SERVED_RECOMMENDATIONS,
    durations.duration_lines_load: durations_sql.DURATION_LINES_LOAD,
    durations.duration_trailing_sum_report: durations_sql.DURATION_TRAILING_SUM_REPORT,
    durations.duration_trailing_sum_sql: durations_sql.DURATION_TRAILING_SUM,
    durations.duration_trailing_sum: durations_sql.DURATION_TRAILING_SUM,
    durations.duration_running_total: durations_sql.DURATION_RUNNING_TOTAL,
    durations.duration_running_total_by_row: durations_sql.DURATION_RUNNING_TOTAL_BY_ROW,
    durations.duration_trailing_days_sum: durations_sql.DURATION_TRAILING_DAYS_SUM,
    durations.duration_rollup: durations_sql.DURATION_ROLLUP,
    durations.duration_top_codes_per_day: durations_sql.DURATION_TOP_CODES_PER_DAY,
    durations.duration_totals_refresh: durations_sql.DURATION_TOTALS_REFRESH,
    durations.stream_duration_trailing_days: durations_sql.DAILY_AND_TRAILING_DURATIONS,
    feeds.feed_tokens: feeds_sql.FEED_TOKENS,
    feeds.feed_word_counts: feeds_sql.FEED_WORD_COUNTS,
    feeds.stream_blacklist_word_counts: feeds_sql.BATCH_WORD_COUNTS,
    feeds.stream_trending_words: feeds_sql.TRENDING_WORDS,
    feeds.stream_blocked_word_filter: feeds_sql.UNBLOCKED_WORDS,
    feeds.stream_new_or_returning_visitors: feeds_sql.VISITOR_LABELS,
    feeds.stream_new_returning_per_batch: feeds_sql.AUDIENCE_PER_BATCH,
    feeds.stream_visitor_retention: feeds_sql.VISITOR_RETENTION,
    feeds.stream_visitors_from_backfill: feeds_sql.VISITOR_TOTALS,
    feeds.stream_topic_subscription: feeds_sql.SUBSCRIBED_LINES,
    feeds.stream_word_totals_upsert: feeds_sql.WORD_TOTALS,
    feeds.stream_expiring_word_snapshots: feeds_sql.EXPIRING_SNAPSHOTS,
    feeds.stream_expiring_count_updates: feeds_sql.EXPIRING_UPDATES,
    feeds.stream_expired_words: feeds_sql.EXPIRED_WORDS,
    feeds.stream_live_word_counts: feeds_sql.LIVE_WORD_COUNTS,
    feeds.stream_expiring_counts_restart: feeds_sql.FINAL_LIVE_WORDS,
    feeds.stream_event_time_expiry: feeds_sql.EVENT_TIME_SESSIONS,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_path = data_dir("sf0.001")
    assert_matches_sql(query(spark, data_path), data_path, QUERIES[query])
