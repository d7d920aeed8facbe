"""Reference DuckDB SQL for the ratings queries, written for clarity rather than scale."""

VALID_RATING_FILTER = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"


def build_deduplicated_ratings_cte(
    cte_name: str = "kept", predicate: str = "true"
) -> str:
    """Build a CTE that selects the latest valid rating per user and item, with its time split."""
    return f"""
{cte_name} AS (
    SELECT user_id, item_id, rating, rated_at, count(*) OVER pair AS n_versions, abs(rated_at % 10)::INT AS bucket,
        CASE WHEN bucket >= 8 THEN 'test' WHEN bucket >= 6 THEN 'validation' ELSE 'train' END AS split
    FROM ratings
    WHERE {VALID_RATING_FILTER} AND ({predicate})
    WINDOW pair AS (PARTITION BY user_id, item_id)
    QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)"""


def build_parse_integer_expr(text_expr: str, data_type: str = "INT") -> str:
    """Build a SQL expression that strictly parses an integer, returning NULL for invalid input."""
    return f"CASE WHEN regexp_full_match({text_expr}, '[+-]?[0-9]+') THEN try_cast({text_expr} AS {data_type}) END"


PARSED_RATING_LINES_CTE = f"""
parsed AS (
    SELECT line_id, {build_parse_integer_expr("f[1]")} AS user_id, {build_parse_integer_expr("f[2]")} AS item_id,
        CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+([.][0-9]+)?') THEN try_cast(f[3] AS DOUBLE) END AS rating,
        {build_parse_integer_expr("f[4]", "BIGINT")} AS rated_at,
        CASE
            WHEN len(f) < 4 THEN 'short'
            WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_at IS NULL THEN 'bad_number'
            ELSE 'ok'
        END AS status
    FROM (SELECT line_id, string_split(line, '::') AS f FROM rating_lines)
)"""

RATING_LINES_LOAD = f"""
WITH {PARSED_RATING_LINES_CTE}
SELECT line_id, status, user_id, item_id, rating, rated_at, (rated_at % 5)::INT AS time_bucket
FROM parsed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'ok'
"""

RATINGS_CURRENT = f"WITH {build_deduplicated_ratings_cte()} SELECT user_id, item_id, rating, rated_at, n_versions FROM kept"

RATING_LINES_MERGE = f"""
WITH {build_deduplicated_ratings_cte()}, {PARSED_RATING_LINES_CTE},
versions AS (
    SELECT user_id, item_id, rating, rated_at, true AS is_stored FROM kept
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, false FROM parsed WHERE status = 'ok'
)
SELECT user_id, item_id, rating, rated_at,
    CASE WHEN is_stored THEN 'kept' WHEN bool_or(is_stored) OVER pair THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions
WINDOW pair AS (PARTITION BY user_id, item_id)
QUALIFY row_number() OVER (pair ORDER BY rated_at DESC NULLS LAST, rating DESC, is_stored DESC) = 1
"""

RATINGS_PROFILE = f"""
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_pairs
FROM ratings WHERE {VALID_RATING_FILTER}
"""

EXACT_WEEKLY_PROFILE = f"""
WITH dated AS (
    SELECT user_id, item_id, floor(rated_at / 604800)::BIGINT AS week
    FROM ratings WHERE {VALID_RATING_FILTER} AND rated_at IS NOT NULL
)
SELECT week, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    (SELECT count(DISTINCT user_id) FROM dated earlier WHERE earlier.week <= dated.week) AS users_to_date,
    (SELECT count(DISTINCT item_id) FROM dated earlier WHERE earlier.week <= dated.week) AS items_to_date
FROM dated GROUP BY week
"""

RATINGS_TIME_SPLIT = f"WITH {build_deduplicated_ratings_cte()} SELECT user_id, item_id, rating, rated_at, bucket, split FROM kept"

RATINGS_SPLIT_SIZES = f"""
WITH {build_deduplicated_ratings_cte()}, train AS (FROM kept WHERE split = 'train')
SELECT split, count(user_id) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
    count(*) FILTER (user_id IN (SELECT user_id FROM train) AND item_id IN (SELECT item_id FROM train)) AS n_scorable
FROM (VALUES ('train'), ('validation'), ('test')) AS splits(split) LEFT JOIN kept USING (split)
GROUP BY split
"""

MEAN_BASELINE_RMSE = f"""
WITH {build_deduplicated_ratings_cte()}, fit AS (SELECT count(*) AS n_fit, avg(rating) AS mean_rating FROM kept WHERE split <> 'test')
SELECT n_fit, mean_rating, (SELECT count(*) FROM kept WHERE split = 'test') AS n_test,
    (SELECT sqrt(avg(pow(rating - mean_rating, 2))) FROM kept WHERE split = 'test') AS rmse
FROM fit
"""

USER_HISTORIES = f"""
WITH {build_deduplicated_ratings_cte()}
SELECT user_id, count(*) AS n_items, list(struct_pack(item_id, rating) ORDER BY item_id) AS history
FROM kept GROUP BY user_id
"""

USER_HISTORY_PAGES = f"""
WITH {build_deduplicated_ratings_cte()}
SELECT user_id, page, count(*) AS n_items, list(struct_pack(item_id, rating) ORDER BY item_id) AS history
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id) + 49) // 50 AS page FROM kept)
GROUP BY user_id, page
"""

RATING_NORMS = f"""
WITH {build_deduplicated_ratings_cte()}
SELECT 'user' AS kind, user_id AS id, count(*) AS n_ratings, sqrt(sum(rating * rating)) AS norm FROM kept GROUP BY ALL
UNION ALL
SELECT 'item', item_id, count(*), sqrt(sum(rating * rating)) FROM kept GROUP BY ALL
"""
