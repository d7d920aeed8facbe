"""Reference DuckDB SQL for the final results of the rating streams, computed over the full table."""

from tallyrec.plans.collaborative_sql import neighbours
from tallyrec.plans.ratings_sql import (
    VALID_RATING_FILTER,
    build_deduplicated_ratings_cte,
)

_HISTORY_AND_STREAM_CTES = f"""
{build_deduplicated_ratings_cte("history", "rated_at IS NULL OR rated_at < 1719792000")},
streamed AS (FROM ratings WHERE {VALID_RATING_FILTER} AND rated_at >= 1719792000)"""

ITEM_STATS = f"""
WITH {build_deduplicated_ratings_cte()}
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating, sqrt(sum(rating * rating)) AS norm
FROM kept GROUP BY item_id
"""

ITEM_SUGGESTIONS = f"""
WITH {_HISTORY_AND_STREAM_CTES}, {neighbours("item", "history")}
SELECT user_id, item_id, rated_at, item_v, rating * cosine AS score
FROM streamed JOIN history_item_neighbours USING (item_id)
WHERE NOT EXISTS (FROM history WHERE history.user_id = streamed.user_id AND history.item_id = item_v)
"""

DAILY_COVERAGE_AND_BASELINE = f"""
WITH {_HISTORY_AND_STREAM_CTES}
SELECT rated_at // 86400 AS day_number, count(*) AS n_ratings, count(*) FILTER (is_known) AS n_scored,
    sqrt(avg(pow(rating - (SELECT avg(rating) FROM history), 2)) FILTER (is_known)) AS baseline_rmse
FROM (
    SELECT *, user_id IN (SELECT user_id FROM history) AND item_id IN (SELECT item_id FROM history) AS is_known
    FROM streamed
)
GROUP BY day_number
"""

SERVED_RECOMMENDATIONS = f"""
WITH {_HISTORY_AND_STREAM_CTES}, {neighbours("item", "history")}, {build_deduplicated_ratings_cte()},
scores AS (
    SELECT user_id, item_v AS item_id, sum(rating * cosine) AS score
    FROM kept JOIN history_item_neighbours USING (item_id) GROUP BY user_id, item_v
)
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank
FROM scores ANTI JOIN kept USING (user_id, item_id) QUALIFY rank <= 10
"""
