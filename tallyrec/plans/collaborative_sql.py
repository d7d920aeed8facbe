"""DuckDB reference queries for collaborative filtering. They compare all pairs, so they only suit small tables."""

from tallyrec.plans.ratings_sql import (
    VALID_RATING_FILTER,
    build_deduplicated_ratings_cte,
)


def _build_cosine_ctes(axis: str, source: str) -> str:
    """Build CTEs ending in ``<source>_<axis>_cosines``. User similarity uses ratings truncated to integers."""
    join_key, value_expr = (
        ("user_id", "rating") if axis == "item" else ("item_id", "trunc(rating)")
    )
    return f"""
{source}_{axis}_vectors AS (
    SELECT user_id, item_id, {value_expr} AS value, sqrt(sum(value * value) OVER (PARTITION BY {axis}_id)) AS norm
    FROM {source} QUALIFY norm > 0
),
{source}_{axis}_cosines AS (
    SELECT a.{axis}_id, b.{axis}_id AS {axis}_v, count(*) AS n_common, sum(a.value * b.value) AS dot,
        dot / (a.norm * b.norm) AS cosine
    FROM {source}_{axis}_vectors a JOIN {source}_{axis}_vectors b USING ({join_key})
    WHERE a.{axis}_id <> b.{axis}_id
    GROUP BY a.{axis}_id, b.{axis}_id, a.norm, b.norm
)"""


def neighbours(axis: str, source: str = "kept", k: int = 10) -> str:
    """Build CTEs ending in ``<source>_<axis>_neighbours``."""
    return f"""{_build_cosine_ctes(axis, source)},
{source}_{axis}_neighbours AS (
    SELECT {axis}_id, {axis}_v, cosine,
        (row_number() OVER (PARTITION BY {axis}_id ORDER BY round(cosine, 9) DESC, {axis}_v))::INT AS rank
    FROM {source}_{axis}_cosines QUALIFY rank <= {k}
)"""


def build_recommendation_ctes(axis: str, source: str = "kept", k: int = 10) -> str:
    """Build CTEs ending in ``<axis>_scores`` (all candidates) and ``<axis>_based`` (the top ten per user)."""
    if axis == "item":
        candidate_clauses = (
            "r.user_id, n.item_v AS item_id, r.item_id AS origin",
            "r.item_id = n.item_id",
        )
    else:
        candidate_clauses = (
            "n.user_id, r.item_id, r.user_id AS origin",
            "r.user_id = n.user_v",
        )
    return f"""{neighbours(axis, source, k)},
{axis}_scores AS (
    SELECT user_id, item_id, sum(contribution) AS score, count(*) AS n_sources,
        first(origin ORDER BY round(contribution, 9) DESC, origin) AS best_source
    FROM (
        SELECT {candidate_clauses[0]}, rating * cosine AS contribution
        FROM {source} r JOIN {source}_{axis}_neighbours n ON {candidate_clauses[1]}
    ) ANTI JOIN {source} USING (user_id, item_id)
    GROUP BY user_id, item_id
),
{axis}_based AS (
    SELECT user_id, item_id, score,
        (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id))::INT AS rank
    FROM {axis}_scores QUALIFY rank <= 10
)"""


_HOLDOUT_CTES = f"{build_deduplicated_ratings_cte()}, known AS (FROM kept WHERE split <> 'test'), held AS (FROM kept WHERE split = 'test')"


def _build_accuracy_query(axis: str, k: int) -> str:
    return f"""
WITH {_HOLDOUT_CTES}, {build_recommendation_ctes(axis, "known", k)}
SELECT *, n_hits / nullif(n_recommended, 0) AS "precision", n_hits / nullif(n_held, 0) AS recall
FROM (
    SELECT (SELECT count(*) FROM held) AS n_held,
        (SELECT count(*) FROM {axis}_based SEMI JOIN held USING (user_id)) AS n_recommended,
        (SELECT count(*) FROM {axis}_based JOIN held USING (user_id, item_id)) AS n_hits
)"""


def _build_rating_error_query(axis: str, join_key: str) -> str:
    return f"""
WITH {_HOLDOUT_CTES}, {neighbours(axis, "known")},
predicted AS (
    SELECT held.rating, sum(cosine * known.rating) / sum(cosine) AS prediction
    FROM held
    JOIN known_{axis}_neighbours n ON n.{axis}_id = held.{axis}_id AND cosine > 0
    JOIN known ON known.{axis}_id = n.{axis}_v AND known.{join_key} = held.{join_key}
    GROUP BY held.user_id, held.item_id, held.rating
)
SELECT *, 100 * (baseline_rmse - rmse) / nullif(baseline_rmse, 0) AS improvement_pct
FROM (
    SELECT (SELECT count(*) FROM held) AS n_held, count(*) AS n_scored, sqrt(avg(pow(prediction - rating, 2))) AS rmse,
        sqrt(avg(pow((SELECT avg(rating) FROM known) - rating, 2))) AS baseline_rmse
    FROM predicted
)"""


ITEM_SIMILARITY = f"WITH {build_deduplicated_ratings_cte()}, {_build_cosine_ctes('item', 'kept')} FROM kept_item_cosines"

USER_SIMILARITY = f"WITH {build_deduplicated_ratings_cte()}, {_build_cosine_ctes('user', 'kept')} FROM kept_user_cosines"

USER_NEIGHBOURS = f"WITH {build_deduplicated_ratings_cte()}, {neighbours('user')} FROM kept_user_neighbours"

ITEM_CF_RECOMMENDATIONS = f"WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes('item')} FROM item_based"

USER_CF_RECOMMENDATIONS = f"WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes('user')} FROM user_based"

ITEM_CF_EXPLAINED_CANDIDATES = f"WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes('item')} FROM item_scores"

ITEM_CF_NEIGHBOUR_TUNING = " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM ({_build_accuracy_query('item', k)})" for k in (5, 10, 20)
)

USER_CF_HOLDOUT_ACCURACY = _build_accuracy_query("user", 10)

ITEM_CF_RATING_RMSE = _build_rating_error_query("item", "user_id")

USER_CF_RATING_RMSE = _build_rating_error_query("user", "item_id")

PURCHASE_RECOMMENDATIONS = f"""
WITH bought AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(max(l_quantity) / 10) AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
    GROUP BY o_custkey, l_partkey
), {build_recommendation_ctes("item", "bought")}
FROM item_based
"""

ITEM_NEIGHBOUR_LISTS = f"""
WITH {build_deduplicated_ratings_cte()}, {neighbours("item")}
SELECT item_id, list(struct_pack(item_v, cosine) ORDER BY rank) AS neighbours FROM kept_item_neighbours GROUP BY item_id
"""

USER_NEIGHBOUR_UNSEEN_ITEMS = f"""
WITH {build_deduplicated_ratings_cte()}, {neighbours("user")},
lists AS (
    SELECT user_id, user_v, list(struct_pack(item_id, rating) ORDER BY item_id) AS unseen
    FROM (SELECT n.user_id, user_v, item_id, rating FROM kept_user_neighbours n JOIN kept ON kept.user_id = user_v)
    ANTI JOIN kept USING (user_id, item_id)
    GROUP BY user_id, user_v
)
SELECT user_id, user_v, cosine, coalesce(unseen, []) AS unseen
FROM kept_user_neighbours LEFT JOIN lists USING (user_id, user_v)
"""

ITEM_NEIGHBOURS_REFRESH = f"""
WITH {build_deduplicated_ratings_cte("earlier", "rated_at IS NULL OR rated_at < 1735084800")}, {neighbours("item", "earlier")},
{build_deduplicated_ratings_cte()}, {neighbours("item")}
SELECT item_id, item_v, was.rank AS old_rank, now.rank AS new_rank, now.cosine
FROM earlier_item_neighbours was FULL JOIN kept_item_neighbours now USING (item_id, item_v)
"""

ITEM_NEIGHBOUR_GROUPS = f"""
WITH RECURSIVE {build_deduplicated_ratings_cte()}, {neighbours("item")},
links AS MATERIALIZED (
    SELECT a.item_id, a.item_v
    FROM kept_item_neighbours a JOIN kept_item_neighbours b ON a.item_id = b.item_v AND a.item_v = b.item_id
    WHERE a.cosine > 0
),
reached(item_id, origin) AS (
    SELECT DISTINCT item_id, item_id FROM kept
    UNION
    SELECT item_v, origin FROM reached JOIN links USING (item_id) WHERE origin < item_v
)
SELECT item_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY item_id
"""

CF_BLENDED_RECOMMENDATIONS = f"""
WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes("item")}, {build_recommendation_ctes("user")}
SELECT user_id, item_id, i.rank AS item_rank, u.rank AS user_rank,
    (row_number() OVER (PARTITION BY user_id ORDER BY coalesce(i.rank, 11) + coalesce(u.rank, 11), item_id))::INT
        AS rank
FROM item_based i FULL JOIN user_based u USING (user_id, item_id)
"""

ITEM_CF_POPULAR_FALLBACK = f"""
WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes("item")},
unrated AS (
    FROM (FROM (SELECT DISTINCT user_id FROM kept), (SELECT item_id, count(*) AS n_raters FROM kept GROUP BY item_id))
    ANTI JOIN kept USING (user_id, item_id)
)
SELECT user_id, item_id, score, CASE WHEN score IS NULL THEN 'popular' ELSE 'neighbours' END AS source,
    (row_number() OVER (PARTITION BY user_id ORDER BY place NULLS LAST, n_raters DESC, item_id))::INT AS rank
FROM unrated LEFT JOIN (SELECT user_id, item_id, score, rank AS place FROM item_based) USING (user_id, item_id)
QUALIFY rank <= 10
"""

ITEM_CF_CATALOG_EXPOSURE = f"""
WITH {build_deduplicated_ratings_cte()}, {build_recommendation_ctes("item")}
SELECT item_id, n_raters, count(rank) AS n_recommended, count(*) FILTER (rank = 1) AS n_first
FROM (SELECT item_id, count(*) AS n_raters FROM kept GROUP BY item_id) LEFT JOIN item_based USING (item_id)
GROUP BY item_id, n_raters
"""

USER_NEIGHBOUR_UNSEEN_PAGES = f"""
WITH {build_deduplicated_ratings_cte()}, {neighbours("user")},
paged AS (
    SELECT user_id AS user_v, item_id, rating,
        ((row_number() OVER (PARTITION BY user_id ORDER BY item_id) + 49) // 50)::INT AS page
    FROM kept
)
SELECT user_id, user_v, page, cosine, count(seen) AS n_seen,
    coalesce(list(struct_pack(item_id, rating) ORDER BY item_id) FILTER (seen IS NULL), []) AS unseen
FROM kept_user_neighbours JOIN paged USING (user_v)
LEFT JOIN (SELECT user_id, item_id, true AS seen FROM kept) USING (user_id, item_id)
GROUP BY user_id, user_v, page, cosine
"""


def _build_backtest_query(quarter: int) -> str:
    start, end = (
        f"epoch(DATE '2024-01-01' + INTERVAL {3 * quarter_offset} MONTH)"
        for quarter_offset in (quarter - 1, quarter)
    )
    return f"""
WITH {build_deduplicated_ratings_cte("past", f"rated_at IS NULL OR rated_at < {start}")}, {build_recommendation_ctes("item", "past")},
targets AS (
    SELECT DISTINCT user_id, item_id
    FROM (FROM ratings WHERE {VALID_RATING_FILTER} AND rated_at >= {start} AND rated_at < {end})
    SEMI JOIN past USING (user_id) ANTI JOIN past USING (user_id, item_id)
),
offered AS (
    SELECT 'item_cf' AS method, user_id, item_id, rank FROM item_based
    UNION ALL
    SELECT 'popular', user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rank
    FROM (FROM (SELECT DISTINCT user_id FROM targets), (SELECT item_id, count(*) AS n FROM past GROUP BY item_id))
    ANTI JOIN past USING (user_id, item_id) QUALIFY rank <= 10
),
methods(method) AS (VALUES ('item_cf'), ('popular')),
users AS (
    SELECT method, user_id, count(*) AS n, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
    FROM (FROM targets, methods) LEFT JOIN offered USING (method, user_id, item_id) GROUP BY method, user_id
)
SELECT {quarter} AS quarter, method, count(user_id) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_targets,
    coalesce(sum(hits), 0)::BIGINT AS n_hits,
    avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(n, 10))])) AS ndcg
FROM methods LEFT JOIN users USING (method) GROUP BY method"""


RECOMMENDER_BACKTEST = " UNION ALL ".join(
    f"FROM ({_build_backtest_query(quarter)})" for quarter in range(1, 5)
)
