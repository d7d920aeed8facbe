"""Reference DuckDB SQL for the duration queries, written for clarity rather than scale."""

from tallyrec.plans.ratings_sql import build_parse_integer_expr

_EVENT_DAY_EXPR = """
CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND event_date >= '0001'
THEN try_cast(event_date AS DATE) END"""

_ROW_WINDOW = "PARTITION BY pcode ORDER BY event_date NULLS FIRST, duration NULLS FIRST"
_FOUR_DAY_WINDOW = (
    "PARTITION BY pcode ORDER BY event_day RANGE INTERVAL 3 DAYS PRECEDING"
)

_PARSED_CTE = f"""
parsed AS (
    SELECT line_id, {build_parse_integer_expr("f[1]")} AS pcode, f[2] AS event_date, {build_parse_integer_expr("f[3]")} AS duration,
        CASE WHEN len(f) < 3 THEN 'short' WHEN pcode IS NULL OR duration IS NULL THEN 'bad_number' ELSE 'ok' END
            AS status
    FROM (SELECT line_id, string_split(line, ',') AS f FROM duration_lines)
)"""


def _build_totals_cte(cte_name: str, source_table: str) -> str:
    return f"""
{cte_name} AS (
    SELECT pcode, event_day, sum(duration)::BIGINT AS day_duration,
        (sum(sum(duration)) OVER (PARTITION BY pcode ORDER BY event_day))::BIGINT AS running_duration,
        (sum(sum(duration)) OVER ({_FOUR_DAY_WINDOW}))::BIGINT AS trailing_duration
    FROM (SELECT pcode, {_EVENT_DAY_EXPR} AS event_day, duration FROM {source_table})
    WHERE pcode IS NOT NULL AND event_day IS NOT NULL AND duration IS NOT NULL
    GROUP BY pcode, event_day
)"""


DURATION_LINES_LOAD = f"""
WITH {_PARSED_CTE}
SELECT line_id, status, pcode, event_date, {_EVENT_DAY_EXPR} AS event_day, duration FROM parsed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status <> 'ok'
"""

DURATION_TRAILING_SUM_REPORT = f"""
WITH {_PARSED_CTE}
SELECT line_id, pcode, event_date, duration,
    (sum(duration) OVER (PARTITION BY pcode ORDER BY event_date, duration, line_id ROWS 3 PRECEDING))::BIGINT
        AS sum_duration
FROM parsed WHERE status = 'ok'
"""

DURATION_TRAILING_SUM = f"""
SELECT *, (sum(duration) OVER ({_ROW_WINDOW} ROWS 3 PRECEDING))::BIGINT AS sum_duration FROM durations
"""

DURATION_RUNNING_TOTAL = """
SELECT *, (sum(duration) OVER (PARTITION BY pcode ORDER BY event_date NULLS FIRST))::BIGINT AS sum_duration
FROM durations
"""

DURATION_RUNNING_TOTAL_BY_ROW = f"""
SELECT *, (sum(duration) OVER ({_ROW_WINDOW} ROWS UNBOUNDED PRECEDING))::BIGINT AS sum_duration FROM durations
"""

DURATION_TRAILING_DAYS_SUM = f"""
SELECT *, (sum(duration) OVER ({_FOUR_DAY_WINDOW}))::BIGINT AS sum_duration
FROM (SELECT pcode, {_EVENT_DAY_EXPR} AS event_day, duration FROM durations)
WHERE event_day IS NOT NULL
"""

DURATION_ROLLUP = """
SELECT 'date' AS level, pcode, event_date, count(*) AS n_rows, sum(duration)::BIGINT AS sum_duration
FROM durations GROUP BY pcode, event_date
UNION ALL
SELECT 'code', pcode, NULL, count(*), sum(duration)::BIGINT FROM durations GROUP BY pcode
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(duration)::BIGINT FROM durations HAVING count(*) > 0
"""

DURATION_TOP_CODES_PER_DAY = f"""
WITH {_build_totals_cte("days", "durations")}
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY trailing_duration DESC, pcode))::INT AS rank,
    pcode, trailing_duration
FROM days QUALIFY rank <= 10
"""

DURATION_TOTALS_REFRESH = f"""
WITH {_PARSED_CTE},
everything AS (FROM durations UNION ALL SELECT pcode, event_date, duration FROM parsed WHERE status = 'ok'),
{_build_totals_cte("was", "durations")}, {_build_totals_cte("now", "everything")}
SELECT pcode, event_day, now.day_duration, now.running_duration,
    CASE WHEN was.day_duration IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM now LEFT JOIN was USING (pcode, event_day)
WHERE now.day_duration IS DISTINCT FROM was.day_duration OR now.running_duration <> was.running_duration
"""

DAILY_AND_TRAILING_DURATIONS = f"""
WITH {_build_totals_cte("days", "durations")} SELECT pcode, event_day, day_duration, trailing_duration FROM days
"""
