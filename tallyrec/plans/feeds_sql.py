"""Reference DuckDB SQL for the feed queries and their final streaming results, computed over the full tables."""


def _build_split_expr(separator: str, text_expr: str) -> str:
    trimmed_expr = f"rtrim({text_expr}, {separator})"
    return f"CASE WHEN {text_expr} = '' THEN [''] WHEN {trimmed_expr} <> '' THEN string_split({trimmed_expr}, {separator}) END"


def _words(cte_name: str, source_table: str, words_expr: str) -> str:
    return f"""
{cte_name} AS (
    SELECT * EXCLUDE (words), generate_subscripts(words, 1)::INT AS position, unnest(words) AS word
    FROM (SELECT *, {words_expr} AS words FROM {source_table})
)"""


def _build_batch_expr(batch_seconds: int) -> str:
    return f"floor(epoch_us(received_at) / {batch_seconds}000000)::BIGINT"


def _start(batch_expr: str, batch_seconds: int) -> str:
    return f"make_timestamp(({batch_expr}) * {batch_seconds}000000)"


_TAB_WORDS_CTE = _words("tab_words", "tab_lines", _build_split_expr("chr(9)", "line"))
_TOPIC_WORDS_CTE = _words(
    "topic_words", "topic_messages", _build_split_expr("' '", "msg_value")
)
_VISITOR_WORDS_CTE = _words(
    "visitor_words",
    "visitor_lines",
    r"regexp_split_to_array(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[\x09-\x0d ]+')",
)
_PUNCTUATION_FILTER = "word NOT IN (',', '?', '!', '.')"

FEED_TOKENS = f"""
WITH {_TAB_WORDS_CTE}, {_VISITOR_WORDS_CTE}, {_TOPIC_WORDS_CTE}
SELECT 'tab' AS feed, line_id AS source_id, position, word FROM tab_words
UNION ALL SELECT 'visitor', line_id, position, word FROM visitor_words
UNION ALL SELECT 'topic', message_id, position, word FROM topic_words
"""

FEED_WORD_COUNTS = (
    f"SELECT feed, word, count(*) AS n FROM ({FEED_TOKENS}) GROUP BY feed, word"
)

BATCH_WORD_COUNTS = f"""
WITH {_TAB_WORDS_CTE}
SELECT {_start(_build_batch_expr(5), 5)} AS batch_start, word, count(*) AS n FROM tab_words WHERE {_PUNCTUATION_FILTER} GROUP BY ALL
"""

TRENDING_WORDS = f"""
WITH {_TAB_WORDS_CTE}, batches AS (SELECT DISTINCT {_build_batch_expr(5)} AS batch FROM tab_lines)
SELECT {_start("batch", 5)} AS batch_start,
    (row_number() OVER (PARTITION BY batch ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS n
FROM batches JOIN tab_words ON {_build_batch_expr(5)} BETWEEN batch - 3 AND batch
WHERE {_PUNCTUATION_FILTER}
GROUP BY batch, word
QUALIFY rank <= 10
"""

UNBLOCKED_WORDS = f"WITH {_TAB_WORDS_CTE} SELECT line_id, position, word FROM tab_words ANTI JOIN blocked_words USING (word)"

_VISITS_CTES = f"""{_VISITOR_WORDS_CTE},
visits AS (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY received_at, line_id, position) AS running_count
    FROM visitor_words
)"""

VISITOR_LABELS = f"""
WITH {_VISITS_CTES}
SELECT line_id, position, word, running_count, CASE WHEN running_count = 1 THEN 'new' ELSE 'returning' END AS label
FROM visits
"""

AUDIENCE_PER_BATCH = f"""
WITH {_VISITS_CTES}
SELECT *, (sum(n_new) OVER (ORDER BY batch_start))::BIGINT AS n_known
FROM (
    SELECT {_start(_build_batch_expr(2), 2)} AS batch_start, count(*) FILTER (running_count = 1) AS n_new,
        count(*) FILTER (running_count > 1) AS n_returning
    FROM visits GROUP BY ALL
)
"""

VISITOR_RETENTION = f"""
WITH {_VISITOR_WORDS_CTE},
active AS (SELECT DISTINCT word, {_build_batch_expr(60)} AS seen, min(seen) OVER (PARTITION BY word) AS cohort FROM visitor_words),
sizes AS (SELECT cohort, count(DISTINCT word) AS cohort_size FROM active GROUP BY cohort)
SELECT {_start("cohort", 60)} AS cohort_start, seen - cohort AS minutes_since, count(*) AS n_active, cohort_size,
    n_active / cohort_size AS retention
FROM active JOIN sizes USING (cohort) GROUP BY cohort, seen, cohort_size
"""

VISITOR_TOTALS = f"""
WITH {_VISITOR_WORDS_CTE}
SELECT word, count(*) FILTER (received_at < TIMESTAMPTZ '2025-03-05 00:00:00+00') AS history_count, count(*) AS total,
    CASE WHEN history_count = 0 THEN 'new' WHEN history_count = total THEN 'absent' ELSE 'returning' END AS label
FROM visitor_words GROUP BY word
"""

EXACT_VISITORS_PER_MINUTE = f"""
WITH {_VISITS_CTES}
SELECT minute_start, n_tokens, visitors, (sum(n_new) OVER (ORDER BY minute_start))::BIGINT AS visitors_to_date
FROM (
    SELECT {_start(_build_batch_expr(60), 60)} AS minute_start, count(*) AS n_tokens, count(DISTINCT word) AS visitors,
        count(*) FILTER (running_count = 1) AS n_new
    FROM visits GROUP BY ALL
)
"""

SUBSCRIBED_LINES = """
SELECT message_id, topic, make_timestamp(epoch_us(received_at)) AS received_at, msg_value AS line
FROM topic_messages WHERE topic IN ('comments', 'searches') AND msg_value IS NOT NULL
"""

WORD_TOTALS = f"""
WITH {_TOPIC_WORDS_CTE}
SELECT word, count(*) AS total, make_timestamp(max(epoch_us(received_at))) AS last_seen FROM topic_words GROUP BY word
"""

_EXPIRY_CTES = f"""{_TOPIC_WORDS_CTE},
clock AS (SELECT max({_build_batch_expr(10)}) AS final_batch FROM topic_messages),
counts AS (
    SELECT word, batch, count(*) AS n, coalesce(batch - lag(batch) OVER (PARTITION BY word ORDER BY batch), 7) AS gap
    FROM (SELECT word, {_build_batch_expr(10)} AS batch FROM topic_words) GROUP BY word, batch
),
totals AS (
    SELECT *, (sum(n) OVER (PARTITION BY word, began ORDER BY batch))::BIGINT AS total
    FROM (SELECT *, max(batch) FILTER (gap > 6) OVER (PARTITION BY word ORDER BY batch) AS began FROM counts)
),
runs AS (SELECT word, began, max(batch) AS ended, max(total) AS total FROM totals GROUP BY word, began),
live AS (
    SELECT batch + later AS live_batch, word, max_by(total, batch) AS total
    FROM totals, range(6) AS offsets(later), clock
    WHERE batch + later <= final_batch
    GROUP BY ALL
)"""

EXPIRING_SNAPSHOTS = f"""
WITH {_EXPIRY_CTES}
SELECT {_start("live_batch", 10)} AS batch_start, word, total, count(*) OVER (PARTITION BY live_batch) AS live_words
FROM live
"""

EXPIRING_UPDATES = f"WITH {_EXPIRY_CTES} SELECT {_start('batch', 10)} AS batch_start, word, n, total FROM totals"

EXPIRED_WORDS = f"""
WITH {_EXPIRY_CTES}
SELECT word, {_start("ended + 7", 10)} AS expired_at, total FROM runs, clock WHERE ended + 6 <= final_batch
"""

FINAL_LIVE_WORDS = f"""
WITH {_EXPIRY_CTES}
SELECT word, total, {_start("began", 10)} AS first_batch, {_start("ended", 10)} AS last_batch
FROM runs, clock WHERE ended + 6 > final_batch
"""

LIVE_WORD_COUNTS = f"""
WITH {_EXPIRY_CTES}
SELECT {_start("live_batch", 10)} AS batch_start, count(total) AS n_live, count(*) FILTER (was IS NULL) AS n_entered,
    count(*) FILTER (total IS NULL) AS n_expired
FROM live FULL JOIN (SELECT live_batch + 1 AS live_batch, word, total AS was FROM live) USING (live_batch, word), clock
WHERE live_batch <= final_batch
GROUP BY ALL
"""

EVENT_TIME_SESSIONS = f"""
WITH {_TOPIC_WORDS_CTE},
on_time AS (
    SELECT word, micros, count(*) AS n, micros - lag(micros) OVER (PARTITION BY word ORDER BY micros) AS gap
    FROM (SELECT word, received_at, epoch_us(least(created_at, received_at)) AS micros FROM topic_words)
    WHERE epoch_us(received_at) - micros <= 60000000
    GROUP BY word, micros
)
SELECT word, make_timestamp(min(micros)) AS first_at, make_timestamp(max(micros)) AS last_at, sum(n)::BIGINT AS total
FROM (SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY word ORDER BY micros) AS run FROM on_time)
GROUP BY word, run
"""
