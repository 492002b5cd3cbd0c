"""DuckDB reference queries for the final results of the jobs in ``word_streams``."""

from tallycast.plans.inputs_sql import WITH_WORDS

WORD_COUNT_STREAM = f"{WITH_WORDS} FROM post_counts"

WORD_COUNT_STREAM_RESTART = WORD_COUNT_STREAM

WORD_COUNT_ALL_APPS = f"""{WITH_WORDS},
apps AS (
    FROM app_settings
    QUALIFY count(*) OVER (PARTITION BY topic, channel) = 1
        AND batch_seconds >= 1 AND output_folder IS NOT NULL)
SELECT app_name,
    make_timestamp(floor(epoch(received_at) / batch_seconds)::BIGINT * batch_seconds * 1000000)
        AS batch_start,
    word, count(*) AS n
FROM tokens JOIN apps USING (topic, channel) GROUP BY ALL"""

WORD_TOTALS_UPSERT = f"""{WITH_WORDS}
SELECT word, count(*) AS n, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM post_tokens GROUP BY word"""

WORD_COUNT_ONCE_STREAM = f"""{WITH_WORDS}
SELECT topic, channel, word, count(*) AS n, count(DISTINCT message_id) AS messages
FROM (
    SELECT DISTINCT * FROM tokens SEMI JOIN (
        SELECT topic, channel, message_id, min(attempt) AS attempt FROM deliveries GROUP BY ALL)
    USING (topic, channel, message_id, attempt))
GROUP BY ALL"""

WORD_COUNT_EVENT_TIME_STREAM = f"""{WITH_WORDS}
SELECT minute_start, word, count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS late_n
FROM (
    SELECT word, date_trunc('minute', published_at) AS minute_start,
        received_at >= minute_start + INTERVAL 120 SECOND AS late
    FROM post_tokens)
GROUP BY ALL"""

TOP_WORDS_SLIDING_STREAM = f"""{WITH_WORDS},
counts AS (
    SELECT date_trunc('minute', received_at) - to_minutes(back) AS window_start, word, count(*) AS n
    FROM (SELECT *, unnest(range(5)) AS back FROM post_tokens) GROUP BY ALL)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word))::INT AS place, word, n
FROM counts QUALIFY place <= 20"""

QUEUE_SOURCE = f"""{WITH_WORDS}
SELECT message_id, attempt, received_at, message FROM deliveries
WHERE topic = 'posts' AND channel = 'counter'"""
