"""DuckDB reference queries for the results of the jobs in ``words``."""

from tallycast.plans.inputs_sql import WITH_WORDS

WORD_COUNT = """
SELECT word, count(*) AS n
FROM (
    SELECT unnest(string_split(rtrim(text, ' '), ' ')) AS word FROM documents
    WHERE text = '' OR rtrim(text, ' ') <> '')
GROUP BY word"""

WORD_TOKENS = (
    f"{WITH_WORDS} SELECT message_id, topic, channel, attempt, pos, word FROM tokens"
)

WORD_COUNT_PER_INTERVAL = f"""{WITH_WORDS}
SELECT topic, channel, date_trunc('minute', received_at) AS batch_start, word, count(*) AS n
FROM tokens GROUP BY ALL"""

WORD_COUNT_PREVIEW = f"""{WITH_WORDS}
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INT AS place, word, n
FROM post_counts QUALIFY place <= 10"""

_WITH_LINES = f"""{WITH_WORDS},
lines AS (
    SELECT unnest(string_split('(' || word || ',' || n || ')', chr(10))) AS line
    FROM post_counts)"""

WORD_COUNT_TEXT_SINK = (
    f"{_WITH_LINES} SELECT line, count(*) AS copies FROM lines GROUP BY line"
)

WORD_TOTALS_FROM_FILES = rf"""{_WITH_LINES}
SELECT parts.word, sum(parts.n::BIGINT)::BIGINT AS n, count(*) AS line_count
FROM (SELECT regexp_extract(line, '(?s)^\((.*),(\d{{1,9}})\)$', ['word', 'n']) AS parts FROM lines)
WHERE parts.n <> '' GROUP BY 1"""

TRENDING_WORDS = f"""{WITH_WORDS},
counts AS (
    SELECT topic, time_bucket(INTERVAL 10 MINUTE, received_at) AS interval_start, word,
        count(*) AS n
    FROM tokens WHERE channel = 'counter' GROUP BY ALL),
previous AS (
    SELECT topic, interval_start + INTERVAL 10 MINUTE AS interval_start, word, n AS earlier
    FROM counts),
compared AS (
    SELECT counts.*, coalesce(earlier, 0) AS previous_n, (n + 1) / (previous_n + 1) AS lift
    FROM counts LEFT JOIN previous USING (topic, interval_start, word))
SELECT topic, interval_start,
    (row_number() OVER (
        PARTITION BY topic, interval_start ORDER BY lift DESC, n DESC, word))::INT AS place,
    word, n, previous_n, lift
FROM compared WHERE n > previous_n QUALIFY place <= 10"""

EXACT_VOCABULARY_SIZES = f"""{WITH_WORDS}
SELECT topic, channel, period, count(*) AS words, count(DISTINCT word) AS distinct_words
FROM (SELECT *, unnest([strftime(received_at, '%Y-%m-%d %H'), 'all']) AS period FROM tokens)
GROUP BY ALL"""
