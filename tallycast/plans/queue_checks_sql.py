"""DuckDB SQL for the expected results of the jobs in ``queue_checks``."""

CHANNEL_MISSING_MESSAGES = """
WITH messages AS (
    SELECT topic, message_id, min(published_at) AS published_at,
        count(DISTINCT channel) AS channels_reached
    FROM queue_messages GROUP BY ALL)
SELECT topic, channel, message_id, published_at, channels_reached
FROM messages JOIN (SELECT DISTINCT topic, channel FROM queue_messages) USING (topic)
ANTI JOIN queue_messages USING (topic, channel, message_id)"""

QUEUE_DELIVERY_HEALTH = """
SELECT topic, channel, date_trunc('minute', received_at) AS minute_start,
    count(*) AS deliveries, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (attempt > 1) AS redeliveries,
    count(*) FILTER (body IS NULL OR octet_length(body) = 0) AS no_body,
    count(*) FILTER (body IS NOT NULL AND try(decode(body)) IS NULL) AS malformed,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, count(*) AS copies FROM queue_messages GROUP BY ALL)
GROUP BY ALL"""

QUEUE_BACKLOG = """
WITH messages AS (
    FROM queue_messages
    QUALIFY row_number() OVER (PARTITION BY topic, channel, message_id ORDER BY attempt) = 1),
minutes AS (
    SELECT topic, channel, date_trunc('minute', time) AS minute_start,
        count(*) FILTER (published) AS published, count(*) FILTER (NOT published) AS received
    FROM (
        SELECT topic, channel, unnest([published_at, received_at]) AS time,
            unnest([true, false]) AS published
        FROM messages)
    GROUP BY 1, 2, 3)
SELECT *,
    (sum(published - received) OVER (PARTITION BY topic, channel ORDER BY minute_start))::BIGINT
        AS backlog
FROM minutes"""

DELIVERY_DELAYS = """
SELECT topic, channel, epoch_us(received_at) - epoch_us(published_at) AS delay_us
FROM (SELECT DISTINCT * FROM queue_messages)"""
