"""Reference SQL for the streaming queries, in DuckDB's dialect.

A stream's final totals do not depend on how its input was cut into
micro-batches, so each is stated here as one query over the whole table.
"""

from __future__ import annotations

from gridpulse.plans.batch_sql import CLICK_LINES_CTE, HOUSEHOLD_INTERRUPTIONS_SQL, OUTAGE_LINES_CTE, _with

CLICK_STREAM_COUNTERS_SQL = _with(CLICK_LINES_CTE, """
SELECT 'course' AS counter, CAST(ts AS DATE) AS day, course_id, CAST(NULL AS VARCHAR) AS referrer_host,
       CAST(count(*) AS BIGINT) AS click_count
FROM course_clicks GROUP BY 1, 2, 3, 4
UNION ALL
SELECT 'referrer', CAST(ts AS DATE), CAST(NULL AS INTEGER), referrer_host, CAST(count(*) AS BIGINT)
FROM referred GROUP BY 1, 2, 3, 4
""")

OUTAGE_STREAM_COUNTERS_SQL = _with(OUTAGE_LINES_CTE, """
SELECT 'household_year' AS counter, CAST(year(off_ts) AS INTEGER) AS year, CAST(NULL AS DATE) AS day,
       household_id, CAST(NULL AS VARCHAR) AS region, CAST(count(*) AS BIGINT) AS outage_count,
       CAST(NULL AS DOUBLE) AS coefficient
FROM clean GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'region_year', CAST(year(off_ts) AS INTEGER), CAST(NULL AS DATE), CAST(NULL AS VARCHAR), region,
       CAST(count(*) AS BIGINT), CAST(NULL AS DOUBLE)
FROM clean GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'household_day', CAST(NULL AS INTEGER), CAST(off_ts AS DATE), household_id, CAST(NULL AS VARCHAR),
       CAST(NULL AS BIGINT), CAST(sum(units) AS BIGINT) / 1152000.0
FROM clean GROUP BY 1, 2, 3, 4, 5
""")

EARLIEST_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, payload AS line FROM click_messages
UNION ALL
SELECT topic, kafka_partition, kafka_offset, payload FROM outage_messages
"""

HOUSEHOLD_RELIABILITY_SQL = f"""
SELECT household_id, CAST(year(off_ts) AS INTEGER) AS year, count(*) AS interruption_count,
       CAST(sum(duration_s) AS BIGINT) AS off_seconds, max(duration_s) AS longest_seconds
FROM ({HOUSEHOLD_INTERRUPTIONS_SQL}) GROUP BY 1, 2
"""

CLICK_LOG_ONCE_SQL = _with(CLICK_LINES_CTE.replace(
    "FROM click_messages WHERE payload IS NOT NULL",
    """FROM (SELECT payload, min(msg_id) AS msg_id, min(topic) AS topic, min(arrival_ts) AS arrival_ts
        FROM (FROM click_messages UNION ALL BY NAME FROM click_messages_later)
        WHERE payload IS NOT NULL GROUP BY payload)"""),
    "SELECT ip, ts, request, path, course_id, status, referrer FROM clicks")

#: A group that subscribed when the first export was all there was reads what the later one has beyond it.
RESUMED_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, payload AS line
FROM click_messages_later
LEFT JOIN (SELECT topic, kafka_partition, max(kafka_offset) AS last FROM click_messages GROUP BY ALL) USING (topic, kafka_partition)
WHERE last IS NULL OR kafka_offset > last
"""

COURSE_VISITORS_SQL = _with(CLICK_LINES_CTE, """
SELECT course_id, CAST(ts AS DATE) AS day, count(DISTINCT ip) AS visitor_count FROM course_clicks GROUP BY ALL
UNION ALL
SELECT course_id, NULL, count(DISTINCT ip) FROM course_clicks GROUP BY ALL
""")
