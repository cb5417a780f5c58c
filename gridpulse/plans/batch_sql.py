"""Reference SQL for the batch queries, in DuckDB's dialect.

Each constant states in plain SQL what the batch query of the same name in
`gridpulse.plans.batch` returns, over views named after the input tables
(`click_messages`, `outage_messages`, `outage_archive`).  The tests run both
and compare the results row by row; the SQL is an independent restatement,
not the code path the jobs use.
"""

from __future__ import annotations

_TAB = "chr(9)"
_DASHED = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
_COMPACT = "'[0-9]{8}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]'"
_INT = "'[+-]?[0-9]+'"


def _dashed(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DASHED}) THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END"


def _compact(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_COMPACT}) THEN try_strptime({col}, '%Y%m%d%H%M%S') END"


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_INT}) THEN TRY_CAST({col} AS INTEGER) END"


def _epoch(col: str) -> str:
    return f"date_diff('second', TIMESTAMP '1970-01-01 00:00:00', {col})"


def _cumulative(col: str) -> str:
    e = _epoch(col)
    return (
        f"(({e}) // 86400) * 1152000 + 14 * (({e}) % 86400) "
        f"- least(greatest((({e}) % 86400) - 21600, 0), 57600)"
    )


UNITS_EXPR = f"CAST(({_cumulative('on_ts')}) - ({_cumulative('off_ts')}) AS BIGINT)"
DURATION_EXPR = f"({_epoch('on_ts')} - {_epoch('off_ts')})"

CLICK_LINES_CTE = f"""
click_split AS (
  SELECT msg_id, topic, arrival_ts,
         string_split(regexp_replace(payload, '\\t+$', ''), {_TAB}) AS f
  FROM click_messages WHERE payload IS NOT NULL
),
click_typed AS (
  SELECT msg_id, topic, arrival_ts, f[1] AS ip, f[2] AS time_text, f[3] AS request,
         f[4] AS status_text, f[5] AS referrer,
         string_split(regexp_replace(f[3], ' +$', ''), ' ')[2] AS path
  FROM click_split WHERE len(f) = 5
),
click_parsed AS (
  SELECT msg_id, topic, arrival_ts, ip, request, path, referrer,
         {_dashed('time_text')} AS ts,
         {_int('status_text')} AS status,
         CASE WHEN starts_with(path, '/class') THEN
           CASE WHEN regexp_full_match(string_split(regexp_replace(path, '/+$', ''), '/')[3], '[+-]?[0-9]+[.][^.]*')
                THEN TRY_CAST(regexp_extract(string_split(regexp_replace(path, '/+$', ''), '/')[3], '^([+-]?[0-9]+)[.]', 1) AS INTEGER)
           END
         ELSE 0 END AS course_id
  FROM click_typed
),
clicks AS (
  SELECT * FROM click_parsed
  WHERE ts IS NOT NULL AND status IS NOT NULL AND path IS NOT NULL AND course_id IS NOT NULL
),
course_clicks AS (SELECT * FROM clicks WHERE course_id <> 0),
hosted_clicks AS (
  SELECT *, CASE WHEN referrer = '-' THEN ''
                 ELSE string_split(regexp_replace(replace(referrer, '//', '/'), '/+$', ''), '/')[2] END AS referrer_host
  FROM course_clicks
),
referred AS (SELECT * FROM hosted_clicks WHERE referrer_host IS NOT NULL AND referrer_host <> '')
"""

OUTAGE_LINES_CTE = f"""
outage_split AS (
  SELECT msg_id, arrival_ts, string_split(regexp_replace(payload, '\\t+$', ''), {_TAB}) AS f
  FROM outage_messages WHERE payload IS NOT NULL
),
outage_fields AS (
  SELECT msg_id, arrival_ts, f[1] AS household_id, f[2] AS region, f[3] AS off_text,
         f[4] AS on_text, {_dashed('f[3]')} AS off_ts, {_dashed('f[4]')} AS on_ts,
         {_int('f[5]')} AS status
  FROM outage_split WHERE len(f) = 5
),
outages AS (
  SELECT * FROM outage_fields WHERE off_ts IS NOT NULL AND on_ts IS NOT NULL AND status IS NOT NULL
),
clean AS (
  SELECT *, {UNITS_EXPR} AS units, {DURATION_EXPR} AS duration_s
  FROM outages WHERE {DURATION_EXPR} >= 180 AND status <> 2
)
"""

ARCHIVE_LINES_CTE = f"""
archive_split AS (
  SELECT source_file, string_split(regexp_replace(line, '\\t+$', ''), {_TAB}) AS f
  FROM outage_archive
),
archive_records AS (
  SELECT f[2] AS entity_id, f[4] AS category, f[5] AS off_text, f[6] AS on_text,
         {_compact('f[5]')} AS off_ts, {_compact('f[6]')} AS on_ts, source_file
  FROM archive_split WHERE len(f) >= 6
),
archive_outages AS (
  SELECT *, {UNITS_EXPR} AS units FROM archive_records
  WHERE off_ts IS NOT NULL AND on_ts IS NOT NULL AND on_ts >= off_ts
),
archive_categories AS (SELECT f[4] AS category FROM archive_split WHERE len(f) >= 4)
"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte.strip()}\n{body.strip()}\n"


DAILY_COURSE_CLICKS_SQL = _with(CLICK_LINES_CTE, """
SELECT CAST(ts AS DATE) AS day, course_id, CAST(count(*) AS BIGINT) AS click_count
FROM course_clicks GROUP BY ALL
""")

DAILY_REFERRER_CLICKS_SQL = _with(CLICK_LINES_CTE, """
SELECT CAST(ts AS DATE) AS day, referrer_host, CAST(count(*) AS BIGINT) AS click_count
FROM referred GROUP BY ALL
""")

COURSE_REFERRER_DAILY_CLICKS_SQL = _with(CLICK_LINES_CTE, """
SELECT CAST(ts AS DATE) AS day, course_id, referrer_host, CAST(count(*) AS BIGINT) AS click_count
FROM referred GROUP BY ALL
""")

COURSE_CLICKS_SQL = _with(CLICK_LINES_CTE, """
SELECT msg_id, ip, ts, course_id, status, referrer FROM course_clicks
""")

REFERRER_HOSTS_SQL = _with(CLICK_LINES_CTE, """
SELECT msg_id, referrer, referrer_host FROM hosted_clicks WHERE referrer_host IS NOT NULL
""")

REFERRED_CLICKS_SQL = _with(CLICK_LINES_CTE, """
SELECT msg_id, ts, course_id, referrer_host FROM referred
""")

CLICK_REQUEST_PATHS_SQL = _with(CLICK_LINES_CTE, """
SELECT msg_id, request, path FROM click_typed WHERE path IS NOT NULL
""")

CLICK_LOG_TYPED_SQL = _with(CLICK_LINES_CTE, """
SELECT msg_id, topic, arrival_ts, ip, ts, request, path, course_id, status, referrer FROM clicks
""")

CLICK_LOG_REJECTS_SQL = _with(CLICK_LINES_CTE, """
SELECT m.msg_id, m.payload FROM click_messages m ANTI JOIN clicks c ON m.msg_id = c.msg_id
""")

MESSAGE_PAYLOADS_SQL = """
SELECT 'click' AS source, msg_id, topic, payload AS line FROM click_messages WHERE payload IS NOT NULL
UNION ALL
SELECT 'outage', msg_id, topic, payload FROM outage_messages WHERE payload IS NOT NULL
"""

SPLIT_FIELDS_SQL = f"""
SELECT 'click' AS source, msg_id, string_split(regexp_replace(payload, '\\t+$', ''), {_TAB}) AS fields
FROM click_messages WHERE payload IS NOT NULL AND len(string_split(regexp_replace(payload, '\\t+$', ''), {_TAB})) = 5
UNION ALL
SELECT 'outage', msg_id, string_split(regexp_replace(payload, '\\t+$', ''), {_TAB})
FROM outage_messages WHERE payload IS NOT NULL AND len(string_split(regexp_replace(payload, '\\t+$', ''), {_TAB})) = 5
"""

OUTAGE_EVENTS_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM outages
""")

FORWARD_INTERVALS_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM outages WHERE on_ts > off_ts
""")

SUSTAINED_OUTAGES_SQL = _with(OUTAGE_LINES_CTE, f"""
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM outages WHERE {DURATION_EXPR} >= 180
""")

VALID_STATUS_OUTAGES_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM outages WHERE status <> 2
""")

OUTAGE_DURATIONS_SQL = _with(OUTAGE_LINES_CTE, f"""
SELECT msg_id, household_id, CAST({DURATION_EXPR} AS BIGINT) AS duration_s FROM outages
""")

EVENT_TIMES_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, off_text, on_text, off_ts, on_ts FROM outage_fields
""")

COMPACT_TIMES_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, strftime(off_ts, '%Y%m%d%H%M%S') AS off_compact, strftime(on_ts, '%Y%m%d%H%M%S') AS on_compact
FROM clean
""")

OUTAGE_LOG_CLEAN_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, arrival_ts, household_id, region, off_ts, on_ts, status, CAST(duration_s AS BIGINT) AS duration_s
FROM clean
""")

OUTAGE_LOG_REJECTS_SQL = _with(OUTAGE_LINES_CTE, """
SELECT m.msg_id, m.payload FROM outage_messages m ANTI JOIN clean c ON m.msg_id = c.msg_id
""")

YEARLY_HOUSEHOLD_OUTAGES_SQL = _with(OUTAGE_LINES_CTE, """
SELECT CAST(year(off_ts) AS INTEGER) AS year, household_id, CAST(count(*) AS BIGINT) AS outage_count
FROM clean GROUP BY ALL
""")

YEARLY_REGION_OUTAGES_SQL = _with(OUTAGE_LINES_CTE, """
SELECT CAST(year(off_ts) AS INTEGER) AS year, region, CAST(count(*) AS BIGINT) AS outage_count
FROM clean GROUP BY ALL
""")

OUTAGE_COEFFICIENTS_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, household_id, units, units / 1152000.0 AS coefficient FROM clean
""")

SAME_DAY_COEFFICIENT_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, units, units / 1152000.0 AS coefficient FROM clean
WHERE CAST(on_ts AS DATE) = CAST(off_ts AS DATE)
""")

OVERNIGHT_COEFFICIENT_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, units, units / 1152000.0 AS coefficient FROM clean
WHERE duration_s < 86400 AND CAST(on_ts AS DATE) > CAST(off_ts AS DATE)
""")

DAILY_HOUSEHOLD_COEFFICIENT_SQL = _with(OUTAGE_LINES_CTE, """
SELECT CAST(off_ts AS DATE) AS day, household_id, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM clean GROUP BY ALL
""")

DAILY_REGION_COEFFICIENT_SQL = _with(OUTAGE_LINES_CTE, """
SELECT CAST(off_ts AS DATE) AS day, region, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM clean GROUP BY ALL
""")

HOUSEHOLD_OUTAGE_SUMMARY_SQL = _with(OUTAGE_LINES_CTE, """
SELECT CAST(year(off_ts) AS INTEGER) AS year, household_id, CAST(count(*) AS BIGINT) AS outage_count,
       CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient, CAST(sum(duration_s) AS BIGINT) AS total_seconds
FROM clean GROUP BY ALL
""")

COUNTER_ROW_KEYS_SQL = _with(CLICK_LINES_CTE + "," + OUTAGE_LINES_CTE, """
SELECT 'course_day' AS counter, strftime(ts, '%Y%m%d') || '_' || CAST(course_id AS VARCHAR) AS row_key,
       CAST(count(*) AS BIGINT) AS total_count, CAST(NULL AS DOUBLE) AS coefficient
FROM course_clicks GROUP BY 1, 2
UNION ALL
SELECT 'referrer_day', strftime(ts, '%Y%m%d') || '_' || referrer_host, CAST(count(*) AS BIGINT), NULL
FROM referred GROUP BY 1, 2
UNION ALL
SELECT 'household_year', strftime(off_ts, '%Y') || '_' || household_id, CAST(count(*) AS BIGINT), NULL
FROM clean GROUP BY 1, 2
UNION ALL
SELECT 'region_year', strftime(off_ts, '%Y') || '_' || region, CAST(count(*) AS BIGINT), NULL
FROM clean GROUP BY 1, 2
UNION ALL
SELECT 'household_day', strftime(off_ts, '%Y%m%d') || '_' || household_id, NULL,
       CAST(sum(units) AS BIGINT) / 1152000.0
FROM clean GROUP BY 1, 2
""")

ARCHIVE_RECORDS_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT entity_id, category, off_text, on_text, off_ts, on_ts, source_file FROM archive_records
""")

ARCHIVE_OUTAGES_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT entity_id, category, off_ts, on_ts, source_file FROM archive_outages
""")

DAILY_ARCHIVE_COEFFICIENT_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT CAST(off_ts AS DATE) AS day, entity_id, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM archive_outages GROUP BY ALL
""")

CATEGORY_FREQUENCY_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT category, CAST(count(*) AS BIGINT) AS row_count FROM archive_categories GROUP BY ALL
""")

FREQUENCY_RANKING_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, encode(category)) AS INTEGER) AS freq_rank,
       category, CAST(count(*) AS BIGINT) AS row_count
FROM archive_categories GROUP BY category
""")

# ---- the original 12-hour clock --------------------------------------------------------


def _fold(col: str) -> str:
    return f"CASE WHEN hour({col}) = 12 THEN {col} - INTERVAL 12 HOUR ELSE {col} END"


LEGACY_OUTAGES_CTE = OUTAGE_LINES_CTE + f""",
legacy_outages AS (
  SELECT msg_id, household_id, region, status, off_text, on_text,
         {_fold('off_ts')} AS off_ts, {_fold('on_ts')} AS on_ts
  FROM outages
),
legacy_clean AS (
  SELECT * FROM legacy_outages WHERE {DURATION_EXPR} >= 180 AND status <> 2
)
"""

EVENT_TIMES_LEGACY_SQL = _with(OUTAGE_LINES_CTE, f"""
SELECT msg_id, off_text, on_text, {_fold('off_ts')} AS off_ts, {_fold('on_ts')} AS on_ts FROM outage_fields
""")

FORWARD_INTERVALS_LEGACY_SQL = _with(LEGACY_OUTAGES_CTE, """
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM legacy_outages WHERE on_ts > off_ts
""")

SUSTAINED_OUTAGES_LEGACY_SQL = _with(LEGACY_OUTAGES_CTE, f"""
SELECT msg_id, household_id, region, off_ts, on_ts, status FROM legacy_outages WHERE {DURATION_EXPR} >= 180
""")

YEARLY_HOUSEHOLD_OUTAGES_LEGACY_SQL = _with(LEGACY_OUTAGES_CTE, """
SELECT CAST(year(off_ts) AS INTEGER) AS year, household_id, CAST(count(*) AS BIGINT) AS outage_count
FROM legacy_clean GROUP BY ALL
""")

YEARLY_REGION_OUTAGES_LEGACY_SQL = _with(LEGACY_OUTAGES_CTE, """
SELECT CAST(year(off_ts) AS INTEGER) AS year, region, CAST(count(*) AS BIGINT) AS outage_count
FROM legacy_clean GROUP BY ALL
""")

COMPACT_TIMES_LEGACY_SQL = _with(LEGACY_OUTAGES_CTE, """
SELECT msg_id, strftime(off_ts, '%Y%m%d%I%M%S') AS off_compact, strftime(on_ts, '%Y%m%d%I%M%S') AS on_compact
FROM legacy_clean
""")

SAME_DAY_COEFFICIENT_LEGACY_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, u AS units, u / 1152000.0 AS coefficient FROM (
  SELECT msg_id,
         CASE WHEN hour(off_ts) < 6 AND hour(on_ts) >= 22
              THEN 14 * (21600 - (hour(off_ts) * 3600 + minute(off_ts) * 60 + second(off_ts)))
                 + 14 * ((hour(on_ts) * 3600 + minute(on_ts) * 60 + second(on_ts)) - 79200)
              ELSE units END AS u
  FROM clean WHERE CAST(on_ts AS DATE) = CAST(off_ts AS DATE)
)
""")

OVERNIGHT_COEFFICIENT_LEGACY_SQL = _with(OUTAGE_LINES_CTE, """
SELECT msg_id, u AS units, u / 1152000.0 AS coefficient FROM (
  SELECT msg_id,
         units + CASE WHEN hour(off_ts) >= 22 AND hour(on_ts) BETWEEN 6 AND 21 THEN 302400 ELSE 0 END AS u
  FROM clean WHERE duration_s < 86400 AND CAST(on_ts AS DATE) > CAST(off_ts AS DATE)
)
""")

DAILY_CATEGORY_COEFFICIENT_SQL = _with(ARCHIVE_LINES_CTE, """
SELECT CAST(off_ts AS DATE) AS day, category, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM archive_outages GROUP BY ALL
""")

# ---- the original case table ------------------------------------------------------------
#
# The original coefficient as specified: whole days booked at 1,152,000 units,
# then one row of its case table on the second of day of the cut (a) and of
# the restoration (b).  Bands: night 00:00-06:00 [0, 21600), day 06:00-22:00
# [21600, 79200), late night 22:00-24:00 [79200, 86400).  "Same day" compares
# the day of the year only.  Reversed intervals get a value as well.


def _second_of_day(col: str) -> str:
    return f"(hour({col}) * 3600 + minute({col}) * 60 + second({col}))"


def _afternoon_fold(col: str) -> str:
    return f"CASE WHEN hour({col}) >= 12 THEN {col} - INTERVAL 12 HOUR ELSE {col} END"


def _case_table_units(relation: str, off: str = "off_ts", on: str = "on_ts") -> str:
    """SELECT *, units FROM `relation`, weighting [off, on) by the original case table."""
    return f"""
SELECT * EXCLUDE (_a, _b, _delta, _same, _k, _r), CAST(1152000 * _k + CASE
    WHEN _same OR (_k > 0 AND _b >= _a) THEN CASE
      WHEN _a < 21600 AND _b < 21600 THEN 14 * _r
      WHEN _a < 21600 AND _b < 79200 THEN 14 * (21600 - _a) + 13 * (_b - 21600)
      WHEN _a < 21600 THEN 14 * (21600 - _a) + 14 * (_b - 79200)
      WHEN _a < 79200 AND _b >= 21600 AND _b < 79200 THEN 13 * _r
      WHEN _a < 79200 THEN 13 * (79200 - _a) + 14 * (_b - 79200)
      ELSE 14 * _r END
    ELSE CASE
      WHEN _a < 21600 THEN 1152000 - 14 * (86400 - _r)
      WHEN _a < 79200 AND _b < 21600 THEN 13 * (79200 - _a) + 14 * (7200 + _b)
      WHEN _a < 79200 THEN 1152000 - 13 * (86400 - _r)
      WHEN _b < 21600 THEN 14 * (86400 - _a + _b)
      WHEN _b < 79200 THEN 14 * (129600 - _a) + 13 * (_b - 21600)
      ELSE 1152000 - 14 * (86400 - _r) END
  END AS BIGINT) AS units
FROM (
  SELECT *, _delta - 86400 * _k AS _r FROM (
    SELECT *, CASE WHEN _same OR _delta < 86400 THEN 0 ELSE _delta // 86400 END AS _k FROM (
      SELECT *, {_second_of_day(off)} AS _a, {_second_of_day(on)} AS _b,
             {_epoch(on)} - {_epoch(off)} AS _delta, dayofyear({off}) = dayofyear({on}) AS _same
      FROM {relation})))
"""


# Clean outages judged on the 12-hour clock; weights on every hour modulo 12,
# as the original stream read its own 12-hour stamps back.
LEGACY_STREAM_UNITS_CTE = LEGACY_OUTAGES_CTE + f""",
legacy_weighed AS (
  SELECT msg_id, household_id, off_ts, on_ts,
         {_afternoon_fold('off_ts')} AS off12, {_afternoon_fold('on_ts')} AS on12
  FROM legacy_clean
),
legacy_stream_units AS ({_case_table_units('legacy_weighed', 'off12', 'on12')})
"""

# Archive lines with both times valid, read on the 12-hour clock, reversed kept.
LEGACY_ARCHIVE_UNITS_CTE = ARCHIVE_LINES_CTE + f""",
legacy_archive AS (
  SELECT entity_id, category, {_fold('off_ts')} AS off_ts, {_fold('on_ts')} AS on_ts, source_file
  FROM archive_records WHERE off_ts IS NOT NULL AND on_ts IS NOT NULL
),
legacy_archive_units AS ({_case_table_units('legacy_archive')})
"""

DAILY_HOUSEHOLD_COEFFICIENT_LEGACY_SQL = _with(LEGACY_STREAM_UNITS_CTE, """
SELECT CAST(off_ts AS DATE) AS day, household_id, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM legacy_stream_units GROUP BY ALL
""")

DAILY_ARCHIVE_COEFFICIENT_LEGACY_SQL = _with(LEGACY_ARCHIVE_UNITS_CTE, """
SELECT CAST(off_ts AS DATE) AS day, entity_id, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM legacy_archive_units GROUP BY ALL
""")

OUTAGE_COEFFICIENTS_LEGACY_SQL = _with(LEGACY_STREAM_UNITS_CTE + "," + LEGACY_ARCHIVE_UNITS_CTE, """
SELECT 'stream' AS source, msg_id, household_id AS entity_id, off_ts, on_ts, units,
       units / 1152000.0 AS coefficient
FROM legacy_stream_units
UNION ALL
SELECT 'archive' AS source, CAST(NULL AS BIGINT) AS msg_id, entity_id, off_ts, on_ts, units,
       units / 1152000.0 AS coefficient
FROM legacy_archive_units
""")

# ---- repeated lines counted once ----------------------------------------------------------

DAILY_COURSE_CLICKS_DISTINCT_SQL = _with(CLICK_LINES_CTE, """
SELECT CAST(c.ts AS DATE) AS day, c.course_id, CAST(count(DISTINCT m.payload) AS BIGINT) AS click_count
FROM course_clicks c JOIN click_messages m USING (msg_id) GROUP BY ALL
""")

DAILY_ARCHIVE_COEFFICIENT_DISTINCT_SQL = _with(ARCHIVE_LINES_CTE.replace(
    "FROM outage_archive", "FROM (SELECT DISTINCT ON (line) line, source_file FROM outage_archive)"
), """
SELECT CAST(off_ts AS DATE) AS day, entity_id, CAST(sum(units) AS BIGINT) / 1152000.0 AS coefficient
FROM archive_outages GROUP BY ALL
""")

VISITOR_SESSIONS_SQL = _with(CLICK_LINES_CTE + """,
paused AS (
  SELECT *, date_diff('second', lag(ts) OVER w, ts) AS pause FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY ts, msg_id)
),
numbered AS (
  SELECT *, sum(CASE WHEN pause <= 1800 THEN 0 ELSE 1 END) OVER (PARTITION BY ip ORDER BY ts, msg_id) AS visit FROM paused
)
""", """
SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS click_count,
       count(DISTINCT course_id) FILTER (course_id <> 0) AS course_count,
       first(referrer ORDER BY ts, msg_id) AS entry_referrer
FROM numbered GROUP BY ip, visit
""")

_INTERRUPTIONS_CTE = """,
reached_{name} AS (
  SELECT *, max(on_ts) OVER (PARTITION BY {keys} ORDER BY off_ts, on_ts, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM clean
),
numbered_{name} AS (
  SELECT *, sum(CASE WHEN reach >= off_ts THEN 0 ELSE 1 END)
            OVER (PARTITION BY {keys} ORDER BY off_ts, on_ts, msg_id) AS nth FROM reached_{name}
),
{name} AS (
  SELECT {keys}, min(off_ts) AS off_ts, max(on_ts) AS on_ts, count(*) AS report_count
  FROM numbered_{name} GROUP BY {keys}, nth
)
"""

HOUSEHOLD_INTERRUPTIONS_SQL = _with(
    OUTAGE_LINES_CTE + _INTERRUPTIONS_CTE.format(name="interruptions", keys="household_id"), """
SELECT household_id, off_ts, on_ts, date_diff('second', off_ts, on_ts) AS duration_s, report_count FROM interruptions
""")

REGION_OUTAGE_LOAD_SQL = _with(
    OUTAGE_LINES_CTE + _INTERRUPTIONS_CTE.format(name="interruptions", keys="region, household_id") + """,
days AS (
  SELECT region, household_id, off_ts, on_ts,
         unnest(generate_series(date_trunc('day', off_ts)::TIMESTAMP, on_ts - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day
  FROM interruptions
),
pieces AS (
  SELECT region, household_id, day, greatest(off_ts, day) AS a, least(on_ts, day + INTERVAL 1 DAY) AS b FROM days
),
loads AS (
  SELECT p.region, p.day, p.a AS peak_ts, count(*) AS load
  FROM (SELECT DISTINCT region, day, a FROM pieces) p JOIN pieces q ON p.region = q.region AND p.day = q.day AND q.a <= p.a AND p.a < q.b
  GROUP BY ALL
),
peaks AS (
  SELECT region, day, max(load) AS peak_households, first(peak_ts ORDER BY load DESC, peak_ts) AS peak_ts FROM loads GROUP BY ALL
)
""", """
SELECT CAST(day AS DATE) AS day, region, count(DISTINCT household_id) AS household_count,
       CAST(sum(date_diff('second', a, b)) AS BIGINT) AS lost_seconds, any_value(peak_households) AS peak_households,
       any_value(peak_ts) AS peak_ts
FROM pieces JOIN peaks USING (region, day) GROUP BY day, region
""")

# A message's original batch: its place in its topic partition, 6,000 at a time.
ORIGINAL_BATCHES_CTE = """,
original_batches AS (
  SELECT msg_id, (kafka_offset - min(kafka_offset) OVER (PARTITION BY topic, kafka_partition)) // 6000 AS original_batch
  FROM outage_messages
)
"""

FIXED_POINT_LOSS_SQL = _with(OUTAGE_LINES_CTE + ORIGINAL_BATCHES_CTE + """,
per_batch AS (
  SELECT CAST(off_ts AS DATE) AS day, household_id, original_batch, sum(units) AS units
  FROM clean JOIN original_batches USING (msg_id) GROUP BY ALL
)
""", """
SELECT day, household_id, sum(units) / 1152000.0 AS coefficient, count(*) AS batch_count,
       CAST(sum(units * 10000 // 1152000) AS BIGINT) AS stored_total
FROM per_batch GROUP BY ALL
""")

FIXED_POINT_COUNTER_SQL = _with(LEGACY_STREAM_UNITS_CTE + ORIGINAL_BATCHES_CTE + """,
per_batch AS (
  SELECT CAST(off_ts AS DATE) AS day, household_id, original_batch, sum(units) AS units
  FROM legacy_stream_units JOIN original_batches USING (msg_id) GROUP BY ALL
)
""", """
SELECT day, household_id, CAST(sum(sign(units) * ((abs(units) * 5) // 576)) AS BIGINT) AS scaled,
       CAST(sum(sign(units) * ((abs(units) * 5) // 576)) AS BIGINT) / 10000.0 AS coefficient
FROM per_batch GROUP BY ALL
""")

_AUDIENCES_CTE = """,
seen AS (SELECT DISTINCT ip, course_id FROM course_clicks),
arrived AS (SELECT DISTINCT ip, referrer_host FROM referred)
"""

RELATED_COURSES_SQL = _with(CLICK_LINES_CTE + _AUDIENCES_CTE, """
SELECT course_id, CAST(course_rank AS INTEGER) AS course_rank, related_course_id, shared_visitors
FROM (
  SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY shared_visitors DESC, related_course_id) AS course_rank
  FROM (SELECT a.course_id, b.course_id AS related_course_id, count(*) AS shared_visitors
        FROM seen a JOIN seen b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY ALL)
) WHERE course_rank <= 10
""")

REFERRER_AUDIENCE_OVERLAP_SQL = _with(CLICK_LINES_CTE + _AUDIENCES_CTE, """
SELECT a.referrer_host, b.referrer_host AS other_host,
       any_value(v.visitor_count) AS visitor_count, count(*) AS shared_visitors
FROM arrived a JOIN arrived b ON a.ip = b.ip
JOIN (SELECT referrer_host, count(*) AS visitor_count FROM arrived GROUP BY ALL) v ON v.referrer_host = a.referrer_host
GROUP BY 1, 2
""")

CLICK_DAY_COMPLETENESS_SQL = _with(CLICK_LINES_CTE, """
SELECT day, days_late, click_count, CAST(sum(click_count) OVER upto AS BIGINT) AS total_so_far,
       sum(click_count) OVER upto / sum(click_count) OVER (PARTITION BY day) AS share_so_far
FROM (SELECT CAST(ts AS DATE) AS day, CAST(date_diff('day', CAST(ts AS DATE), CAST(arrival_ts AS DATE)) AS INTEGER) AS days_late,
             count(*) AS click_count FROM course_clicks GROUP BY ALL)
WINDOW upto AS (PARTITION BY day ORDER BY days_late ROWS UNBOUNDED PRECEDING)
""")
