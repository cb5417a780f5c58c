"""Every batch query against its reference SQL on the regular and the odd tables."""

from __future__ import annotations

import pytest

from gridpulse.plans import batch, batch_sql
from tests.support import assert_same_rows, duck

CASES = {
    "daily_course_clicks": batch_sql.DAILY_COURSE_CLICKS_SQL,
    "daily_referrer_clicks": batch_sql.DAILY_REFERRER_CLICKS_SQL,
    "course_referrer_daily_clicks": batch_sql.COURSE_REFERRER_DAILY_CLICKS_SQL,
    "course_clicks": batch_sql.COURSE_CLICKS_SQL,
    "referrer_hosts": batch_sql.REFERRER_HOSTS_SQL,
    "referred_clicks": batch_sql.REFERRED_CLICKS_SQL,
    "click_request_paths": batch_sql.CLICK_REQUEST_PATHS_SQL,
    "click_log_typed": batch_sql.CLICK_LOG_TYPED_SQL,
    "message_payloads": batch_sql.MESSAGE_PAYLOADS_SQL,
    "split_fields": batch_sql.SPLIT_FIELDS_SQL,
    "outage_events": batch_sql.OUTAGE_EVENTS_SQL,
    "forward_intervals": batch_sql.FORWARD_INTERVALS_SQL,
    "sustained_outages": batch_sql.SUSTAINED_OUTAGES_SQL,
    "valid_status_outages": batch_sql.VALID_STATUS_OUTAGES_SQL,
    "outage_durations": batch_sql.OUTAGE_DURATIONS_SQL,
    "event_times": batch_sql.EVENT_TIMES_SQL,
    "compact_times": batch_sql.COMPACT_TIMES_SQL,
    "outage_log_clean": batch_sql.OUTAGE_LOG_CLEAN_SQL,
    "yearly_household_outages": batch_sql.YEARLY_HOUSEHOLD_OUTAGES_SQL,
    "yearly_region_outages": batch_sql.YEARLY_REGION_OUTAGES_SQL,
    "outage_coefficients": batch_sql.OUTAGE_COEFFICIENTS_SQL,
    "same_day_coefficient": batch_sql.SAME_DAY_COEFFICIENT_SQL,
    "overnight_coefficient": batch_sql.OVERNIGHT_COEFFICIENT_SQL,
    "daily_household_coefficient": batch_sql.DAILY_HOUSEHOLD_COEFFICIENT_SQL,
    "daily_region_coefficient": batch_sql.DAILY_REGION_COEFFICIENT_SQL,
    "household_outage_summary": batch_sql.HOUSEHOLD_OUTAGE_SUMMARY_SQL,
    "counter_row_keys": batch_sql.COUNTER_ROW_KEYS_SQL,
    "archive_records": batch_sql.ARCHIVE_RECORDS_SQL,
    "archive_outages": batch_sql.ARCHIVE_OUTAGES_SQL,
    "daily_archive_coefficient": batch_sql.DAILY_ARCHIVE_COEFFICIENT_SQL,
    "category_frequency": batch_sql.CATEGORY_FREQUENCY_SQL,
    "frequency_ranking": batch_sql.FREQUENCY_RANKING_SQL,
    "daily_category_coefficient": batch_sql.DAILY_CATEGORY_COEFFICIENT_SQL,
    "event_times_legacy": batch_sql.EVENT_TIMES_LEGACY_SQL,
    "forward_intervals_legacy": batch_sql.FORWARD_INTERVALS_LEGACY_SQL,
    "sustained_outages_legacy": batch_sql.SUSTAINED_OUTAGES_LEGACY_SQL,
    "yearly_household_outages_legacy": batch_sql.YEARLY_HOUSEHOLD_OUTAGES_LEGACY_SQL,
    "yearly_region_outages_legacy": batch_sql.YEARLY_REGION_OUTAGES_LEGACY_SQL,
    "compact_times_legacy": batch_sql.COMPACT_TIMES_LEGACY_SQL,
    "same_day_coefficient_legacy": batch_sql.SAME_DAY_COEFFICIENT_LEGACY_SQL,
    "overnight_coefficient_legacy": batch_sql.OVERNIGHT_COEFFICIENT_LEGACY_SQL,
    "daily_household_coefficient_legacy": batch_sql.DAILY_HOUSEHOLD_COEFFICIENT_LEGACY_SQL,
    "daily_archive_coefficient_legacy": batch_sql.DAILY_ARCHIVE_COEFFICIENT_LEGACY_SQL,
    "outage_coefficients_legacy": batch_sql.OUTAGE_COEFFICIENTS_LEGACY_SQL,
    "daily_course_clicks_distinct": batch_sql.DAILY_COURSE_CLICKS_DISTINCT_SQL,
    "daily_archive_coefficient_distinct": batch_sql.DAILY_ARCHIVE_COEFFICIENT_DISTINCT_SQL,
    "visitor_sessions": batch_sql.VISITOR_SESSIONS_SQL,
    "household_interruptions": batch_sql.HOUSEHOLD_INTERRUPTIONS_SQL,
    "region_outage_load": batch_sql.REGION_OUTAGE_LOAD_SQL,
    "fixed_point_loss": batch_sql.FIXED_POINT_LOSS_SQL,
    "related_courses": batch_sql.RELATED_COURSES_SQL,
    "referrer_audience_overlap": batch_sql.REFERRER_AUDIENCE_OVERLAP_SQL,
    "click_day_completeness": batch_sql.CLICK_DAY_COMPLETENESS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_query_matches_reference_sql(spark, request, name, tables):
    base = request.getfixturevalue(tables)
    df = getattr(batch, name)(spark, base)
    n = assert_same_rows(df, duck(base), CASES[name])
    assert n > 0


@pytest.mark.parametrize("name", ["click_log_rejects", "outage_log_rejects"])
def test_rejects_partition_the_table(spark, odd_dir, name):
    """Rejected messages are exactly the ones the accepted table lacks."""
    sql = {"click_log_rejects": batch_sql.CLICK_LOG_REJECTS_SQL,
           "outage_log_rejects": batch_sql.OUTAGE_LOG_REJECTS_SQL}[name]
    df = getattr(batch, name)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), sql, ["msg_id", "payload"])
    assert df.where("reason is null").count() == 0
