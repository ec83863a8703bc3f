"""Every batch job equals its reference SQL (run in DuckDB) on the sf0.01 tables and on
the odd tables, which hold nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rivulet.plans import amounts, hits, reports, speed, text, timers, topics
from tests.conftest import assert_same

JOBS = [
    (text.word_count_table, text.WORD_COUNT_SQL),
    (text.whitespace_token_rows, text.WHITESPACE_TOKENS_SQL),
    (text.word_token_rows, text.WORD_TOKENS_SQL),
    (text.word_count_alnum_table, text.WORD_COUNT_ALNUM_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.text_file_word_count, text.TEXT_FILE_WORD_COUNT_SQL),
    (text.text_length, text.TEXT_LENGTH_SQL),
    (text.upper_prefix_filter, text.UPPER_PREFIX_FILTER_SQL),
    (amounts.global_running_sum, amounts.GLOBAL_RUNNING_SUM_SQL),
    (amounts.user_running_total, amounts.USER_RUNNING_TOTAL_SQL),
    (amounts.user_amount_totals, amounts.USER_AMOUNT_TOTALS_SQL),
    (amounts.user_running_reduce, amounts.USER_RUNNING_REDUCE_SQL),
    (speed.speed_window_average, speed.SPEED_WINDOW_AVERAGE_SQL),
    (speed.speed_alerts, speed.SPEED_ALERTS_SQL),
    (speed.speed_running_max, speed.SPEED_RUNNING_MAX_SQL),
    (speed.vehicle_max_speed, speed.VEHICLE_MAX_SPEED_SQL),
    (speed.speed_session_average, speed.SPEED_SESSION_AVERAGE_SQL),
    (speed.speed_alert_window_counts, speed.SPEED_ALERT_WINDOW_COUNTS_SQL),
    (hits.tumbling_window_sum, hits.TUMBLING_WINDOW_SUM_SQL),
    (hits.session_totals, hits.SESSION_TOTALS_SQL),
    (timers.delayed_followups, timers.DELAYED_FOLLOWUPS_SQL),
    (topics.topic_word_count, topics.TOPIC_WORD_COUNT_SQL),
    (amounts.user_running_max, amounts.USER_RUNNING_MAX_SQL),
    (speed.speed_window_braking, speed.SPEED_WINDOW_BRAKING_SQL),
    (reports.fleet_daily_report, reports.FLEET_DAILY_REPORT_SQL),
    (reports.speeding_incidents, reports.SPEEDING_INCIDENTS_SQL),
    (reports.topic_trending_words, reports.TOPIC_TRENDING_WORDS_SQL),
    (reports.user_activity_report, reports.USER_ACTIVITY_REPORT_SQL),
    (reports.fleet_peak_traffic, reports.FLEET_PEAK_TRAFFIC_SQL),
    (reports.user_retention, reports.USER_RETENTION_SQL),
    (text.next_word_suggestions, text.NEXT_WORD_SUGGESTIONS_SQL),
    (text.file_keywords, text.FILE_KEYWORDS_SQL),
    (amounts.pseudonymous_amounts, amounts.PSEUDONYMOUS_AMOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_equals_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
