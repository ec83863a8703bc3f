"""Physical plans of the built-in batch jobs: no Python in the plan, no single-partition
exchange over the rows, and scans that read only the needed columns."""

from __future__ import annotations

import pytest

from rivulet.plans import amounts, hits, speed, text, timers, topics

JVM_ONLY = [
    text.word_count, text.whitespace_token_rows, text.word_token_rows, text.word_count_alnum,
    text.running_word_count, text.text_length, amounts.global_running_sum,
    amounts.user_running_total, speed.speed_window_average, speed.speed_alerts,
    speed.speed_running_max, speed.vehicle_max_speed, speed.speed_session_average,
    speed.speed_alert_window_counts, hits.tumbling_window_sum, hits.session_totals,
    timers.delayed_followups, topics.topic_word_count,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_builtin_jobs_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                 "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_rows_never_meet_in_one_partition(spark, sf001, job):
    lines = _plan(job(spark, sf001)).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a table of per-segment totals may be gathered.
            assert "_seg" in lines[i + 1]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(speed.vehicle_max_speed(spark, sf001))
    assert "ReadSchema: struct<vehicle_id:string,speed:double>" in plan
    plan = _plan(amounts.global_running_sum(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,amount:int>" in plan


def test_alert_window_counts_push_the_threshold_into_the_scan(spark, sf001):
    plan = _plan(speed.speed_alert_window_counts(spark, sf001))
    assert "GreaterThan(speed,100.0)" in plan
