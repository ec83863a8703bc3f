"""The command line runs a job and writes its result."""

from __future__ import annotations

from rivulet.__main__ import main
from rivulet.plans.speed import speed_alerts
from tests.conftest import spark_rows


def test_run_writes_the_job_result(spark, sf001, scratch):
    out = f"{scratch}/alerts"
    assert main(["run", "speed_alerts", "--tables", sf001, "--out", out]) == 0
    assert spark_rows(spark.read.parquet(out)) == spark_rows(speed_alerts(spark, sf001))


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert "word_count" in names and "speed_session_average" in names
