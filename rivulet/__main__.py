"""Command line: run a bounded job over a folder of tables and write its result.

    python -m rivulet list
    python -m rivulet run word_count --tables /data/tables --out /data/results/word_count

Under ``spark-submit`` the session comes from the submit settings; otherwise a local
session is started. Results are written as parquet to ``--out``, which must not exist.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import amounts, hits, reports, speed, text, timers, topics

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "word_count": text.word_count,
    "whitespace_tokens": text.whitespace_token_rows,
    "word_tokens": text.word_token_rows,
    "word_count_alnum": text.word_count_alnum,
    "running_word_count": text.running_word_count,
    "text_length": text.text_length,
    "upper_prefix": text.upper_prefix_lines,
    "global_running_sum": amounts.global_running_sum,
    "user_running_total": amounts.user_running_total,
    "user_amount_totals": amounts.amount_totals,
    "user_running_reduce": amounts.user_running_reduce,
    "speed_window_average": speed.speed_window_average,
    "speed_alerts": speed.speed_alerts,
    "speed_running_max": speed.speed_running_max,
    "vehicle_max_speed": speed.vehicle_max_speed,
    "speed_session_average": speed.speed_session_average,
    "speed_alert_window_counts": speed.speed_alert_window_counts,
    "tumbling_window_sum": hits.tumbling_window_sum,
    "session_totals": hits.session_totals,
    "window_custom_reduce": hits.window_custom_reduce,
    "delayed_followups": timers.delayed_followups,
    "topic_word_count": topics.topic_word_count,
    "user_running_max": amounts.user_running_max,
    "speed_window_braking": speed.speed_window_braking,
    "fleet_daily_report": reports.fleet_daily_report,
    "speeding_incidents": reports.speeding_incidents,
    "topic_trending_words": reports.topic_trending_words,
    "user_activity_report": reports.user_activity_report,
    "fleet_peak_traffic": reports.fleet_peak_traffic,
    "user_retention": reports.user_retention,
    "next_word_suggestions": text.next_word_suggestions,
    "file_keywords": text.file_keywords,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="result folder (parquet), must not exist")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    spark = SparkSession.builder.appName(f"rivulet {args.job}").getOrCreate()
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
