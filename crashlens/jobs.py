"""Run any crashlens job from the command line and store its result.

Examples::

    python -m crashlens.jobs top_cities_report --tables hdfs:///data/accidents \\
        --jdbc-url jdbc:mysql://db:3306/reports --jdbc-user reporter \\
        --jdbc-password-env REPORTS_PASSWORD

    python -m crashlens.jobs clean_accidents --tables s3a://bucket/raw --output s3a://bucket/clean

    python -m crashlens.jobs live_severity_counts --tables s3a://bucket/raw --follow \\
        --source-option kafka.bootstrap.servers=broker:9092 --source-option subscribe=accidents \\
        --sink-format kafka --sink-option kafka.bootstrap.servers=broker:9092 --sink-option topic=counts

Connection settings always come from the caller: the password is read from
the environment variable named by ``--jdbc-password-env``, never from the
command line or the code. Report jobs overwrite their report table; each has
a default table name (``REPORT_TABLES``) that ``--jdbc-table`` overrides.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import (
    breakdowns,
    combinations,
    current_counts,
    estimates,
    exports,
    factors,
    feed,
    file_reports,
    followups,
    forecasts,
    hotspots,
    models,
    quality,
    reports,
    revisions,
    safety,
    streets,
    stretches,
    trend_changes,
    trends,
    weather,
)
from crashlens.session import build_session, stable_checkpoint
from crashlens.sources.readers import stream_topic
from crashlens.sources.sinks import publish_events, write_csv, write_jdbc, write_partitioned
from crashlens.sources.tables import read_accidents, read_csv_lines, read_feed
from crashlens.streaming import live
from crashlens.streaming.decode import rejected_messages

Job = Callable[[SparkSession, str], DataFrame]

# Every job: name -> (spark, tables_dir) function.
JOBS: dict[str, Job] = {
    fn.__name__: fn
    for module in (reports, breakdowns, trends, quality, exports, feed, estimates, models, factors, revisions, safety,
                   combinations, current_counts, file_reports, followups, forecasts,
                   hotspots, streets, stretches, trend_changes, weather)
    for fn in vars(module).values()
    if callable(fn)
    and getattr(fn, "__module__", "") == module.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
}

# Report tables the dashboard reads, overwritten on every run.
REPORT_TABLES = {
    "top_cities_report": "city_distribution_table",
    "top_streets_report": "street_table",
    "top_weather_report": "weather_condition_table",
    "hourly_report": "start_hour_table",
    "day_night_report": "day_night_table",
    "severity_share_report": "severity_table",
    "severity_share_from_lines": "severity_table",
    "city_severity_share_report": "city_severity_table",
}


LIVE_JOBS = {name for name, fn in JOBS.items() if "checkpoint" in inspect.signature(fn).parameters}

# Running counts that can be sent on from the event topic, changed counts at each trigger.
TOPIC_COUNTS = {
    "live_severity_counts": lambda s: live.running_counts(s, ["City", "Severity"]),
    "live_city_totals": lambda s: live.running_counts(s, "City"),
    "live_severity_share": lambda s: live.running_counts(s, "Severity"),
    "live_severity_counts_dedup": lambda s: live.distinct_message_counts(s, ["City", "Severity"]),
    "hourly_window_city_counts": lambda s: live.windowed_counts(s, "1 hour"),
    "sliding_window_city_counts": lambda s: live.windowed_counts(s, "24 hours", "1 hour"),
}

# What a job sets aside; live jobs set aside the messages they cannot decode.
QUARANTINES: dict[str, Job] = {
    "accident_validation": lambda s, d: quality.validation_failures_of(read_accidents(s, d)),
    "load_accident_csv": lambda s, d: exports.malformed_lines_of(read_csv_lines(s, d)),
}


def _options(pairs: list[str] | None) -> dict[str, str]:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _jdbc_properties(args) -> dict[str, str]:
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    if args.jdbc_driver:
        props["driver"] = args.jdbc_driver
    return props


def _store(df: DataFrame, args, job: str) -> None:
    if args.jdbc_url:
        table = args.jdbc_table or REPORT_TABLES.get(job, job)
        write_jdbc(df, args.jdbc_url, table, _jdbc_properties(args))
    if args.output:
        if args.format == "csv":
            write_csv(df, args.output)
        elif job == "accidents_partitioned_store":
            write_partitioned(df, args.output, ["State", "start_year"])
        else:
            df.write.mode("overwrite").format(args.format).save(args.output)


def _source(args) -> str:
    """What a live job reads, to tell its checkpoint from those of other streams."""
    return "\n".join(sorted(args.source_option)) if args.source_option else args.tables


def _report_on_files(spark: SparkSession, args) -> None:
    """All reports on exported files under ``--output``, and each in a database table of its own."""
    df = JOBS[args.job](spark, args.tables, args.output)
    if args.jdbc_url:
        for report in file_reports.REPORTS:
            table = f"{args.jdbc_table or 'file_report'}_{report}"
            write_jdbc(df.where(df.report == report).drop("report"), args.jdbc_url, table, _jdbc_properties(args))
    if not args.jdbc_url and not args.output:
        df.show(args.show, truncate=False)


def _run_batch(spark: SparkSession, args) -> None:
    job = args.job
    if job == "reports_from_csv_files":
        _report_on_files(spark, args)
        return
    if job == "publish_accident_events":
        publish_events(JOBS[job](spark, args.tables), args.topic, _options(args.sink_option), args.sink_format)
        return
    if job in LIVE_JOBS:
        places = {"checkpoint": args.checkpoint or stable_checkpoint(spark, job, _source(args), args.output)}
        if job == "feed_archive":
            places["table_dir"] = args.output
        df = JOBS[job](spark, args.tables, **places)
    else:
        df = JOBS[job](spark, args.tables)
    if job != "feed_archive":
        _store(df, args, job)
    if args.quarantine:
        rejected = QUARANTINES.get(job, lambda s, d: rejected_messages(read_feed(s, d)))
        rejected(spark, args.tables).write.mode("overwrite").parquet(args.quarantine)
    if not args.jdbc_url and not args.output:
        df.show(args.show, truncate=False)


def _run_follow(spark: SparkSession, args) -> None:
    """Keep a live job up to date with the stream until it is stopped.

    Every ``--every`` seconds the job takes up the messages that have arrived
    since, and the new snapshot replaces the stored one, so a leaderboard is
    ranked anew each time. ``--rounds`` ends it after so many snapshots. The
    stream is the ``accident_feed`` table under ``--tables``, whose folder may grow, or the event topic when
    ``--source-option`` is given (then only for the archive and running counts).
    """
    if not args.source_option:
        done = 0
        while not args.rounds or done < args.rounds:
            if done:
                time.sleep(args.every)
            _run_batch(spark, args)
            done += 1
        return
    options = _options(args.source_option)
    if args.max_per_trigger:
        options.setdefault("maxOffsetsPerTrigger", str(args.max_per_trigger))
    stream = stream_topic(spark, options, args.source_format)
    checkpoint = args.checkpoint or stable_checkpoint(spark, args.job, _source(args), args.output)
    if args.job == "feed_archive":
        queries = [live.start_archive(stream, args.output, checkpoint, available_now=False)]
    else:
        sink = live.Sink(args.sink_format, _options(args.sink_option))
        queries = [live.start_query(TOPIC_COUNTS[args.job](stream), checkpoint, "update", sink, available_now=False)]
    if args.quarantine:
        queries.append(live.start_quarantine(stream, args.quarantine, checkpoint + "-quarantine", available_now=False))
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="crashlens.jobs", description="Run a crashlens job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--tables", required=True, help="folder holding accidents, accident_feed, accident_csv_lines")
    p.add_argument("--master", default=None)
    p.add_argument("--conf", action="append", help="extra Spark setting key=value")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    p.add_argument("--jdbc-driver")
    p.add_argument("--output", help="folder to overwrite with the result")
    p.add_argument("--format", help="format of --output (default: csv for clean_accidents, else parquet)")
    p.add_argument("--quarantine", help="folder for rejected rows, lines or messages")
    p.add_argument("--follow", action="store_true", help="keep a live job running on the stream")
    p.add_argument("--checkpoint", help="checkpoint folder of a live job (default: under spark.checkpoint.dir)")
    p.add_argument("--source-format", default="kafka")
    p.add_argument(
        "--max-per-trigger",
        type=int,
        help="bound each micro-batch: topic offsets (Kafka) or new files (table folder)",
    )
    p.add_argument("--source-option", action="append", help="event topic option key=value")
    p.add_argument("--sink-format", help="where events or changed counts go, such as kafka")
    p.add_argument("--every", type=float, default=60, help="seconds between the snapshots of a followed table")
    p.add_argument("--rounds", type=int, help="stop following after so many snapshots")
    p.add_argument("--sink-option", action="append", help="sink or topic option key=value")
    p.add_argument("--topic", default="accidents")
    p.add_argument("--show", type=int, default=20)
    args = p.parse_args(argv)
    args.format = args.format or ("csv" if args.job == "clean_accidents" else "parquet")
    live_job = args.job in LIVE_JOBS
    if args.quarantine and not live_job and args.job not in QUARANTINES:
        p.error(f"{args.job} sets nothing aside; leave out --quarantine")
    if args.follow and not live_job:
        p.error(f"{args.job} is not a live job")
    if args.job == "feed_archive" and not args.output:
        p.error("feed_archive needs --output, the table to append to")
    if args.follow and args.source_option and args.job not in {*TOPIC_COUNTS, "feed_archive"}:
        p.error(f"{args.job} follows a table: archive the topic and leave out --source-option")
    sends = args.job == "publish_accident_events" or (args.follow and args.source_option and args.job != "feed_archive")
    if sends and not args.sink_format:
        p.error(f"{args.job} needs --sink-format, such as kafka")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session(f"crashlens-{args.job}", args.master, _options(args.conf))
    if args.follow:
        _run_follow(spark, args)
    else:
        _run_batch(spark, args)


if __name__ == "__main__":
    main()
