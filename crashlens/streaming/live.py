"""Live aggregates over the accident event stream.

Every live job is a Structured Streaming query: read the topic, decode each
message, aggregate with Spark's state store and checkpoint offsets and state
together, so a restart resumes exactly where the last committed micro-batch
ended, neither losing nor double counting a message.

Running totals never expire (every message counts however late it is), so
the aggregation state grows with the number of keys (cities x levels,
windows x cities), not with the number of messages. For large key sets,
run the session with the RocksDB state store provider.

Each aggregate is written in ``complete`` mode to a caller-chosen sink, which
receives the full snapshot on every trigger. The final snapshot can also be
read back from the checkpoint itself with Spark's state data source, as a
distributed table, without collecting anything on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import as_instant, as_wall_clock, wall_micros
from crashlens.operators import keep_keys, key_order, share_of_total, stack_offsets
from crashlens.session import new_checkpoint
from crashlens.sources.tables import is_directory
from crashlens.streaming.decode import accepted_events, rejected_messages

HOUR_MICROS = 3_600_000_000

# -- sinks and runs ---------------------------------------------------------


@dataclass
class Sink:
    """Where a streaming query writes: a format with options (``noop`` discards)."""

    format: str = "noop"
    options: dict = field(default_factory=dict)
    partition_by: tuple = ()


def start_query(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "complete",
    sink: Sink | None = None,
    available_now: bool = True,
    name: str | None = None,
):
    """Start ``df`` as a streaming query with its checkpoint.

    ``available_now`` processes everything available in as many micro-batches
    as the source needs, then stops; otherwise the query keeps running with
    the default trigger. A new query has as many state partitions as
    ``spark.sql.shuffle.partitions`` says; the checkpoint keeps that number,
    so size it for the state to come.
    """
    sink = sink or Sink()
    writer = (
        df.writeStream.outputMode(output_mode)
        .format(sink.format)
        .options(**sink.options)
        .option("checkpointLocation", checkpoint)
    )
    if sink.partition_by:
        writer = writer.partitionBy(*sink.partition_by)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "complete",
    sink: Sink | None = None,
) -> None:
    """Run ``df`` over everything the source holds now, then stop; errors propagate."""
    query = start_query(df, checkpoint, output_mode, sink, available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _state_operator(spark: SparkSession, checkpoint: str, operator: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    ids = [r.operatorId for r in meta.where(F.col("operatorName") == operator).select("operatorId").collect()]
    if not ids:
        raise ValueError(f"no {operator} state in {checkpoint}")
    return max(ids)


def state_batches(spark: SparkSession, checkpoint: str) -> tuple[int, int]:
    """The first and the last batch whose state ``checkpoint`` still holds."""
    return tuple(spark.read.format("state-metadata").load(checkpoint).agg(F.min("minBatchId"), F.max("maxBatchId")).first())


def read_state(spark: SparkSession, checkpoint: str, operator: str = "stateStoreSave", batch: int | None = None) -> DataFrame:
    """The state of a stateful operator after ``batch``, or the latest, as a table of ``key.*`` and ``value.*``.

    The state lives in the checkpoint's state store files and is read by the
    executors, partition by partition.
    """
    op = _state_operator(spark, checkpoint, operator)
    reader = spark.read.format("statestore").option("operatorId", op)
    state = (reader if batch is None else reader.option("batchId", batch)).load(checkpoint)
    value_fields = state.schema["value"].dataType.fieldNames() if state.schema["value"].dataType else []
    cols = [F.col("key." + k) for k in state.schema["key"].dataType.fieldNames()]
    cols += [F.col("value." + v) for v in value_fields]
    return state.select(*cols)


# -- live aggregates (streaming DataFrames) ----------------------------------


def running_counts(feed: DataFrame, keys) -> DataFrame:
    """All-time count of accepted messages per key; rejected messages do not count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return accepted_events(feed).groupBy(*keys).agg(F.count(F.lit(1)).alias("Count"))


def distinct_message_counts(feed: DataFrame, keys) -> DataFrame:
    """Counts per key with byte-identical messages counted once.

    The set of seen messages is kept in the state store, keyed by a SHA-256
    digest of the message bytes (32 bytes per distinct message), so repeats
    are recognised however far apart they arrive.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    digest = F.unhex(F.sha2(F.col("value"), 256))
    unique = accepted_events(feed).withColumn("_digest", digest).dropDuplicates(["_digest"])
    return unique.groupBy(*keys).agg(F.count(F.lit(1)).alias("Count"))


def observed_levels(feed: DataFrame) -> DataFrame:
    """The distinct severity levels seen, NULL included."""
    return accepted_events(feed).select("Severity").dropDuplicates(["Severity"])


def windowed_counts(feed: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Accepted messages per event-time window and City; no message is dropped for lateness."""
    timed = accepted_events(feed).where(F.col("Timestamp").isNotNull())
    w = F.window("Timestamp", length, slide) if slide else F.window("Timestamp", length)
    return timed.groupBy(w.alias("window"), "City").agg(F.count(F.lit(1)).alias("Count"))


def prompt_messages(feed: DataFrame, delay_minutes: int = 60) -> DataFrame:
    """Messages whose event time lies at most ``delay_minutes`` behind the stream.

    The time at which the broker stored a message says how far the stream had
    come, so the choice is the same however messages are batched. Messages
    that cannot be decoded or have no event time are left out.
    """
    timed = accepted_events(feed).where(F.col("Timestamp").isNotNull())
    return timed.where(wall_micros("broker_time") - wall_micros("Timestamp") <= F.lit(delay_minutes * 60_000_000))


# -- snapshots --------------------------------------------------------------


def _snapshot(
    spark: SparkSession, stream: DataFrame, name: str, checkpoint: str | None = None, mode: str = "complete",
    operator: str = "stateStoreSave",
) -> DataFrame:
    """The state after all messages there are now; a ``checkpoint`` used before resumes where it stopped."""
    checkpoint = checkpoint or new_checkpoint(spark, name)
    run_to_end(stream, checkpoint, mode)
    return read_state(spark, checkpoint, operator)


def severity_counts_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final (City, Severity, Count) after every message of ``feed``."""
    state = _snapshot(spark, running_counts(feed, ["City", "Severity"]), "live_severity_counts", checkpoint)
    return state.select("City", "Severity", F.col("Count").cast("bigint"))


def city_totals_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final (City, Count) after every message."""
    state = _snapshot(spark, running_counts(feed, "City"), "live_city_totals", checkpoint)
    return state.select("City", F.col("Count").cast("bigint"))


def severity_share_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final (Severity, Count, share) after every message."""
    state = _snapshot(spark, running_counts(feed, "Severity"), "live_severity_share", checkpoint)
    return share_of_total(state.select("Severity", F.col("Count").cast("bigint")), "Count")


def dedup_counts_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final (City, Severity, Count) with byte-identical messages counted once."""
    state = _snapshot(spark, distinct_message_counts(feed, ["City", "Severity"]), "live_dedup_counts", checkpoint)
    return state.select("City", "Severity", F.col("Count").cast("bigint"))


def daily_totals_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final (day, City, Count): messages by the day on which the broker stored them."""
    dated = accepted_events(feed).select(F.to_date("broker_time").alias("day"), "City")
    counts = dated.groupBy("day", "City").agg(F.count(F.lit(1)).alias("Count"))
    return _snapshot(spark, counts, "live_leaderboard_by_day", checkpoint).select("day", "City", F.col("Count").cast("bigint"))


def levels_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Severity levels seen, ascending with NULL first."""
    state = _snapshot(spark, observed_levels(feed), "live_severity_levels", checkpoint, "append", "dedupe")
    return state.select("Severity").orderBy(F.asc_nulls_first("Severity"))


def _windows_out(state: DataFrame) -> DataFrame:
    return state.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "City",
        F.col("Count").cast("bigint"),
    )


def hourly_windows_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Final counts per one-hour event-time window and City."""
    return _windows_out(_snapshot(spark, windowed_counts(feed, "1 hour"), "live_hourly_windows", checkpoint))


def sliding_windows_snapshot(
    spark: SparkSession, feed: DataFrame, checkpoint: str | None = None, hours: int = 24
) -> DataFrame:
    """Final counts per window of ``hours`` hours sliding by one hour, and City.

    The stream keeps one count per hour and City. An hour's count enters the
    windows with the first one that reaches it and leaves them with the hour
    after. A sum over these changes in order of time gives each window's count,
    so only the changes are sent between tasks. Each month of window starts is
    summed by itself, which spreads a busy city over many tasks.
    """
    hourly = hourly_windows_snapshot(spark, feed, checkpoint)
    start, hour = F.col("window_start"), F.make_dt_interval(hours=F.lit(1))
    first = start - F.make_dt_interval(hours=F.lit(hours - 1))
    months = F.sequence(F.trunc(F.to_date(first), "month"), F.trunc(F.to_date(start), "month"), F.make_ym_interval(months=F.lit(1)))
    parts = hourly.withColumn("month", F.explode(months))
    enters = F.greatest(first, F.col("month").cast("timestamp_ntz"))
    leaves = F.least(start + hour, F.add_months("month", 1).cast("timestamp_ntz"))
    changes = parts.select("City", "month", F.stack(F.lit(2), enters, F.col("Count"), leaves, -F.col("Count")).alias("window_start", "change"))
    in_order = Window.partitionBy("City", "month").orderBy("window_start")
    counts = changes.select("City", "window_start", F.sum("change").over(in_order).alias("Count"), F.lead("window_start").over(in_order).alias("changed"))
    counts = counts.where("Count > 0 AND changed > window_start")
    counts = counts.withColumn("window_start", F.explode(F.sequence(start, F.col("changed") - hour, hour)))
    return counts.select("window_start", (start + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"), "City", "Count")


def late_tolerant_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Hourly window counts of the messages at most an hour behind the stream."""
    counts = prompt_messages(feed).groupBy(F.window("Timestamp", "1 hour").alias("window"), "City")
    counts = counts.agg(F.count(F.lit(1)).alias("Count"))
    return _windows_out(_snapshot(spark, counts, "live_late_tolerant", checkpoint))


def city_severity_windows(feed: DataFrame, slack: str = "1 day") -> DataFrame:
    """Hourly counts per City and Severity of the messages at most an hour behind the stream, each hour once it can't change.

    The watermark follows the time at which messages were stored, so a single
    time stamp in the far future closes nothing. ``slack`` is how far messages
    may be out of order. Counts of such future messages come apart, by the hour in which they were stored.
    """
    prompt = prompt_messages(feed).withColumn("seen", as_instant(F.least("Timestamp", "broker_time"))).withWatermark("seen", slack)
    prompt = prompt.withColumn("hour", F.floor(wall_micros("Timestamp") / HOUR_MICROS).cast("long"))
    counts = prompt.groupBy(F.window("seen", "1 hour").alias("window"), "hour", "City", "Severity")
    return counts.agg(F.count(F.lit(1)).alias("Count")).select("hour", "City", "Severity", "Count")


def city_severity_windows_snapshot(spark: SparkSession, feed: DataFrame, checkpoint: str | None = None) -> DataFrame:
    """Hourly counts per City and Severity of the messages at most an hour behind the stream.

    Hours that can no longer change leave the state for a table beside the
    checkpoint, so the state holds about a day, however long the stream runs.
    """
    checkpoint = checkpoint or new_checkpoint(spark, "live_city_severity_windows")
    closed = f"{checkpoint}-closed"
    run_to_end(city_severity_windows(feed), checkpoint, "append", Sink("parquet", {"path": closed}))
    counts = read_state(spark, checkpoint).select("hour", "City", "Severity", F.col("Count").cast("bigint"))
    if is_directory(spark, closed):
        counts = counts.unionByName(spark.read.schema(counts.schema).parquet(closed))
    counts = counts.groupBy("hour", "City", "Severity").agg(F.sum("Count").alias("Count"))
    start, end = (as_wall_clock(F.timestamp_micros((F.col("hour") + i) * HOUR_MICROS)) for i in (0, 1))
    return counts.select(start.alias("window_start"), end.alias("window_end"), "City", "Severity", "Count")


def archive_stream(feed: DataFrame) -> DataFrame:
    """Accepted messages as archive rows: partition, offset, City, Severity, event_date."""
    return accepted_events(feed).select(
        "partition", "offset", "City", "Severity", F.to_date("Timestamp").alias("event_date")
    )


def start_archive(
    feed: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    spread: int = 1,
    writers: int | None = None,
):
    """Append accepted messages to a Parquet table partitioned by event_date.

    The file sink commits each micro-batch's files in its own log together
    with the checkpointed offsets, so readers of ``table_dir`` see every
    message exactly once even across a stop and restart. ``writers`` tasks
    (``spark.sql.shuffle.partitions`` unless given) share the dates among
    them. Where one date can hold much of a micro-batch, a higher ``spread`` cuts
    each date into that many files, written by different tasks.
    """
    writers = writers or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("partition", "offset"), F.lit(spread))
    return start_query(
        archive_stream(feed).repartition(writers, F.col("event_date"), salt),
        checkpoint,
        "append",
        Sink("parquet", {"path": table_dir}, ("event_date",)),
        available_now=available_now,
    )


def start_quarantine(feed: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True):
    """Append rejected messages to a Parquet quarantine table."""
    return start_query(
        rejected_messages(feed), checkpoint, "append", Sink("parquet", {"path": table_dir}), available_now
    )


# -- leaderboards over a snapshot -------------------------------------------


def city_leaderboard(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` non-NULL cities by total, with per-severity stacked-bar offsets.

    Runs on each snapshot of the (City, Severity, Count) table. The kept
    cities are a bounded list of ``k`` names, broadcast for the semi-join.
    """
    totals = (
        snapshot.where(F.col("City").isNotNull()).groupBy("City").agg(F.sum("Count").alias("total"))
    )
    top = totals.orderBy(F.desc("total"), F.asc("City")).limit(k).select("City")
    kept = keep_keys(snapshot, top, "City")
    return stack_offsets(kept, "City", [F.asc_nulls_last("Severity")], "Count").select(
        "City", "Severity", "Count", "stack_offset"
    )


def leaderboard_by_day(daily: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, City, Count)``: the ``k`` non-NULL cities with most messages up to the end of each day.

    ``daily`` holds each City's Count of each day it has any. Since totals only
    grow, what the day's ``k``-th city has reached is a bar for all later days.
    A city's total is carried on to days without new messages of its own only
    until a bar passes it, so few cities are ever filled in.
    """
    so_far = Window.partitionBy("City").orderBy("day")
    totals = daily.where(F.col("City").isNotNull()).select(
        "day", "City", F.sum("Count").over(so_far).alias("Count"), F.lead("day").over(so_far).alias("changed"))
    best_first = Window.partitionBy("day").orderBy(F.desc("Count"), F.asc("City"))
    ranked = totals.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    reached = ranked.groupBy("day").agg(F.max(F.when(F.col("rank") == k, F.col("Count"))).alias("reached"))
    # One row a day from here on, so a single task may go through the days in order.
    in_order = Window.partitionBy(F.lit(0)).orderBy("day")
    days = daily.select("day").distinct().join(reached, "day", "left").select(
        "day", F.coalesce(F.max("reached").over(in_order), F.lit(0)).alias("bar"), F.max("day").over(Window.partitionBy(F.lit(0))).alias("end"))
    rising = totals.join(days, "day").where("Count >= bar")
    until = F.coalesce(F.date_sub("changed", 1), "end")
    carried = rising.select(F.explode(F.sequence("day", until)).alias("day"), "City", "Count").join(days, "day").where("Count >= bar")
    final = carried.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return final.select("day", "rank", "City", "Count")


def pair_leaderboard(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (City, Severity) pairs by Count with stack offsets among the kept pairs."""
    top = snapshot.orderBy(F.desc("Count"), *key_order(["City", "Severity"])).limit(k)
    return stack_offsets(top, "City", [F.asc_nulls_last("Severity")], "Count").select(
        "City", "Severity", "Count", "stack_offset"
    )
