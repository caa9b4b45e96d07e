"""Jobs over the accident event topic.

Batch jobs read the topic captured as a table (decoding, rejected messages,
lateness profile, publishing). Live jobs read it as a stream and run a
checkpointed Structured Streaming query to the end of the available
messages; their results are the final snapshot, read from the stream's own
state store or output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import wall_micros
from crashlens.operators import count_by
from crashlens.plans.sql import wall_clock_sql
from crashlens.session import new_checkpoint
from crashlens.sources.readers import stream_topic
from crashlens.sources.schemas import ARCHIVE_SCHEMA
from crashlens.sources.sinks import publish_events
from crashlens.sources.tables import exists, read_accidents, read_feed, stream_feed
from crashlens.streaming import live
from crashlens.streaming.decode import accepted_events, decode_messages, encode_events, rejected_messages

# -- batch ------------------------------------------------------------------

# Lateness bands: name and exclusive upper bound in seconds, in order.
LATENESS_BANDS = [("under_1m", 60), ("1m_1h", 3600), ("1h_1d", 86400)]


def lateness_band(broker_time: str = "broker_time", event_time: str = "Timestamp"):
    """Band of ``broker_time - event_time``; ``unknown`` without an event time."""
    seconds = (wall_micros(broker_time) - wall_micros(event_time)) / F.lit(1_000_000.0)
    expr = F.when(F.col(event_time).isNull(), F.lit("unknown")).when(seconds < 0, F.lit("negative"))
    for name, upper in LATENESS_BANDS:
        expr = expr.when(seconds < F.lit(upper), F.lit(name))
    return expr.otherwise(F.lit("over_1d"))


def lateness_profile_of(feed: DataFrame) -> DataFrame:
    """Accepted messages per lateness band."""
    banded = accepted_events(feed).select(lateness_band().alias("band"))
    return count_by(banded, "band", "Count")


def decode_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event message decoded, rejected ones marked."""
    return decode_messages(read_feed(spark, tables_dir))


def feed_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event messages that cannot be decoded, with their raw text."""
    return rejected_messages(read_feed(spark, tables_dir))


def feed_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late accepted messages reach the broker, by band."""
    return lateness_profile_of(read_feed(spark, tables_dir))


def publish_accident_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyless JSON event message per accident row."""
    return encode_events(read_accidents(spark, tables_dir))


# -- live -------------------------------------------------------------------


# Each takes a ``checkpoint``; given the same one again, it goes on from the last
# message counted instead of reading the whole topic.


def live_severity_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running accident counts per city and severity after every message."""
    return live.severity_counts_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def live_city_leaderboard(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Top 10 cities by running count with stacked severity segments."""
    return live.city_leaderboard(live_severity_counts(spark, tables_dir, checkpoint))


def live_leaderboard_by_day(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """The ten cities with most accidents so far at the end of each day."""
    return live.leaderboard_by_day(live.daily_totals_snapshot(spark, stream_feed(spark, tables_dir), checkpoint))


def live_pair_leaderboard(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Top 10 (city, severity) pairs by running count with stack offsets."""
    return live.pair_leaderboard(live_severity_counts(spark, tables_dir, checkpoint))


def accident_events_end_to_end(
    spark: SparkSession, tables_dir: str, checkpoint: str | None = None, topic: str = "accidents",
    sink: tuple[str, dict] | None = None, source: tuple[str, dict] | None = None,
) -> DataFrame:
    """Sends every accident to the event topic, receives the messages and counts them per city and severity.

    ``sink`` and ``source`` are the format and options for writing to and reading from the
    topic, such as Kafka's; without them it is a folder beside the checkpoint. Once all
    messages are sent, a run with the same ``checkpoint`` only goes on counting. The leading
    cities are stored beside the checkpoint each time.
    """
    checkpoint = checkpoint or new_checkpoint(spark, "accident_events_end_to_end")
    folder, sent = {"path": f"{checkpoint}-topic"}, f"{checkpoint}-sent"
    if not exists(spark, sent):
        fmt, options = sink or ("parquet", folder)
        publish_events(publish_accident_events(spark, tables_dir), topic, options, fmt)
        spark.range(1).write.parquet(sent)
    fmt, options = source or ("parquet", folder)
    counts = live.severity_counts_snapshot(spark, stream_topic(spark, options, fmt), checkpoint)
    live.city_leaderboard(counts).write.mode("overwrite").parquet(f"{checkpoint}-leading")
    return counts


def live_city_totals(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running accident total per city."""
    return live.city_totals_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def live_severity_share(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running counts and fractions per severity level."""
    return live.severity_share_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def live_severity_levels(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Severity levels seen on the stream."""
    return live.levels_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def live_severity_counts_dedup(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Running city and severity counts with re-sent copies counted once."""
    return live.dedup_counts_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def hourly_window_city_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Counts per city in one-hour event-time windows."""
    return live.hourly_windows_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def sliding_window_city_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Counts per city in 24-hour windows sliding by one hour."""
    return live.sliding_windows_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def late_tolerant_hourly_counts(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Hourly city counts that ignore messages over an hour behind the stream."""
    return live.late_tolerant_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def live_city_severity_windows(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Hourly counts per city and severity without late messages, to alert on a surge."""
    return live.city_severity_windows_snapshot(spark, stream_feed(spark, tables_dir), checkpoint)


def feed_archive(
    spark: SparkSession, tables_dir: str, checkpoint: str | None = None, table_dir: str | None = None
) -> DataFrame:
    """Accepted messages archived exactly once to a table partitioned by event date."""
    table_dir = table_dir or new_checkpoint(spark, "feed_archive-table")
    checkpoint = checkpoint or new_checkpoint(spark, "feed_archive")
    query = live.start_archive(stream_feed(spark, tables_dir), table_dir, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_dir)


# -- SQL stating each result ------------------------------------------------------

# Decoding in SQL: a bare NaN value becomes JSON null, then a message is
# accepted when it is a valid JSON object.
_DECODED_SQL = f"""
WITH raw AS (
  SELECT "partition", "offset", broker_time, value,
         regexp_replace(decode(value), '(:\\s*)NaN(\\s*[,}}])', '\\1null\\2', 'g') AS fixed
  FROM accident_feed
), checked AS (
  SELECT *, CASE WHEN coalesce(json_valid(fixed), false) THEN json_type(fixed) = 'OBJECT' ELSE false END AS accepted
  FROM raw
), decoded AS (
  SELECT "partition", "offset", broker_time, value, accepted,
         CASE WHEN accepted THEN json_extract_string(fixed, '$.City') END AS City,
         CASE WHEN accepted AND json_type(json_extract(fixed, '$.Severity')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   AND floor(CAST(json_extract_string(fixed, '$.Severity') AS DOUBLE))
                       = CAST(json_extract_string(fixed, '$.Severity') AS DOUBLE)
              THEN TRY_CAST(CAST(json_extract_string(fixed, '$.Severity') AS DOUBLE) AS INTEGER) END AS Severity,
         CASE WHEN accepted THEN {wall_clock_sql("json_extract_string(fixed, '$.Timestamp')", allow_t=False)} END
           AS Timestamp
  FROM checked
), ok AS (SELECT * FROM decoded WHERE accepted)
"""

DECODE_FEED_MESSAGES_SQL = _DECODED_SQL + """
SELECT "partition", "offset", broker_time, accepted, City, Severity, Timestamp FROM decoded
"""

FEED_BAD_MESSAGES_SQL = _DECODED_SQL + """
SELECT "partition", "offset", broker_time, decode(value) AS raw FROM decoded WHERE NOT accepted
"""

FEED_LATENESS_PROFILE_SQL = _DECODED_SQL + """
, banded AS (
  SELECT CASE WHEN Timestamp IS NULL THEN 'unknown'
              WHEN epoch_us(broker_time - Timestamp) < 0 THEN 'negative'
              WHEN epoch_us(broker_time - Timestamp) < 60000000 THEN 'under_1m'
              WHEN epoch_us(broker_time - Timestamp) < 3600000000 THEN '1m_1h'
              WHEN epoch_us(broker_time - Timestamp) < 86400000000 THEN '1h_1d'
              ELSE 'over_1d' END AS band
  FROM ok
)
SELECT band, count(*) AS Count FROM banded GROUP BY band
"""

LIVE_SEVERITY_COUNTS_SQL = _DECODED_SQL + """
SELECT City, Severity, count(*) AS Count FROM ok GROUP BY City, Severity
"""

ACCIDENT_EVENTS_END_TO_END_SQL = "SELECT City, Severity, count(*) AS Count FROM accidents GROUP BY City, Severity"

LIVE_CITY_TOTALS_SQL = _DECODED_SQL + "SELECT City, count(*) AS Count FROM ok GROUP BY City"

LIVE_SEVERITY_SHARE_SQL = _DECODED_SQL + """
SELECT Severity, count(*) AS Count, count(*) / (SELECT count(*) FROM ok) AS share FROM ok GROUP BY Severity
"""

LIVE_SEVERITY_LEVELS_SQL = _DECODED_SQL + """
SELECT DISTINCT Severity FROM ok ORDER BY Severity ASC NULLS FIRST
"""

LIVE_SEVERITY_COUNTS_DEDUP_SQL = _DECODED_SQL + """
SELECT City, Severity, count(DISTINCT value) AS Count FROM ok GROUP BY City, Severity
"""

LIVE_CITY_LEADERBOARD_SQL = _DECODED_SQL + """
, counts AS (SELECT City, Severity, count(*) AS Count FROM ok GROUP BY City, Severity),
top AS (
  SELECT City FROM counts WHERE City IS NOT NULL GROUP BY City
  ORDER BY sum(Count) DESC, City ASC LIMIT 10
)
SELECT City, Severity, Count,
       CAST(coalesce(sum(Count) OVER (PARTITION BY City ORDER BY Severity ASC NULLS LAST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS stack_offset
FROM counts WHERE City IN (SELECT City FROM top)
"""

LIVE_LEADERBOARD_BY_DAY_SQL = _DECODED_SQL + """
, days AS (SELECT DISTINCT CAST(broker_time AS DATE) AS day FROM ok),
daily AS (SELECT CAST(broker_time AS DATE) AS day, City, count(*) AS n FROM ok WHERE City IS NOT NULL GROUP BY 1, 2),
totals AS (
  SELECT days.day, City, CAST(sum(n) AS BIGINT) AS Count FROM days JOIN daily ON daily.day <= days.day GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY Count DESC, City) AS INTEGER) AS rank, City, Count
FROM totals QUALIFY rank <= 10
"""

LIVE_PAIR_LEADERBOARD_SQL = _DECODED_SQL + """
, counts AS (SELECT City, Severity, count(*) AS Count FROM ok GROUP BY City, Severity),
top AS (
  SELECT * FROM counts ORDER BY Count DESC, City ASC NULLS LAST, Severity ASC NULLS LAST LIMIT 10
)
SELECT City, Severity, Count,
       CAST(coalesce(sum(Count) OVER (PARTITION BY City ORDER BY Severity ASC NULLS LAST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS stack_offset
FROM top
"""

HOURLY_WINDOW_CITY_COUNTS_SQL = _DECODED_SQL + """
SELECT date_trunc('hour', Timestamp) AS window_start,
       date_trunc('hour', Timestamp) + INTERVAL 1 HOUR AS window_end, City, count(*) AS Count
FROM ok WHERE Timestamp IS NOT NULL GROUP BY 1, 2, 3
"""

LIVE_CITY_SEVERITY_WINDOWS_SQL = _DECODED_SQL + """
SELECT date_trunc('hour', Timestamp) AS window_start, date_trunc('hour', Timestamp) + INTERVAL 1 HOUR AS window_end,
       City, Severity, count(*) AS Count
FROM ok WHERE Timestamp IS NOT NULL AND epoch_us(broker_time - Timestamp) <= 3600000000 GROUP BY ALL
"""

SLIDING_WINDOW_CITY_COUNTS_SQL = _DECODED_SQL + """
, expanded AS (
  SELECT date_trunc('hour', Timestamp) - to_hours(CAST(unnest(range(0, 24)) AS BIGINT)) AS window_start, City
  FROM ok WHERE Timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, City, count(*) AS Count
FROM expanded GROUP BY 1, 2, 3
"""

FEED_ARCHIVE_SQL = _DECODED_SQL + """
SELECT "partition", "offset", City, Severity, CAST(Timestamp AS DATE) AS event_date FROM ok
"""
