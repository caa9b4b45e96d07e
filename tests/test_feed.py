"""Event-feed jobs: decoding, live snapshots, restarts and late-message handling."""

from __future__ import annotations

import json
import math
import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.functions import wall_clock, whole_number
from crashlens.plans import feed as fd
from crashlens.sources.schemas import FEED_SCHEMA
from crashlens.sources.tables import stream_feed
from crashlens.streaming import live
from crashlens.streaming.decode import decode_messages, encode_events
from tests.compare import check_against_sql, rows_equal

CASES = [
    (fd.decode_feed_messages, fd.DECODE_FEED_MESSAGES_SQL),
    (fd.feed_bad_messages, fd.FEED_BAD_MESSAGES_SQL),
    (fd.feed_lateness_profile, fd.FEED_LATENESS_PROFILE_SQL),
    (fd.live_severity_counts, fd.LIVE_SEVERITY_COUNTS_SQL),
    (fd.live_city_totals, fd.LIVE_CITY_TOTALS_SQL),
    (fd.live_severity_share, fd.LIVE_SEVERITY_SHARE_SQL),
    (fd.live_severity_levels, fd.LIVE_SEVERITY_LEVELS_SQL),
    (fd.live_severity_counts_dedup, fd.LIVE_SEVERITY_COUNTS_DEDUP_SQL),
    (fd.live_city_leaderboard, fd.LIVE_CITY_LEADERBOARD_SQL),
    (fd.live_leaderboard_by_day, fd.LIVE_LEADERBOARD_BY_DAY_SQL),
    (fd.live_pair_leaderboard, fd.LIVE_PAIR_LEADERBOARD_SQL),
    (fd.accident_events_end_to_end, fd.ACCIDENT_EVENTS_END_TO_END_SQL),
    (fd.hourly_window_city_counts, fd.HOURLY_WINDOW_CITY_COUNTS_SQL),
    (fd.sliding_window_city_counts, fd.SLIDING_WINDOW_CITY_COUNTS_SQL),
    (fd.feed_archive, fd.FEED_ARCHIVE_SQL),
    (fd.live_city_severity_windows, fd.LIVE_CITY_SEVERITY_WINDOWS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feed_job_matches_sql(spark, request, which, fn, sql):
    check_against_sql(spark, fn, sql, request.getfixturevalue(which))


def brute_decode(value: bytes):
    """Plain-Python reading of the message rules (Python's JSON reader accepts bare NaN)."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    city = obj.get("City")
    if isinstance(city, float) and math.isnan(city):
        city = None
    sev = obj.get("Severity")
    if isinstance(sev, bool) or not isinstance(sev, (int, float)) or (isinstance(sev, float) and not sev.is_integer()):
        sev = None
    else:
        sev = int(sev)
    return True, city, sev


def test_decode_matches_python_json(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/accident_feed.parquet")
    raw = {(r.partition, r.offset): bytes(r.value) for r in feed.collect()}
    got = {(r.partition, r.offset): (r.accepted, r.City, r.Severity) for r in decode_messages(feed).collect()}
    want = {k: brute_decode(v) for k, v in raw.items()}
    assert got == want


def test_edge_messages(spark):
    # Made-up messages: repeats, a late event, a missing city as null and bare NaN, a float severity, junk.
    msgs = [
        '{"City": "Alder", "Severity": 2, "Timestamp": "2021-03-01 07:15:00"}',
        '{"City": "Alder", "Severity": 2, "Timestamp": "2021-03-01 07:15:00"}',
        '{"City": "Alder", "Severity": 3, "Timestamp": "2016-01-01 00:00:00"}',
        '{"City": "Ca\\u00f1on", "Severity": 4}',
        '{"City": null, "Severity": 2, "Timestamp": "2021-03-03 07:00:00"}',
        '{"City": NaN, "Severity": 2, "Timestamp": "2021-03-03 08:00:00"}',
        '{"City": "Birch", "Severity": 2.0, "Timestamp": "2021-03-03 09:00:00"}',
        "not json",
        "",
    ]
    rows = [(0, i, None, bytearray(m.encode())) for i, m in enumerate(msgs)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    decoded = decode_messages(feed).where("accepted")
    counts = {(r.City, r.Severity): r["count"] for r in decoded.groupBy("City", "Severity").count().collect()}
    assert counts == {("Alder", 2): 2, ("Alder", 3): 1, ("Birch", 2): 1, ("Cañon", 4): 1, (None, 2): 2}
    assert decode_messages(feed).where(~F.col("accepted")).count() == 2


def _write_parts(spark, feed_df, folder, parts):
    """Write the feed as several part files of one folder table, in broker-time order."""
    ordered = feed_df.orderBy("broker_time").collect()
    size = math.ceil(len(ordered) / parts)
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("hours", [1, 24, 1500])
def test_sliding_windows_over_gaps_and_month_ends(spark, scratch, hours):
    # Made-up messages: copies, messages without a city and quiet times, over three months and a change of clocks.
    draw = random.Random(hours)
    times = [datetime(2020, 2, 1) + timedelta(minutes=draw.randrange(60 * 24 * 65)) for _ in range(80)] + [datetime(2020, 2, 29, 23), datetime(2020, 3, 1)]
    events = [(draw.choice(["Alder", "Birch", None]), at) for at in times] * 2
    rows = [(0, i, at, bytearray(json.dumps({"City": city, "Severity": 2, "Timestamp": str(at)}).encode())) for i, (city, at) in enumerate(events)]
    tables = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    _write_parts(spark, spark.createDataFrame(rows, FEED_SCHEMA), os.path.join(tables, "accident_feed.parquet"), 1)
    want = Counter((at.replace(minute=0) - timedelta(hours=back), city) for city, at in events for back in range(hours))
    found = live.sliding_windows_snapshot(spark, stream_feed(spark, tables), hours=hours)
    got = found.collect()
    assert {(r.window_start, r.City): r.Count for r in got} == want and len(got) == len(want)
    assert all(r.window_end - r.window_start == timedelta(hours=hours) for r in got)
    # Counts are not copied into every window before they are sent to other tasks.
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_stream_restart_equals_batch(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/accident_feed.parquet")
    ordered = feed.orderBy("broker_time").collect()
    half = len(ordered) // 2
    tables = tempfile.mkdtemp(prefix="feed-", dir=scratch)
    folder = os.path.join(tables, "accident_feed.parquet")
    spark.createDataFrame(ordered[:half], FEED_SCHEMA).write.parquet(folder)
    checkpoint = os.path.join(tables, "checkpoint")
    live.run_to_end(live.running_counts(stream_feed(spark, tables), ["City", "Severity"]), checkpoint)
    first = live.read_state(spark, checkpoint).agg(F.sum("Count")).first()[0]
    spark.createDataFrame(ordered[half:], FEED_SCHEMA).write.mode("append").parquet(folder)
    live.run_to_end(live.running_counts(stream_feed(spark, tables), ["City", "Severity"]), checkpoint)
    state = live.read_state(spark, checkpoint).select("City", "Severity", "Count")
    batch = decode_messages(feed).where("accepted").groupBy("City", "Severity").agg(F.count(F.lit(1)).alias("Count"))
    ok, msg = rows_equal([tuple(r) for r in state.collect()], [tuple(r) for r in batch.collect()])
    assert ok, msg
    assert first < state.agg(F.sum("Count")).first()[0]


def test_archive_exactly_once_across_restart(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/accident_feed.parquet")
    ordered = feed.orderBy("broker_time").collect()
    tables = tempfile.mkdtemp(prefix="archive-", dir=scratch)
    folder = os.path.join(tables, "accident_feed.parquet")
    out, ck = os.path.join(tables, "archive"), os.path.join(tables, "ck")
    spark.createDataFrame(ordered[:200], FEED_SCHEMA).write.parquet(folder)
    live.start_archive(stream_feed(spark, tables), out, ck).awaitTermination()
    spark.createDataFrame(ordered[200:], FEED_SCHEMA).write.mode("append").parquet(folder)
    live.start_archive(stream_feed(spark, tables), out, ck).awaitTermination()
    live.start_archive(stream_feed(spark, tables), out, ck).awaitTermination()
    archived = spark.read.parquet(out)
    accepted = decode_messages(feed).where("accepted").count()
    assert archived.count() == accepted
    assert archived.select("partition", "offset").distinct().count() == accepted


def _message(offset, city, event, stored):
    """A made-up message with its event time and the time at which the broker stored it."""
    body = json.dumps({"City": city, "Severity": 2, "Timestamp": event}).encode()
    return (0, offset, datetime.fromisoformat(stored), bytearray(body))


def test_late_messages_are_left_out_however_batched(spark, scratch):
    messages = [
        _message(0, "Alder", "2021-03-01 07:15:00", "2021-03-01 07:15:09"),
        _message(1, "Alder", "2021-03-01 07:20:00", "2021-03-01 08:20:00"),
        _message(2, "Alder", "2021-03-01 07:30:00", "2021-03-01 08:30:01"),
        _message(3, "Birch", "2021-03-01 11:30:00", "2021-03-01 12:00:00"),
        _message(4, "Birch", "2020-03-01 11:30:00", "2021-03-01 12:00:00"),
    ]
    for parts in (1, 5):
        tables = tempfile.mkdtemp(prefix="late-", dir=scratch)
        _write_parts(spark, spark.createDataFrame(messages, FEED_SCHEMA), os.path.join(tables, "accident_feed.parquet"), parts)
        found = {(str(r.window_start)[11:16], r.City): r.Count for r in fd.late_tolerant_hourly_counts(spark, tables).collect()}
        assert found == {("07:00", "Alder"): 2, ("11:00", "Birch"): 1}


def test_jobs_resume_without_a_named_checkpoint(spark, scratch):
    tables = tempfile.mkdtemp(prefix="resume-", dir=scratch)
    folder, archive, board = (os.path.join(tables, n) for n in ("accident_feed.parquet", "archive", "board"))
    leaders = []
    for city, offsets in (("Alder", range(3)), ("Birch", range(3, 10))):
        rows = [_message(i, city, "2021-03-01 07:15:00", "2021-03-01 07:15:09") for i in offsets]
        spark.createDataFrame(rows, FEED_SCHEMA).write.mode("append").parquet(folder)
        jobs.main(["feed_archive", "--tables", tables, "--output", archive])
        jobs.main(["live_severity_counts", "--tables", tables, "--output", f"{tables}/counts"])
        jobs.main(["live_city_leaderboard", "--tables", tables, "--output", board, "--follow", "--rounds", "1"])
        leaders.append({r.City: r.Count for r in spark.read.parquet(board).collect()})
    assert sorted(r.offset for r in spark.read.parquet(archive).collect()) == list(range(10))
    assert {r.City: r.Count for r in spark.read.parquet(f"{tables}/counts").collect()} == {"Alder": 3, "Birch": 7}
    assert leaders == [{"Alder": 3}, {"Alder": 3, "Birch": 7}]


def test_only_one_json_object_is_a_message(spark):
    # Made-up message bodies: whether accepted, and the severity read.
    bodies = {
        b'{"City":"A","Severity":2.0}': (True, 2), b'{"City":NaN,"Severity":NaN}': (True, None), b"{}": (True, None),
        b'{"City":"A","Severity":"2"}': (True, None), b'{"City":"A","Severity":"2d"}': (True, None),
        b"{'City':'A'}": (False, None), b'{"City":"B"} x': (False, None), b'{"City":"B"}{"City":"C"}': (False, None),
        b'{"City":"\xff"}': (False, None), b"": (False, None), b"5": (False, None), b"null": (False, None),
        b'[{"City":"A"}]': (False, None), b'{"City":"A","Sev': (False, None),
    }
    feed = spark.createDataFrame([(0, i, None, bytearray(b)) for i, b in enumerate(bodies)], FEED_SCHEMA)
    found = {r.offset: (r.accepted, r.Severity) for r in decode_messages(feed).collect()}
    assert [found[i] for i in range(len(bodies))] == list(bodies.values())


def test_times_and_numbers_end_where_their_text_ends(spark):
    row = spark.range(1).select(
        wall_clock(F.lit("2021-01-01 00:00:00\n")).alias("t"), whole_number(F.lit("2d")).alias("d"),
        whole_number(F.lit("2f")).alias("f"), whole_number(F.lit(" 2.0")).alias("n")).first()
    assert tuple(row) == (None, None, None, 2)


def test_publish_round_trip(spark, odd_dir):
    accidents = spark.read.parquet(f"{odd_dir}/accidents.parquet")
    messages = encode_events(accidents)
    assert messages.count() == accidents.count()
    for row, src in zip(messages.limit(200).collect(), accidents.limit(200).collect()):
        obj = json.loads(bytes(row.value).decode("utf-8"))
        assert set(obj) == {"City", "Severity", "Timestamp"}
        assert (obj["City"], obj["Severity"], obj["Timestamp"]) == (src.City, src.Severity, src.Start_Time)


def test_dedup_counts_once_across_restart(spark, scratch):
    # Made-up messages: a copy arrives in the second run, after a restart.
    tables = tempfile.mkdtemp(prefix="dedup-", dir=scratch)
    folder = os.path.join(tables, "accident_feed.parquet")
    body = json.dumps({"City": "Alder", "Severity": 2, "Timestamp": "2021-03-01 07:15:00"}).encode()
    other = json.dumps({"City": "Birch", "Severity": 3, "Timestamp": "2021-03-01 08:00:00"}).encode()
    first = [(0, 0, None, bytearray(body)), (1, 0, None, bytearray(other))]
    second = [(2, 0, None, bytearray(body)), (0, 1, None, bytearray(body)), (1, 1, None, bytearray(b"not json"))]
    checkpoint = os.path.join(tables, "ck")
    spark.createDataFrame(first, FEED_SCHEMA).write.parquet(folder)
    live.run_to_end(live.distinct_message_counts(stream_feed(spark, tables), ["City", "Severity"]), checkpoint)
    spark.createDataFrame(second, FEED_SCHEMA).write.mode("append").parquet(folder)
    live.run_to_end(live.distinct_message_counts(stream_feed(spark, tables), ["City", "Severity"]), checkpoint)
    state = live.read_state(spark, checkpoint).select("City", "Severity", F.col("count").alias("n"))
    assert {(r.City, r.Severity): r.n for r in state.collect()} == {("Alder", 2): 1, ("Birch", 3): 1}


def test_live_jobs_on_an_empty_feed(spark, scratch):
    tables = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(os.path.join(tables, "accident_feed.parquet"))
    for job in (fd.live_severity_counts, fd.live_severity_levels, fd.late_tolerant_hourly_counts, fd.feed_archive):
        assert job(spark, tables).collect() == []


def test_messages_agree_with_another_json_reader(spark):
    # Made-up messages: whole ones, and others broken or joined at random.
    whole = ['{"City":"A","Severity":2}', '{"City":"A","Severity":2,"x":{"Severity":"3"}}', '{"City":"\\"NaN\\"","Severity":3.0}', '{"City":NaN}',
             ' {"City":"}{","Severity":"2"}\n', '{"x":[{},{"y":{}}],"City":"\\u00e9\\\\"}', '{"Severity":true,"City":null}', "{}", "[]", "7", '"text"']
    odd = ['{"City":"A","Severity":2},"k":1', '{"City":"A"}{}', '{"City":"A"},"end":1} {', '{"a":{}} }', '{"City":Infinity}', "Infinity", '{"City":"A"} x', '{"a":1']
    draw = random.Random(8)
    parts = ["{", "}", '"City"', ":", ",", '"A"', "1", "NaN", " ", "[", "]", '"', "\\\\", '{"City":"B"}']
    texts = whole + odd + [a + b for a in whole for b in whole] + ["".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3000)]
    rows = spark.createDataFrame([(0, i, datetime(2020, 1, 1), text.encode()) for i, text in enumerate(texts)], FEED_SCHEMA)
    found = {r.offset: (r.accepted, r.City, r.Severity) for r in decode_messages(rows).collect()}

    def refuse(word):
        if word != "NaN":
            raise ValueError(word)
        return math.nan

    for i, text in enumerate(texts):
        try:
            accepted = isinstance(json.loads(text, parse_constant=refuse), dict)
        except ValueError:
            accepted = False
        want = brute_decode(text.encode()) if accepted else (False, None, None)
        if not isinstance(want[1], (list, dict, int, float)):
            assert found[i] == want, text


def test_leaders_of_days_without_messages_of_their_own(spark):
    # Made-up counts: C ties with B from day 3 on, day 4 has only messages without a city.
    day = lambda n: datetime(2020, 1, n).date()
    daily = [(day(1), "A", 5), (day(1), "B", 1), (day(2), "B", 3), (day(3), "C", 4), (day(4), None, 9), (day(6), "D", 6)]
    found = live.leaderboard_by_day(spark.createDataFrame(daily, "day date, City string, Count long"), k=2).orderBy("day", "rank").collect()
    assert [(r.day.day, r.City, r.Count) for r in found] == [
        (1, "A", 5), (1, "B", 1), (2, "A", 5), (2, "B", 4), (3, "A", 5), (3, "B", 4), (4, "A", 5), (4, "B", 4), (6, "D", 6), (6, "A", 5)]


def test_closed_windows_leave_the_state(spark, scratch):
    # Made-up messages, two an hour for 20 days in ten files; one of each file is dated far ahead, one is late.
    folder = tempfile.mkdtemp(dir=scratch)
    start = datetime(2020, 1, 1)
    for part in range(10):
        rows = []
        for n in range(part * 96, part * 96 + 96):
            stored = start + timedelta(minutes=30 * n)
            event = stored + timedelta(days=9000) if n % 96 == 5 else stored - timedelta(hours=3) if n % 96 == 7 else stored - timedelta(minutes=20)
            rows.append((0, n, stored, json.dumps({"City": "A", "Severity": 2, "Timestamp": str(event)}).encode()))
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/accident_feed.parquet")
        found = fd.live_city_severity_windows(spark, folder, f"{folder}/checkpoint")
    assert live.read_state(spark, f"{folder}/checkpoint").count() < 80
    once = fd.live_city_severity_windows(spark, folder)
    rows = sorted(map(tuple, found.collect()))
    assert rows == sorted(map(tuple, once.collect())) and sum(r[-1] for r in rows) == 950 and len(rows) > 480


def test_cities_come_back_as_sent(spark, scratch):
    # Made-up city names that a message might change on its way.
    folder = tempfile.mkdtemp(dir=scratch)
    cities = ["NaN", '"NaN"', "null", None, " A ", 'B "b"', "C\nc\r", "\\u00e9é", "", "{}", "🙂"]
    rows = [(city, 2 if n else None, "never") for n, city in enumerate(cities)] * 2
    spark.createDataFrame(rows, "City string, Severity int, Start_Time string").write.parquet(f"{folder}/accidents.parquet")
    for _ in range(2):
        found = fd.accident_events_end_to_end(spark, folder, f"{folder}/checkpoint")
        assert {r.City: r.Count for r in found.collect()} == dict.fromkeys(cities, 2)
