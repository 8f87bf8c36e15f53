"""Feed parsing, CSV stage round trips, tiling and the restartable streaming ingest."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from accessrisk.operators.tiling import tile_events
from accessrisk.sources.feed import feed_events, feed_quarantine
from accessrisk.sources.tables import table_path
from accessrisk.streaming.feed_ingest import start_feed_ingest

FEED_SCHEMA = "feed_offset bigint, received_at timestamp_ntz, collector string, payload string"
T0 = dt.datetime(2025, 3, 1, 0, 0, 0)


def _payload(eid, ts="2025-03-01T00:00:01", **extra):
    fields = dict(event_id=eid, timestamp=ts, user_id="USR1", username="u", action="login",
                  resource="HRIS", resource_sensitivity="low", status="success", source_ip="10.0.0.1",
                  time_classification="night")
    fields.update(extra)
    import json
    return json.dumps({k: v for k, v in fields.items() if v != "<drop>"})


def test_feed_validation_and_replays(spark):
    # made-up feed messages covering each way a message can be bad
    rows = [
        (1, T0, "edge-a", _payload(10)),
        (2, T0, "edge-a", _payload(11, ts="2025-03-01T00:00:01.25", session={"hops": 2})),
        (3, T0, "edge-b", _payload(12, resource_sensitivity=None)),
        (4, T0, "edge-b", '{"event_id": 13, "timest'),
        (5, T0, "edge-c", None),
        (6, T0, "edge-c", _payload(14, status="<drop>")),
        (7, T0, "edge-c", _payload("15")),
        (8, T0, "edge-c", _payload(16, ts="2025-03-01 00:00:01")),
        (9, T0 + dt.timedelta(days=200), "batch-replay", _payload(10)),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    ev = {r.event_id: r for r in feed_events(feed).collect()}
    assert set(ev) == {10, 11, 12}
    assert ev[10].feed_offset == 1 and ev[12].resource_sensitivity is None
    assert ev[11].timestamp == dt.datetime(2025, 3, 1, 0, 0, 1, 250000)
    bad = {r.feed_offset: r.reason for r in feed_quarantine(feed).collect()}
    assert set(bad) == {4, 5, 6, 7, 8} and "status" in bad[6]


def test_tiling_cut(spark):
    from accessrisk.operators.standardise import STANDARDISED_EVENT_COLUMNS
    rows = [(i, dt.datetime(2025, 3, 1, 12, 0), f"USR00{i}") for i in (5, 3, 9)]
    base = spark.createDataFrame(rows, "event_id bigint, timestamp timestamp_ntz, user_id string")
    for c in STANDARDISED_EVENT_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string" if c in ("username",) else "int"))
    base = base.select(*[c for c in STANDARDISED_EVENT_COLUMNS])
    out = tile_events(base, 7).collect()
    by_copy = {}
    for r in out:
        by_copy.setdefault(r.tile_copy, []).append(r)
    assert {k: len(v) for k, v in by_copy.items()} == {0: 3, 1: 3, 2: 1}
    assert by_copy[2][0].event_id == 3 and by_copy[2][0].timestamp == dt.datetime(2025, 4, 30, 12, 0)
    assert by_copy[1][0].user_id.startswith("C01USR")


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, sf_dir):
    feed = spark.read.parquet(table_path(sf_dir, "log_feed"))
    src = tempfile.mkdtemp(prefix="feed-src-")
    out = tempfile.mkdtemp(prefix="feed-out-")
    parts = (feed.withColumn("_part", (F.col("feed_offset") % 4).cast("int")))
    # split the feed into four files in offset order and deliver two, then two more
    ordered = feed.orderBy("feed_offset").collect()
    quarter = len(ordered) // 4 + 1
    chunks = [ordered[i:i + quarter] for i in range(0, len(ordered), quarter)]
    del parts

    def deliver(k):
        spark.createDataFrame(chunks[k], feed.schema).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(src, f"part-{k}"))

    def run_once():
        start_feed_ingest(spark, f"{src}/part-*", f"{out}/events", f"{out}/quarantine",
                          f"{out}/checkpoint", max_files_per_trigger=1).awaitTermination()

    deliver(0)
    deliver(1)
    run_once()
    for k in range(2, len(chunks)):
        deliver(k)
    run_once()
    run_once()
    got = spark.read.parquet(f"{out}/events")
    want = feed_events(feed)
    assert got.count() == got.select("event_id").distinct().count() == want.count()
    assert sorted(got.select("event_id", "feed_offset").collect()) == \
        sorted(want.select("event_id", "feed_offset").collect())
    assert spark.read.parquet(f"{out}/quarantine").count() == feed_quarantine(feed).count()


def test_stream_scoring_does_not_depend_on_batching(spark):
    from tests.conftest import data_root
    from accessrisk.plans.audit import AuditRun
    from accessrisk.streaming.risk_stream import start_risk_stream
    base = os.path.join(data_root(), "sf0.001")
    feed = spark.read.parquet(table_path(base, "log_feed"))
    ordered = feed.orderBy("feed_offset").collect()
    half = len(ordered) // 2
    results = []
    for chunks in ([ordered], [ordered[:half], ordered[half:]]):
        src = tempfile.mkdtemp(prefix="risk-src-")
        out = tempfile.mkdtemp(prefix="risk-out-")
        for k, rows in enumerate(chunks):
            spark.createDataFrame(rows, feed.schema).coalesce(1).write.parquet(f"{src}/part-{k}")
        q = start_risk_stream(spark, f"{src}/part-*", AuditRun.from_dir(spark, base), f"{out}/scored",
                              f"{out}/checkpoint", max_files_per_trigger=1)
        q.awaitTermination()
        results.append(spark.read.parquet(f"{out}/scored")
                       .select("event_id", "is_first_time_resource", "risk_score", "severity"))
    one, two = results
    assert two.select("event_id").distinct().count() == two.count() == feed_events(feed).count()
    assert sorted(one.collect()) == sorted(two.collect())


def test_log_and_profile_readers_bind_by_name(spark):
    import json

    import pytest

    from accessrisk.operators.standardise import standardise_events
    from accessrisk.sources.tables import read_access_log, read_user_profile
    folder = tempfile.mkdtemp(prefix="readers-")
    # made-up log lines: columns out of order, one extra column, a quoted name with a comma
    with open(f"{folder}/log.csv", "w") as fh:
        fh.write("user_id,timestamp,extra,username,action,resource,resource_sensitivity,status,"
                 "source_ip,time_classification,event_id\n")
        fh.write('USR1,2025-03-01 10:00:00,x,"o\'neil, j",login,HRIS,low,success,10.0.0.1,night,7\n')
    log = read_access_log(spark, f"{folder}/log.csv", fmt="csv")
    row = log.first()
    assert row.timestamp == dt.datetime(2025, 3, 1, 10, 0) and row.event_id == 7
    assert row.username == "o'neil, j" and row.extra == "x"
    with open(f"{folder}/log.json", "w") as fh:
        fh.write(json.dumps({"event_id": 8, "timestamp": "2025-03-01T10:00:00.5", "user_id": "U",
                             "username": "u", "action": "login", "resource": "HRIS",
                             "resource_sensitivity": "low", "status": "success",
                             "source_ip": "10.0.0.1", "time_classification": "night"}) + "\n")
    assert read_access_log(spark, f"{folder}/log.json", fmt="json").first().timestamp == \
        dt.datetime(2025, 3, 1, 10, 0, 0, 500000)
    with open(f"{folder}/prof.csv", "w") as fh:
        fh.write("user_id,username,department,job_title,privilege_level,systems_access,last_login,"
                 "days_inactive,is_active,hire_date\n")
        fh.write("USR1,u,HR,Analyst,user,VPN,2026-02-01,3,,not-a-date\n")
    prof = read_user_profile(spark, f"{folder}/prof.csv", fmt="csv").first()
    assert prof.hire_date is None and prof.email is None and prof.days_inactive == 3
    with pytest.raises(FileNotFoundError):
        read_access_log(spark, f"{folder}/missing.parquet")
    with pytest.raises(ValueError, match="status"):
        standardise_events(read_access_log(spark, f"{folder}/log.csv", fmt="csv").drop("status"))


def test_feed_times_ignore_the_session_time_zone(spark):
    from accessrisk.sources.feed import iso_local_timestamp
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09T02:30:00",), ("2025-02-30T01:00:00",)], "s string")
        got = [r.t for r in df.select(iso_local_timestamp(F.col("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2025, 3, 9, 2, 30), None]


def test_feed_rules(spark):
    import json
    fields = {"event_id": 1, "timestamp": "2025-03-01T10:00:00", "user_id": "U", "username": None, "action": "login",
              "resource": None, "resource_sensitivity": "low", "status": "success", "source_ip": "x", "time_classification": "night"}
    good = json.dumps(fields)
    # made-up messages, damaged in one place each
    payloads = [good, good + "] garbage", good + "]", good + good, "[" + good + "]", good[:-1], json.dumps(fields | {"user_id": None}),
                json.dumps(fields | {"timestamp": None}), None, json.dumps(fields | {"extra": {"event_id": 2}, "event_id": 3})]
    feed = spark.createDataFrame([(i, dt.datetime(2025, 3, 2), "edge-a", p) for i, p in enumerate(payloads)],
                                 "feed_offset long, received_at timestamp_ntz, collector string, payload string")
    assert sorted(r["feed_offset"] for r in feed_events(feed).collect()) == [0, 9]
    reasons = {r["feed_offset"]: r["reason"] for r in feed_quarantine(feed).collect()}
    assert sorted(reasons) == [1, 2, 3, 4, 5, 6, 7, 8] and reasons[6] == "user_id is null"


def test_rolling_activity_counts_late_events_and_survives_restarts(spark, tmp_path):
    import json

    from accessrisk.streaming.activity import read_activity, start_activity

    def deliver(part, *events):
        # made-up events: id, hour after midnight, resource
        rows = [(part * 10 + i, dt.datetime(2025, 3, 2), "edge-a", json.dumps({
            "event_id": e, "timestamp": f"2025-03-0{1 + h // 24}T{h % 24:02}:30:00", "user_id": "U", "username": "u", "action": "export_data",
            "resource": r, "resource_sensitivity": "high", "status": "failure", "source_ip": "x", "time_classification": "night"}))
            for i, (e, h, r) in enumerate(events)]
        spark.createDataFrame(rows, "feed_offset long, received_at timestamp_ntz, collector string, payload string") \
            .coalesce(1).write.parquet(f"{tmp_path}/feed/part-{part}")
        start_activity(spark, f"{tmp_path}/feed/part-*", f"{tmp_path}/out").awaitTermination()

    deliver(1, (1, 30, "HRIS"), (2, 30, "SIEM"), (2, 30, "SIEM"))
    deliver(2, (1, 30, "HRIS"), (3, 20, "HRIS"), (4, 54, None))  # a replay, a late event, the first hour beyond
    got = {r["window_start"]: r for r in read_activity(spark, f"{tmp_path}/out").collect()}
    assert sum(r["n_events"] for r in got.values()) == 4 * 24
    at = got[dt.datetime(2025, 3, 1, 20)]
    assert (at["n_events"], at["n_exports"], at["n_failures"], at["n_offhours"], at["n_sensitive"], at["n_resources"]) == (3, 3, 3, 3, 3, 2)
    assert at["window_end"] == dt.datetime(2025, 3, 2, 20)
    assert got[dt.datetime(2025, 3, 2, 7)]["n_events"] == 1 and got[dt.datetime(2025, 3, 2, 7)]["n_resources"] == 0
    assert min(got) == dt.datetime(2025, 2, 28, 21) and max(got) == dt.datetime(2025, 3, 3, 6)
