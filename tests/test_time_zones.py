"""Wall times around a change to daylight saving, and odd feed messages; all rows are made up."""

import json

import pytest

from accessrisk.functions.exprs import timestamp_text
from accessrisk.operators import baselines
from accessrisk.sources import feed


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_times_do_not_move(new_york):
    table = new_york.sql("""select * from values (1, timestamp_ntz'2025-03-09 03:10:00'), (2, timestamp_ntz'2025-03-09 02:30:00'),
                            (3, timestamp_ntz'2025-03-09 04:00:00.5') as t(event_id, timestamp)""")
    order = table.orderBy(baselines.first_event_key())
    assert [r[0] for r in order.select(timestamp_text("timestamp")).collect()] == [
        "2025-03-09 02:30:00", "2025-03-09 03:10:00", "2025-03-09 04:00:00.500000"]
    keys = table.select("event_id", baselines.event_id_of_key(baselines.first_event_key()).alias("back"))
    assert all(r["event_id"] == r["back"] for r in keys.collect())


def test_feed_messages_hold_one_object_and_a_real_time(spark):
    def message(time: str) -> str:
        return json.dumps({k: "x" for k in feed.FEED_KEYS} | {"event_id": 1, "timestamp": time})

    good = message("2025-03-01T00:00:01.123456789")
    rows = [(1, good), (2, good + " garbage"), (3, good + good), (4, message("2025-03-01T00:00:60")), (5, good + "," + good), (6, None)]
    table = spark.createDataFrame(rows, "feed_offset long, payload string").selectExpr(
        "*", "timestamp_ntz'2025-03-01 00:00:02' received_at", "'edge-a' collector")
    got = {r["feed_offset"]: r for r in feed.parse_feed(table).collect()}
    assert [i for i, r in got.items() if r["reason"] is None] == [1]
    assert got[1]["timestamp"].microsecond == 123456
