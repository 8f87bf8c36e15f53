"""Baselines and scores night by night, against whole-log versions and a plain ranking."""

import datetime as dt

from pyspark.sql import functions as F

from accessrisk.operators import baselines as B
from accessrisk.operators.ranking import nightly_rank
from accessrisk.operators.standardise import standardise_profiles
from accessrisk.plans import nightly
from accessrisk.plans.audit import AuditRun
from tests.test_rules import profile_rows


def event(i, user, hour, received, resource="HRIS", action="login"):
    # made-up log record
    return (i, dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour), user, "name", action, resource, "high", "success",
            "10.0.0.1", "night", dt.datetime(2025, 3, received, 12))


LOG = ("event_id long, timestamp timestamp_ntz, user_id string, username string, action string, resource string, "
       "resource_sensitivity string, status string, source_ip string, time_classification string, received_at timestamp_ntz")


def test_versions_grow_by_each_night(spark, tmp_path):
    rows = [event(1, "A", 10, 1), event(2, "A", 30, 2, "SIEM", "export_data"), event(3, "B", 30, 2, None),
            event(4, "A", 60, 4, "SIEM"), event(5, "A", 1, 4, "BI_Tool")]  # the last one comes three days late
    log = spark.createDataFrame(rows + rows[:2], LOG)
    for day in (1, 2, 2, 4, 1):  # two nights are loaded twice
        load = log.where(F.dayofmonth("received_at") == day)
        versions = nightly.load_nights(load, str(tmp_path / "store"))
    got = {(r["user_id"], r["refresh_date"].day): r for r in versions.collect()}
    assert sorted(got) == [("A", 1), ("A", 2), ("A", 4), ("B", 2)] and versions.count() == 4
    assert [got["A", d]["total_events"] for d in (1, 2, 4)] == [1, 2, 4]
    assert [got["A", d]["top_resource"] for d in (1, 2, 4)] == ["HRIS", "HRIS", "SIEM"]
    assert [got["A", d]["first_seen"].hour for d in (1, 2, 4)] == [10, 10, 1]
    assert [got["A", d]["pct_export"] for d in (1, 2, 4)] == [0.0, 0.5, 0.25]
    assert got["B", 2]["top_resource"] is None and got["B", 2]["n_unique_resources"] == 0


def test_last_versions_are_the_baselines_of_the_whole_log(spark, sf_dir):
    run = AuditRun.from_dir(spark, sf_dir)
    versions = nightly.nightly_baseline_refresh(spark, sf_dir).withColumn(
        "last", F.max("refresh_date").over(nightly.Window.partitionBy("user_id")))
    columns = B.USER_BASELINE_COLUMNS[:14]
    last = versions.where("refresh_date = last").select(*columns)
    want = B.user_activity(B.pair_activity(run.events)).select(*columns)
    assert last.exceptAll(want).count() == want.exceptAll(last).count() == 0


def test_ranks_count_earlier_nights_only(spark):
    rows = [(i, i * i % 7, float(i * 37 % 11)) for i in range(60)]
    table = spark.createDataFrame(rows, "event_id long, night int, anomaly_score double")
    for opts in ({}, {"rows_per_bucket": 5}):
        got = {r["event_id"]: r["base_risk"] for r in nightly_rank(table, "night", **opts).collect()}
        for i, night, score in rows:
            known = [s for _, n, s in rows if n <= night]
            rank = sum(s < score for s in known) + (sum(s == score for s in known) + 1) / 2
            assert abs(got[i] - 100 * (rank / len(known)) ** 2.5) < 1e-9


def test_late_events_change_no_earlier_score(spark, sf_dir):
    run = AuditRun.from_dir(spark, sf_dir.replace("sf0.01", "sf0.001"))
    from accessrisk.operators.forest import load_forest
    from accessrisk.session import stage_path
    forest = load_forest(run.table("forest_node"), run.table("forest_model"), run.model_id)
    cut = dt.date(2025, 9, 1)
    scores = []
    for log in (run.access_log, run.access_log.where(F.to_date("received_at") < F.lit(cut))):
        store = stage_path(spark, "nightly")
        nightly.load_nights(log, store)
        scores.append(nightly.score_nights(log, store, run.profiles, forest).where(F.col("scored_on") < F.lit(cut)))
    whole, early = scores
    assert whole.count() == early.count() > 0
    assert whole.exceptAll(early).count() == 0
    assert whole.where("baseline_date >= scored_on").count() == 0
    firsts = whole.groupBy("user_id", "resource").agg(F.sum("is_first_time_resource").alias("n"))
    assert firsts.where("n <> 1").count() == 0


def test_role_figures_are_those_of_the_versions_before_the_night(spark, sf_dir):
    run = AuditRun.from_dir(spark, sf_dir.replace("sf0.01", "sf0.001"))
    versions = nightly.load_nights(run.access_log, str(nightly.stage_path(spark, "nightly"))).cache()
    roles = nightly.roles_by_night(versions, run.profiles).cache()
    for night in (dt.date(2025, 3, 20), dt.date(2025, 11, 3)):
        latest = nightly.Window.partitionBy("user_id").orderBy(F.desc("refresh_date"))
        known = versions.where(F.col("refresh_date") < F.lit(night)).withColumn("n", F.row_number().over(latest)).where("n = 1")
        want = {r["privilege_level"]: r for r in B.role_baselines(known.join(run.profiles.select("user_id", "privilege_level"), "user_id")).collect()}
        got = {r["privilege_level"]: r for r in roles.where(F.col("scored_on") == F.lit(night)).collect()}
        assert got.keys() == want.keys() and got
        for level, row in want.items():
            assert all(abs(got[level][c] - row[c]) < 1e-9 for c in B.ROLE_COLUMNS)


def test_events_of_a_busy_account_meet_their_night_where_they_lie(spark, tmp_path):
    rows = [event(i, "busy" if i % 2 else f"u{i % 40}", i % 90, 1 + i * 7 % 9, f"R{i % 5}") for i in range(600)]
    events, busy = nightly.received_events(spark.createDataFrame(rows + rows[::10], LOG))
    assert "busy" in busy
    versions = nightly.add_nights(events, str(tmp_path / "store"))
    people = standardise_profiles(profile_rows(spark, [dict(user_id="busy"), dict(user_id="u2")]))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        features = nightly.nightly_features(events, busy, versions, people)
        assert "Bucketed: true" in features._jdf.queryExecution().executedPlan().toString()
        got = {r["event_id"]: r for r in features.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(got) == features.count() == 600
    nights, firsts = {}, {}
    for i, _, user, _, _, resource, *_, received in rows:
        nights.setdefault(user, set()).add(received.date())
        firsts[user, resource] = min(firsts.get((user, resource), (received, i)), (received, i))
    for i, _, user, _, _, resource, *_, received in rows:
        assert got[i]["scored_on"] == received.date()
        assert got[i]["baseline_date"] == max((n for n in nights[user] if n < received.date()), default=None)
        assert got[i]["is_first_time_resource"] == (firsts[user, resource][1] == i)
