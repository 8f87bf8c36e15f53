"""The log kept together by account, and risks looked up in steps."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from accessrisk.operators import forest as FO
from accessrisk.operators import ranking as RK
from accessrisk.operators.scoring import final_risk
from accessrisk.operators.standardise import standardise_events
from accessrisk.plans.audit import AuditRun
from tests.test_rules import _features, log_rows, profile_rows


def _log(spark):
    """Half of the events are one account's; every tenth event comes twice."""
    rows = [dict(event_id=i, user_id="busy" if i % 2 else f"u{i % 40}", resource=f"R{i % 7}" if i % 5 else None,
                 timestamp=dt.datetime(2025, 1, 1) + dt.timedelta(hours=i % 90)) for i in range(600)]
    return log_rows(spark, rows + rows[::10]), profile_rows(spark, [dict(user_id="busy"), dict(user_id="u2"), dict(user_id="idle")])


def test_features_by_account_equal_those_joined_by_event(spark):
    log, people = _log(spark)
    run = AuditRun(spark, log, people)
    assert "busy" in run._by_account[1]
    assert run._by_account[0].where("user_id = 'busy'").select("account_share").distinct().count() > 30
    assert sorted(run.features.collect(), key=lambda r: r.event_id) == sorted(_features(spark, log, people).collect(), key=lambda r: r.event_id)
    assert sorted(run.events.collect()) == sorted(standardise_events(log).collect())


def test_events_meet_their_account_without_a_shuffle(spark):
    run = AuditRun(spark, *_log(spark))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = run.features._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Bucketed: true" in plan


def test_risk_steps_round_like_every_scores_own_risk(spark):
    values = np.random.default_rng(3).normal(size=60_000).round(5)  # many ties
    scores = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "event_id long, anomaly_score double")
    steps = RK.risk_steps(FO.score_counts(scores))
    assert len(steps) < 21_000
    flags = {c: F.lit(0) for c in ("is_export", "stale_account_active", "admin_op_by_nonadmin", "is_first_time_resource",
                                   "cross_dept_access", "priv_mismatch")}
    flags |= {"is_offhours": F.lit(0), "is_failure": F.col("event_id") % 2, "sensitivity_score": F.lit(1), "action": F.lit("login"),
              "time_classification": F.lit("night")}

    def figures(risks):
        return sorted(risks.withColumns(flags).select("event_id", "ml_score", final_risk(F.col("base_risk"))).collect())

    placed = RK.apply_risk_steps(scores, steps)
    assert figures(placed) == figures(RK.percentile_risk(scores))
    assert "Exchange hashpartitioning" not in placed._jdf.queryExecution().executedPlan().toString()
