"""Hand-made cases for rules, boundaries and NULL paths, on rows built here."""

import datetime as dt

import pytest

from accessrisk.operators import baselines as B
from accessrisk.operators import dlp as D
from accessrisk.operators import features as FE
from accessrisk.operators import scoring as SC
from accessrisk.operators import standardise as S
from accessrisk.operators.ranking import percentile_risk

LOG_COLS = ("event_id bigint, timestamp timestamp_ntz, user_id string, username string, action string, "
            "resource string, resource_sensitivity string, status string, source_ip string, "
            "time_classification string, received_at timestamp_ntz")
T0 = dt.datetime(2025, 3, 3, 10, 0, 0)


def log_rows(spark, rows):
    """Made-up access events for the test: defaults plus the given overrides."""
    full = []
    for i, r in enumerate(rows):
        base = dict(event_id=i + 1, timestamp=T0, user_id="USR1", username="u", action="login",
                    resource="HRIS", resource_sensitivity="low", status="success", source_ip="10.0.0.1",
                    time_classification="business_hours", received_at=T0)
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in LOG_COLS.split(", ")))
    return spark.createDataFrame(full, LOG_COLS)


def test_dirty_and_unknown_categories(spark):
    df = log_rows(spark, [
        dict(action=" Export_Data\t", resource_sensitivity="HIGH ", status="FAILURE\n"),
        dict(action="download", resource_sensitivity=None, time_classification="holiday", status=None),
    ])
    out = {r.event_id: r for r in S.standardise_events(df).collect()}
    assert out[1].action == "export_data" and out[1].action_risk_score == 4 and out[1].is_export == 1
    assert out[1].sensitivity_score == 3 and out[1].is_failure == 1
    assert (out[2].sensitivity_score, out[2].time_risk_score, out[2].action_risk_score) == (2, 0, 1)
    assert (out[2].is_export, out[2].is_failure, out[2].is_offhours) == (0, 0, 0)


def test_copies_count_once(spark):
    df = log_rows(spark, [dict(event_id=7), dict(event_id=7), dict(event_id=8)])
    assert S.standardise_events(df).count() == 2


def test_missing_column_is_named(spark):
    df = log_rows(spark, [{}]).drop("status")
    with pytest.raises(ValueError, match="status"):
        S.standardise_events(df)


def profile_rows(spark, rows):
    """Made-up directory rows for the test: defaults plus the given overrides."""
    cols = ("user_id string, username string, email string, department string, job_title string, "
            "privilege_level string, systems_access string, last_login date, days_inactive int, "
            "is_active boolean, hire_date date")
    full = []
    for r in rows:
        base = dict(user_id="USR1", username="u", email=None, department="HR", job_title="Analyst",
                    privilege_level="user", systems_access="VPN", last_login=dt.date(2026, 2, 1),
                    days_inactive=0, is_active=None, hire_date=dt.date(2025, 3, 1))
        base.update(r)
        full.append(tuple(base[c.split()[0]] for c in cols.split(", ")))
    return spark.createDataFrame(full, cols)


def test_stale_boundary_and_duplicates(spark):
    prof = profile_rows(spark, [dict(user_id="A", days_inactive=30), dict(user_id="B", days_inactive=31),
                                dict(user_id="C", days_inactive=None), dict(user_id="D"),
                                dict(user_id="D", department="IT")])
    got = {r.user_id: r for r in S.standardise_profiles(prof).collect()}
    assert (got["A"].stale_account, got["B"].stale_account, got["C"].stale_account) == (0, 1, 0)
    assert "D" not in got and got["A"].is_active is True
    assert got["A"].tenure_months == 12.2  # 365 days / 30, one decimal
    assert S.duplicate_profiles(prof).count() == 2


def test_span_and_role_mean(spark):
    ev = S.standardise_events(log_rows(spark, [
        dict(user_id="A", timestamp=dt.datetime(2025, 1, 1, 23, 0), action="export_data"),
        dict(user_id="A", timestamp=dt.datetime(2025, 1, 2, 1, 0)),
    ] + [dict(user_id="B", event_id=100 + i) for i in range(8)]))
    prof = profile_rows(spark, [dict(user_id="A"), dict(user_id="B")])
    base = {r.user_id: r for r in B.user_baselines(ev, S.standardise_profiles(prof)).collect()}
    assert base["A"].active_days == 1 and base["A"].pct_export == 0.5
    role = B.role_baselines(B.user_baselines(ev, S.standardise_profiles(prof))).first()
    assert role.role_pct_export == 0.25


def _features(spark, log, prof):
    ev = S.standardise_events(log)
    profiles = S.standardise_profiles(prof)
    pairs = B.pair_activity(ev)
    base = B.user_baselines_from_pairs(pairs, profiles)
    users = FE.user_dimension(base, profiles, B.role_baselines(base))
    return FE.event_features(ev, users, B.first_access_events(pairs))


def test_thin_history_no_profile_and_tied_first_access(spark):
    log = log_rows(spark, [
        dict(user_id="X", action="export_data", status="failure", time_classification="night",
             resource_sensitivity="high"),
        dict(user_id="Y", action="admin_operation"),
        dict(user_id="Y", event_id=50), dict(user_id="Y", event_id=51),
    ])
    prof = profile_rows(spark, [dict(user_id="Z")])
    got = {r.event_id: r for r in _features(spark, log, prof).collect()}
    x = got[1]
    assert (x.offhours_deviation, x.export_deviation, x.failure_deviation) == (0.75, 0.85, 0.95)
    assert x.sensitivity_above_base == 1.0
    y = got[2]
    assert (y.admin_op_by_nonadmin, y.cross_dept_access, y.priv_mismatch, y.stale_account_active) == (1, 0, 0, 0)
    # three events of Y on HRIS at the same time: exactly one is the first access
    assert sum(got[i].is_first_time_resource for i in (2, 50, 51)) == 1 and got[2].is_first_time_resource == 1


def test_tied_ranks(spark):
    scores = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0)], "event_id long, anomaly_score double")
    got = {r.event_id: r for r in percentile_risk(scores).collect()}
    assert got[1].base_risk == pytest.approx(3.125)
    assert got[2].ml_score == got[3].ml_score == 30.88 and got[4].base_risk == 100.0


def _scored_row(spark, **kw):
    base = dict(event_id=1, base_risk=10.0, ml_score=10.0, time_classification="night", sensitivity_score=3,
                is_offhours=1, is_export=1, is_failure=1, stale_account_active=1, action="export_data",
                admin_op_by_nonadmin=0, is_first_time_resource=1, cross_dept_access=1, priv_mismatch=1)
    base.update(kw)
    return spark.createDataFrame([tuple(base.values())], list(base.keys()))


def test_boosts_cap_and_bands(spark):
    r = SC.score_columns(_scored_row(spark)).first()
    assert r.risk_score == 81.0 and r.severity == "CRITICAL"
    routine = dict(time_classification="business_hours", sensitivity_score=1, is_failure=0,
                   is_first_time_resource=0, cross_dept_access=0, priv_mismatch=0, is_export=0,
                   stale_account_active=0, is_offhours=0)
    r = SC.score_columns(_scored_row(spark, base_risk=90.0, **routine)).first()
    assert (r.risk_score, r.severity, r.is_anomaly) == (45.0, "MEDIUM", 1)
    quiet = dict(routine, time_classification="night")
    assert SC.score_columns(_scored_row(spark, base_risk=79.96, **quiet)).first().severity == "CRITICAL"
    r = SC.score_columns(_scored_row(spark, base_risk=39.94, **quiet)).first()
    assert (r.risk_score, r.severity) == (39.9, "LOW")


def test_dlp_precedence(spark):
    rows = spark.createDataFrame([
        (1, 1, "HIGH", 1, 45, 1, 0, 0, 0, 0.5, 0, 0),
        (2, 0, "CRITICAL", 0, 0, 3, 0, 0, 0, 0.5, 0, 0),
        (3, 1, "MEDIUM", 0, 0, 1, 1, 0, 0, 0.04, 0, 0),
        (4, 1, "MEDIUM", 0, 0, 1, 1, 0, 0, 0.05, 0, 0),
        (5, 1, "LOW", 0, 0, 1, 1, 0, 0, None, 0, 0),
    ], "event_id int, is_export int, severity string, stale_account_active int, days_inactive int, "
       "sensitivity_score int, is_offhours int, is_failure int, is_first_time_resource int, "
       "pct_export double, cross_dept_access int, is_weekend int")
    got = {r.event_id: r.d for r in rows.select("event_id", D.dlp_decision().alias("d")).collect()}
    assert got[1].dlp_policy_rule == "DLP-002" and got[1].dlp_justification.startswith("Stale account (45 days")
    assert got[2].dlp_policy_rule == "DLP-000"
    assert got[3].dlp_policy_rule == "DLP-007" and got[4].dlp_policy_rule == "DLP-009"
    assert got[5].dlp_policy_rule == "DLP-011"
