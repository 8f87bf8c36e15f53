"""Reviews on small made-up audit tables with written-out answers."""

import datetime as dt

import pytest

from accessrisk.operators import reviews

# column: default value and type of a made-up audit row
COLUMNS = {
    "event_id": (0, "long"), "timestamp": (dt.datetime(2025, 3, 12, 10), "timestamp_ntz"), "user_id": ("U", "string"),
    "department": ("HR", "string"), "job_title": ("Analyst", "string"), "privilege_level": ("user", "string"),
    "action": ("login", "string"), "resource": ("HRIS", "string"), "time_classification": ("night", "string"),
    "sensitivity_score": (1, "int"), "is_offhours": (0, "int"), "is_export": (0, "int"), "is_failure": (0, "int"),
    "admin_op_by_nonadmin": (0, "int"), "is_first_time_resource": (0, "int"), "cross_dept_access": (0, "int"),
    "risk_score": (10.0, "double"), "ml_score": (1.0, "double"), "severity": ("LOW", "string"), "dlp_action": ("ALLOW", "string"),
    "dlp_policy_rule": ("DLP-000", "string"), "y_pred": (0, "int"), "y_true_pseudo": (0, "int"),
}


def audit(spark, *rows: dict):
    defaults = {c: v for c, (v, _) in COLUMNS.items()}
    return spark.createDataFrame([tuple((defaults | {"event_id": i} | row).values()) for i, row in enumerate(rows)],
                                 ", ".join(f"{c} {kind}" for c, (_, kind) in COLUMNS.items()))


def on(day: int, month: int = 3) -> dt.datetime:
    return dt.datetime(2025, month, day, 10)


@pytest.mark.parametrize("case, rows, expected", [
    # exports on the last two days of a month and the first of the next, not before
    ("month_end_export", [{"timestamp": on(d), "is_export": 1, "y_pred": 1} for d in (1, 29, 30, 31)], (3, 3, 3, 1.0)),
    # the first admin operation comes after 40 days without one and covers the next 30
    ("role_change", [{"timestamp": on(1)}] + [{"timestamp": on(d, m), "action": "admin_operation", "y_pred": p} for d, m, p in (
        (10, 4, 1), (20, 4, 0), (11, 5, 1))], (2, 1, 1, 0.5)),
    # three nights in a row are a rota; two are not
    ("on_call", [{"timestamp": on(d), "is_offhours": 1, "y_pred": 1, "y_true_pseudo": d % 2} for d in (3, 4, 5, 8, 9)], (3, 3, 1, 1.0)),
    ("thin_history", [{"user_id": u, "y_pred": 1} for u in "AAAABBBBB"], (4, 4, 4, 1.0)),
    ("service_account", [{"privilege_level": p} for p in ("service-account", "admin", None)], (1, 0, 0, 0.0)),
    ("routine_work", [{"time_classification": "business_hours", "is_failure": f} for f in (0, 0, 1)], (2, 0, 0, 0.0)),
])
def test_edge_cases(spark, case, rows, expected):
    found = {r["edge_case"]: tuple(r)[1:] for r in reviews.false_positive_review(audit(spark, *rows)).collect()}
    assert found[case] == expected
    assert found["all"][0] == len(rows)


def test_case_files(spark):
    bad = {"risk_score": 90.0, "severity": "CRITICAL", "dlp_action": "BLOCK", "dlp_policy_rule": "DLP-003"}
    got = reviews.user_case_files(audit(
        spark, {}, bad | {"ml_score": 2.0, "resource": "SIEM"}, bad | {"ml_score": 5.0, "resource": None},
        {"risk_score": 40.0, "severity": "MEDIUM", "timestamp": on(1)}, {"dlp_action": "BLOCK"}, {"user_id": "calm"})).collect()
    assert len(got) == 1
    case = got[0].asDict()
    assert (case["n_events"], case["n_flagged"], case["n_critical"], case["n_blocked"]) == (5, 3, 2, 3)
    assert (case["resources"], case["dlp_rules"]) == (["HRIS", "SIEM"], ["DLP-003"])
    assert (case["top_event_id"], case["max_risk"], case["first_flagged"]) == (2, 90.0, on(1))
    assert case["recommendation"].startswith("BLOCK")


def test_financial_access(spark):
    got = reviews.financial_access_review(audit(spark, {"is_export": 1, "risk_score": 50.0}, {"is_failure": 1}, {"resource": "hris"},
                                                {"resource": "GL_System", "department": None})).collect()
    assert {(r["resource"], r["department"], r["n_events"], r["n_exports"], r["n_failures"], r["n_flagged"]) for r in got} == {
        ("HRIS", "HR", 2, 1, 1, 1), ("GL_System", None, 1, 0, 0, 0)}


def test_peer_outliers(spark):
    users = [(f"U{i}", "HR", "user", 9, 0.1, 0.9 if i == 0 else 0.1, 0.1, 2.0) for i in range(20)]
    users += [("thin", "HR", "user", 1, 1.0, 1.0, 1.0, 4.0), ("nowhere", None, "user", 9, 1.0, 1.0, 1.0, 4.0)]
    table = spark.createDataFrame(users, "user_id string, department string, privilege_level string, total_events long, pct_offhours double, "
                                         "pct_export double, pct_failure double, mean_sensitivity double")
    got = reviews.peer_group_outliers(table).collect()
    assert [(r["user_id"], r["habit"], r["n_peers"], round(r["peer_mean"], 6)) for r in got] == [("U0", "pct_export", 20, 0.14)]
    assert round(got[0]["z"], 6) == round(19 ** 0.5, 6)


def test_directory_reconciliation(spark):
    accounts = [("fine", True, 0), ("idle", True, 0), ("off", False, 1), ("twice", True, 0), ("twice", True, 0), ("never", None, None)]
    directory = spark.createDataFrame([(u, "HR", "user", dt.date(2026, 2, 1), a, s) for u, a, s in accounts],
                                      "user_id string, department string, privilege_level string, last_login date, is_active boolean, stale_account int")
    events = spark.createDataFrame([(u, dt.datetime(2026, 2, 10)) for u in ("fine", "off", "twice", "ghost", "ghost")],
                                   "user_id string, timestamp timestamp_ntz")
    got = reviews.directory_reconciliation(events, directory, directory.where("user_id <> 'twice'")).collect()
    assert {(r["user_id"], r["finding"], r["n_events"], r["department"]) for r in got} == {
        ("idle", "unused", 0, "HR"), ("never", "unused", 0, "HR"), ("off", "disabled_in_use", 1, "HR"), ("off", "stale_in_use", 1, "HR"),
        ("twice", "conflicting", 1, None), ("ghost", "unknown", 2, None)}


def test_rollout_review_swaps_with_its_models(spark, sf_dir):
    from accessrisk.plans.audit import AuditRun
    from accessrisk.plans.jobs import model_rollout_review
    base = sf_dir.rsplit("/", 1)[0] + "/sf0.001"
    one, two = "iforest-2025-12", "iforest-2026-02"
    there, back = model_rollout_review(spark, base, one, two), model_rollout_review(spark, base, two, one)
    swapped = {"new": "lost", "lost": "new", "moved": "moved"}
    rows = {(r["event_id"], r["risk_before"], r["severity_after"], r["alert_change"]) for r in there.collect()}
    assert rows and rows == {(r["event_id"], r["risk_after"], r["severity_before"], swapped[r["alert_change"]]) for r in back.collect()}
    assert model_rollout_review(spark, base, one, one).count() == 0
    # the risks are those of a whole scoring run with the model
    run = AuditRun.from_dir(spark, base)
    run.model_id = two
    scored = {r["event_id"]: (r["risk_score"], r["severity"]) for r in run.scored.collect()}
    assert all(scored[r["event_id"]] == (r["risk_after"], r["severity_after"]) for r in there.collect())
