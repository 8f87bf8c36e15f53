"""The open-ended jobs: the whole audit run writes every stage; the dashboard yields every panel."""

import os
import tempfile

from pyspark.sql import functions as F

from accessrisk.plans.jobs import end_to_end_audit_run, investigation_dashboard
from tests.conftest import data_root


def test_whole_run_writes_every_stage(spark):
    base = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="audit-run-")
    manifest = {r.stage: r for r in end_to_end_audit_run(spark, base, out).collect()}
    for stage in ("standardised_events", "standardised_profiles", "user_baselines", "role_baselines",
                  "event_features", "scored_events", "evaluated_events", "dlp_audit_log",
                  "incident_report", "detection_metrics"):
        assert stage in manifest and os.path.isdir(manifest[stage].path)
    events = manifest["standardised_events"].n_rows
    assert manifest["scored_events"].n_rows == manifest["dlp_audit_log"].n_rows == events
    assert os.path.isdir(f"{out}/csv/llm_prompts")


def test_dashboard_has_every_panel(spark):
    base = os.path.join(data_root(), "sf0.001")
    panels = {r.panel: r.n for r in investigation_dashboard(spark, base)
              .groupBy("panel").agg(F.count("*").alias("n")).collect()}
    assert panels["overview_kpis"] == 1 and panels["severity_distribution"] == 4
    assert panels["threshold_sweep"] == 13 and panels["alert_context"] == 1
    assert {"dlp_summary", "dlp_rules_fired", "filter_alerts", "top_alerts", "monthly_risk",
            "department_risk", "flagged_timeline", "detection_metrics"} <= set(panels)
