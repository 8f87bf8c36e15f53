"""Named queries: each takes (spark, base_dir) -- a folder of Parquet input tables -- and
returns the result DataFrame of one audit job or report with its default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import baselines as B
from accessrisk.operators import dlp as D
from accessrisk.operators import evaluate as E
from accessrisk.operators import explain as X
from accessrisk.operators import features as FE
from accessrisk.operators import ranking as RK
from accessrisk.operators import reports as R
from accessrisk.operators import reviews as RV
from accessrisk.operators.features import POLICY_FLAG_COLUMNS
from accessrisk.operators.tiling import tile_events
from accessrisk.plans.audit import AuditRun, shared_run
from accessrisk.session import materialise, stage_path
from accessrisk.sources.csv_stage import write_csv


def _run(spark: SparkSession, base_dir: str) -> AuditRun:
    return shared_run(spark, base_dir)


# -- ingest -------------------------------------------------------------------
def standardised_events(spark, base_dir):
    """The standardised log; the directory is checked and stored with it."""
    run = _run(spark, base_dir)
    _, events = run.profiles, run.events  # each is stored when it is first asked for
    return events


def standardised_profiles(spark, base_dir): return _run(spark, base_dir).profiles
def duplicate_profiles(spark, base_dir): return _run(spark, base_dir).duplicate_profiles


def ingest_summary(spark, base_dir):
    run = _run(spark, base_dir)
    # the pair table is only worth using if another query has built it
    return R.ingest_summary(run.log, run.profiles, run.__dict__.get("pairs"))


def category_breakdown(spark, base_dir): return R.category_breakdown(_run(spark, base_dir).log)
def hourly_volume(spark, base_dir): return R.hourly_volume(_run(spark, base_dir).log)
def monthly_volume(spark, base_dir): return R.monthly_volume(_run(spark, base_dir).log)
def tiled_events(spark, base_dir): return tile_events(_run(spark, base_dir).events)


# -- baselines ----------------------------------------------------------------
def user_baselines(spark, base_dir):
    """The user baselines; the role baselines made from them are stored as well."""
    run = _run(spark, base_dir)
    baselines, _ = run.baselines, run.roles
    return baselines


def role_baselines(spark, base_dir): return _run(spark, base_dir).roles
def user_resource_sets(spark, base_dir): return B.user_resource_sets(_run(spark, base_dir).pairs)
def privilege_summary(spark, base_dir): return R.privilege_summary(_run(spark, base_dir).baselines)
def account_summary(spark, base_dir): return R.account_summary(_run(spark, base_dir).baselines)
def baseline_sample(spark, base_dir): return R.baseline_sample(_run(spark, base_dir).baselines)


def describe_baselines(spark, base_dir):
    return R.describe(_run(spark, base_dir).baselines, R.BASELINE_RATE_COLUMNS)


def offhours_by_privilege(spark, base_dir):
    return R.offhours_by_privilege(_run(spark, base_dir).baselines)


def inactivity_histogram(spark, base_dir):
    return R.inactivity_histogram(_run(spark, base_dir).baselines)


# -- features -----------------------------------------------------------------
def event_features(spark, base_dir): return _run(spark, base_dir).features_stage
def first_access_events(spark, base_dir): return _run(spark, base_dir).first_access.select(
    "user_id", "resource", "first_event_id", "first_seen", "n_events")


def access_policy_flags(spark, base_dir):
    return _run(spark, base_dir).feature_rows.select("event_id", *POLICY_FLAG_COLUMNS)


def feature_vectors(spark, base_dir): return FE.feature_vectors(_run(spark, base_dir).features_stage)
def feature_summary(spark, base_dir): return R.feature_summary(_run(spark, base_dir).feature_rows)


def describe_features(spark, base_dir):
    return R.describe(_run(spark, base_dir).features_stage, config.FEATURE_COLUMNS)


def approx_describe_features(spark, base_dir):
    return R.describe(_run(spark, base_dir).features_stage, config.FEATURE_COLUMNS, approximate=True)


def feature_correlations(spark, base_dir): return R.feature_correlations(_run(spark, base_dir).features_stage)
def top_habit_deviations(spark, base_dir): return R.top_habit_deviations(_run(spark, base_dir).features_stage)


def feature_scaler_stats(spark, base_dir):
    from accessrisk.operators.forest import scaler_stats
    return scaler_stats(_run(spark, base_dir).features_stage)


# -- scoring ------------------------------------------------------------------
def saved_model_scores(spark, base_dir):
    return _run(spark, base_dir).model_scores.select("event_id", "raw_score", "anomaly_score")


def percentile_risk(spark, base_dir):
    scores = _run(spark, base_dir).model_scores.select("event_id", "anomaly_score")
    return RK.percentile_risk(scores).select("event_id", "base_risk", "ml_score")


def approx_percentile_risk(spark, base_dir):
    scores = _run(spark, base_dir).model_scores.select("event_id", "anomaly_score")
    return RK.approx_percentile_risk(scores).select("event_id", "base_risk", "ml_score")


def scored_events(spark, base_dir): return _run(spark, base_dir).scored


# -- evaluation ---------------------------------------------------------------
def pseudo_labels(spark, base_dir): return E.pseudo_labels(_run(spark, base_dir).features_stage)
def evaluated_events(spark, base_dir): return _run(spark, base_dir).evaluated


def detection_metrics(spark, base_dir, threshold: int = config.DEFAULT_THRESHOLD):
    return E.detection_metrics(_run(spark, base_dir).evaluated, threshold)


def confusion_matrix(spark, base_dir): return E.confusion_matrix(_run(spark, base_dir).evaluated)


def metric_targets(spark, base_dir):
    return E.metric_targets(E.detection_metrics(_run(spark, base_dir).evaluated))


def threshold_sweep(spark, base_dir): return E.threshold_sweep(_run(spark, base_dir).evaluated)


def best_threshold(spark, base_dir):
    return E.best_threshold(E.threshold_sweep(_run(spark, base_dir).evaluated))


def severity_precision(spark, base_dir): return E.severity_precision(_run(spark, base_dir).evaluated)
def feature_importance(spark, base_dir): return E.feature_importance(_run(spark, base_dir).scored)


# -- explanations ---------------------------------------------------------------
def alert_signals(spark, base_dir): return X.alert_signals(_run(spark, base_dir).scored)


def incident_report(spark, base_dir, top_n: int = 20, out_dir: str | None = None):
    """The riskiest events with their narratives, also written as headed CSV: ``incident_report``."""
    report = materialise(X.incident_report(_run(spark, base_dir).scored, top_n), "incident_report")
    write_csv(report, f"{out_dir or stage_path(spark, 'reports')}/incident_report")
    return report


def llm_prompts(spark, base_dir, top_n: int = 20, out_dir: str | None = None):
    """The prompts for the reported events, also written as headed CSV: ``llm_prompts``."""
    prompts = X.llm_prompts(materialise(X.incident_report(_run(spark, base_dir).scored, top_n), "incident_report"))
    write_csv(prompts, f"{out_dir or stage_path(spark, 'reports')}/llm_prompts")
    return prompts


def alert_context(spark, base_dir, event_id: int | None = None):
    """Investigation view of one alert; by default the riskiest event."""
    scored = _run(spark, base_dir).risks
    if event_id is None:
        top = scored.orderBy(*X.alert_order()).select("event_id").first()
        event_id = top["event_id"] if top else -1
    return X.alert_context(scored, event_id)


# -- DLP ----------------------------------------------------------------------
def dlp_audit_log(spark, base_dir): return _run(spark, base_dir).audit_log
def dlp_summary(spark, base_dir): return D.dlp_summary(_run(spark, base_dir).audit_log)
def dlp_rules_fired(spark, base_dir): return D.dlp_rules_fired(_run(spark, base_dir).audit_log)
def dlp_queue(spark, base_dir, verdict: str = "BLOCK"): return D.dlp_queue(_run(spark, base_dir).audit_log, verdict)


# -- reviews --------------------------------------------------------------------
def user_case_files(spark, base_dir): return RV.user_case_files(_run(spark, base_dir).audit_log)
def false_positive_review(spark, base_dir): return RV.false_positive_review(E.evaluated_events(_run(spark, base_dir).risks))


def financial_access_review(spark, base_dir, systems=RV.FINANCIAL_SYSTEMS):
    return RV.financial_access_review(_run(spark, base_dir).audit_log, systems)


def peer_group_outliers(spark, base_dir, min_events: int = 5, min_z: float = 3.0):
    return RV.peer_group_outliers(_run(spark, base_dir).baselines, min_events, min_z)


def directory_reconciliation(spark, base_dir):
    run = _run(spark, base_dir)
    return RV.directory_reconciliation(run.log, run.user_profile, run.profiles, run.as_of)


# -- dashboards -----------------------------------------------------------------
def risk_summary(spark, base_dir): return R.risk_summary(_run(spark, base_dir).risks)
def severity_distribution(spark, base_dir): return R.severity_distribution(_run(spark, base_dir).risks)
def risk_histogram(spark, base_dir): return R.risk_histogram(_run(spark, base_dir).risks)
def department_risk(spark, base_dir): return R.department_risk(_run(spark, base_dir).risks)
def monthly_risk(spark, base_dir): return R.monthly_risk(_run(spark, base_dir).risks)
def list_departments(spark, base_dir): return R.list_departments(_run(spark, base_dir).risks)


def filter_alerts(spark, base_dir, min_risk: float = 50.0, severities=("CRITICAL", "HIGH"), departments=()):
    return R.filter_alerts(_run(spark, base_dir).risks, min_risk, severities, departments)


def flagged_timeline(spark, base_dir): return R.flagged_timeline(_run(spark, base_dir).risks)
def top_alerts(spark, base_dir, k: int = 5): return R.top_alerts(_run(spark, base_dir).risks, k)
def overview_kpis(spark, base_dir): return R.overview_kpis(_run(spark, base_dir).audit_log)


# -- feed, model fitting and multi-stage jobs -------------------------------------------
def json_feed_events(spark, base_dir):
    """The feed's events, stored as a log table next to the quarantine of invalid messages."""
    from accessrisk.plans.ingest import store_feed
    return store_feed(_run(spark, base_dir).table("log_feed"), stage_path(spark, "feed"))[0]


def feed_quarantine(spark, base_dir):
    from accessrisk.sources.feed import feed_quarantine as quarantine
    return quarantine(_run(spark, base_dir).table("log_feed"))


def feed_stream_ingest(spark, base_dir):
    from accessrisk.sources.tables import table_path
    from accessrisk.streaming.feed_ingest import run_feed_ingest
    return run_feed_ingest(spark, table_path(base_dir, "log_feed"), stage_path(spark, "feed_ingest"))


def streaming_risk_scoring(spark, base_dir):
    from accessrisk.streaming.risk_stream import run_risk_stream
    return run_risk_stream(spark, base_dir, stage_path(spark, "risk_stream"))


def streaming_dlp_enforcement(spark, base_dir):
    from accessrisk.streaming.risk_stream import run_risk_stream
    return run_risk_stream(spark, base_dir, stage_path(spark, "dlp_stream"), result=D.dlp_audit_log)


def fit_isolation_forest(spark, base_dir):
    from accessrisk.plans.jobs import fit_isolation_forest as fit
    return fit(spark, base_dir)


def train_and_score(spark, base_dir):
    from accessrisk.plans.jobs import train_and_score as train
    return train(spark, base_dir)


def historical_baseline_scoring(spark, base_dir):
    from accessrisk.plans.jobs import historical_baseline_scoring as historical
    return historical(spark, base_dir)


def tiled_scale_scoring(spark, base_dir):
    from accessrisk.plans.jobs import tiled_scale_scoring as tiled
    return tiled(spark, base_dir)


def csv_stage_round_trip(spark, base_dir):
    from accessrisk.plans.jobs import csv_stage_round_trip as round_trip
    return round_trip(spark, base_dir)


def end_to_end_audit_run(spark, base_dir):
    from accessrisk.plans.jobs import end_to_end_audit_run as whole_run
    return whole_run(spark, base_dir)


def investigation_dashboard(spark, base_dir):
    from accessrisk.plans.jobs import investigation_dashboard as dashboard
    return dashboard(spark, base_dir)
