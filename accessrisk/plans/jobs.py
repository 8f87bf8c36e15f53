"""Multi-stage jobs: fit and score, historical scoring, the scale benchmark, stage exports.

Each job builds on ``AuditRun`` and returns DataFrames; the ones that must
leave files behind (models, stage tables, CSV exports) take an output folder.
"""

from __future__ import annotations

import datetime as _dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import baselines as B
from accessrisk.operators import dlp as D
from accessrisk.operators import evaluate as E
from accessrisk.operators import explain as X
from accessrisk.operators import features as FE
from accessrisk.operators import forest as FO
from accessrisk.operators import ranking as RK
from accessrisk.operators import reports as R
from accessrisk.operators.scoring import SCORED_EVENTS_SQL, final_risk, scored_events, severity_of
from accessrisk.operators.tiling import tile_events
from accessrisk.plans.audit import AuditRun, shared_run, with_risk
from accessrisk.session import materialise, stage_path
from accessrisk.sources import csv_stage, model_store


# -- fitting ------------------------------------------------------------------

def fit_forest(features: DataFrame, *, n_estimators: int = config.N_ESTIMATORS,
               max_samples: int = config.MAX_SAMPLES, contamination: float = config.CONTAMINATION,
               seed: int = config.SEED) -> tuple[DataFrame, list, float, int]:
    """Fit scaler and forest on all events: (node table, scaler rows, offset, psi)."""
    stats = FO.scaler_stats(features).collect()
    n = features.count()
    if n == 0:
        raise ValueError("cannot fit a forest on an empty table")
    psi = min(max_samples, n)
    vectors = FO.scaled_vectors(features, stats)
    sample = FO.training_sample(vectors, n, n_estimators, max_samples, seed)
    sample = materialise(sample, "training_sample")
    nodes = materialise(FO.grow_forest(sample, psi, seed), "forest_nodes")
    by_pos = sorted(stats, key=lambda r: r["position"])
    params = {"scale_mean": [r["mean"] for r in by_pos], "scale_std": [r["scale"] for r in by_pos],
              "sample_size": psi, "offset": 0.0}
    unshifted = FO.flatten_forest(nodes.toPandas(), params)
    # raw = -s - offset with offset 0 here, so raw_score is -s
    scores = materialise(FO.score_counts(FO.score_vectors(features, unshifted), "raw_score"), "score_counts")
    offset = RK.exact_quantile(scores, "raw_score", contamination, weight="n")
    return nodes, by_pos, float(offset), psi


def fit_and_save(features: DataFrame, folder: str, model_id: str = "trained", seed: int = config.SEED,
                 n_estimators: int = config.N_ESTIMATORS, contamination: float = config.CONTAMINATION,
                 trained_at: _dt.datetime = _dt.datetime(2026, 3, 1)) -> tuple[DataFrame, DataFrame]:
    """Fit a forest on all events and save it under ``folder``; returns its node and parameter tables."""
    nodes, stats, offset, psi = fit_forest(features, n_estimators=n_estimators, contamination=contamination, seed=seed)
    params = model_store.model_row(features.sparkSession, model_id, trained_at, n_estimators, psi, contamination, offset,
                                   [r["mean"] for r in stats], [r["scale"] for r in stats])
    model_store.save_model(nodes, params, folder)
    return model_store.load_model_tables(features.sparkSession, folder)


def fit_isolation_forest(spark: SparkSession, base_dir: str, seed: int = config.SEED, model_dir: str | None = None) -> DataFrame:
    """The saved node table of a forest fitted on all events, with the model's offset on every row."""
    nodes, params = fit_and_save(shared_run(spark, base_dir).features_stage, model_dir or stage_path(spark, "model"), seed=seed)
    return nodes.drop("model_id").withColumn("offset", F.lit(params.first()["offset"]))


def train_and_score(spark: SparkSession, base_dir: str, *, model_dir: str | None = None,
                    model_id: str = "trained", seed: int = config.SEED,
                    n_estimators: int = config.N_ESTIMATORS,
                    contamination: float = config.CONTAMINATION) -> DataFrame:
    """Fit on all events, save the model, reload it and score the same events with it."""
    run = AuditRun.from_dir(spark, base_dir)
    node_table, model_table = fit_and_save(run.features_stage, model_dir or stage_path(spark, "model"), model_id, seed,
                                           n_estimators, contamination)
    run.forest = FO.load_forest(node_table, model_table, model_id)
    return run.scored


# -- historical baselines ---------------------------------------------------------

def historical_baseline_scoring(spark: SparkSession, base_dir: str,
                                cutoff: _dt.datetime = config.DEFAULT_CUTOFF,
                                model_id: str = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Score events at or after ``cutoff`` against baselines learned before it."""
    run = shared_run(spark, base_dir)
    events = run.events
    # a time-zone-free literal: naive datetimes would pass through the OS time zone
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    before = events.where(F.col("timestamp") < at)
    after = events.where(F.col("timestamp") >= at)
    base_before = B.user_baselines(before, run.profiles)
    roles_before = B.role_baselines(base_before)
    recent = after.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_recent"))
    users = FE.user_dimension(base_before, run.profiles, roles_before).join(recent, "user_id", "left")
    feats = FE.event_features(after, users, run.first_access, weight="n_recent")
    forest = FO.load_forest(run.table("forest_node"), run.table("forest_model"), model_id)
    return scored_events(with_risk(materialise(FO.score_vectors(feats, forest), "recent_scores")))


# -- comparing models ----------------------------------------------------------------

def compare_models(run: AuditRun, model_before: str, model_after: str) -> DataFrame:
    """Every event with its risk and severity under two saved models, each ranked by its own scores.

    Both models score the features in one pass.
    """
    names = {"before": model_before, "after": model_after}
    events = run.feature_rows
    for name, model_id in names.items():
        forest = FO.load_forest(run.table("forest_node"), run.table("forest_model"), model_id)
        events = FO.score_vectors(events, forest).drop("raw_score").withColumnRenamed("anomaly_score", f"score_{name}")
    events = materialise(events, "both_scores")
    for name in names:
        score = f"score_{name}"
        steps = RK.risk_steps(materialise(FO.score_counts(events, score), "score_counts"), score)
        events = (RK.apply_risk_steps(events, steps, score).withColumn(f"risk_{name}", final_risk(F.col("base_risk")))
                  .withColumn(f"severity_{name}", severity_of(F.col(f"risk_{name}"))).drop("base_risk", "ml_score"))
    return events


def model_rollout_review(spark: SparkSession, base_dir: str, model_before: str = "iforest-2025-12",
                         model_after: str = "iforest-2026-02", out_dir: str | None = None) -> DataFrame:
    """The events whose severity a new model would change.

    Writes ``band_changes``, the events counted per pair of severities, unchanged ones included.
    """
    folder = out_dir or stage_path(spark, "rollout")
    both = compare_models(shared_run(spark, base_dir), model_before, model_after)
    materialise(both.groupBy("severity_before", "severity_after").agg(F.count(F.lit(1)).alias("n_events")),
                "band_changes", f"{folder}/band_changes")
    alarm = {name: F.col(f"risk_{name}") >= F.lit(config.ANOMALY_THRESHOLD) for name in ("before", "after")}
    change = F.when(alarm["after"] & ~alarm["before"], "new").when(alarm["before"] & ~alarm["after"], "lost").otherwise("moved")
    return both.where("severity_before <> severity_after").select(
        "event_id", "timestamp", "user_id", "action", "resource", "risk_before", "severity_before", "risk_after",
        "severity_after", change.alias("alert_change"))


# -- scale benchmark ---------------------------------------------------------------

def tiled_scale_run(spark: SparkSession, base_dir: str, target_n: int = 1_000_000,
                    model_id: str = config.DEFAULT_MODEL_ID) -> tuple[DataFrame, dict]:
    """Tile, rebuild baselines and features on the large table, score with a saved model.

    Every stage is forced in full (written) and timed; returns the scores and the times.
    """
    times: dict[str, float] = {}
    run = shared_run(spark, base_dir)
    keys = ("event_id", "tile_copy")
    t = time.perf_counter()
    tiled = materialise(tile_events(run.events, target_n), "tiled_events")
    times["tiling"] = time.perf_counter() - t
    t = time.perf_counter()
    pairs = materialise(B.pair_activity(tiled, keys), "tiled_pairs")
    baselines = materialise(B.user_baselines_from_pairs(pairs, run.profiles), "tiled_baselines")
    roles = B.role_baselines(baselines)
    times["baselines"] = time.perf_counter() - t
    t = time.perf_counter()
    users = FE.user_dimension(baselines, run.profiles, roles)
    feats = materialise(FE.event_features(tiled, users, B.first_access_events(pairs), keys),
                        "tiled_features")
    times["features"] = time.perf_counter() - t
    t = time.perf_counter()
    forest = FO.load_forest(run.table("forest_node"), run.table("forest_model"), model_id)
    scores = materialise(FO.score_vectors(feats, forest)
                         .select("event_id", "tile_copy", "user_id", "anomaly_score"),
                         "tiled_scores")
    times["scoring"] = time.perf_counter() - t
    return scores, times


def tiled_scale_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scores of ``tiled_scale_run``; its stage times are written as the table ``stage_times``."""
    scores, times = tiled_scale_run(spark, base_dir)
    table = spark.createDataFrame(list(times.items()), "stage string, seconds double")
    materialise(table, "stage_times", f"{out_dir or stage_path(spark, 'benchmark')}/stage_times")
    return scores


# -- exports ------------------------------------------------------------------------

PROMPT_SCHEMA = ("event_id bigint, user_id string, username string, timestamp timestamp_ntz, "
                 "risk_score double, severity string, llm_prompt string")


def csv_stage_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Write the incident report and prompts as headed CSV and read the prompts back."""
    run = shared_run(spark, base_dir)
    report = materialise(X.incident_report(run.scored), "incident_report")
    prompts = X.llm_prompts(report)
    folder = out_dir or stage_path(spark, "csv")
    csv_stage.write_csv(report, f"{folder}/incident_report")
    csv_stage.write_csv(prompts, f"{folder}/llm_prompts")
    report_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema.fields)
    back = csv_stage.read_csv(spark, f"{folder}/incident_report", report_schema)
    if back.exceptAll(report).count() or report.exceptAll(back).count():
        raise ValueError("the incident report changed on its way through CSV")
    return csv_stage.read_csv(spark, f"{folder}/llm_prompts", PROMPT_SCHEMA)


def end_to_end_audit_run(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Whole audit from the raw log and directory, writing every stage; returns a manifest.

    The events are scored with a forest fitted on them, which is saved under ``model``.
    """
    folder = out_dir or stage_path(spark, "audit")
    run = AuditRun.from_dir(spark, base_dir, folder=folder)
    run.forest = FO.load_forest(*fit_and_save(run.features_stage, f"{folder}/model"), "trained")
    scored = run.scored
    evaluated = run.evaluated
    report = materialise(X.incident_report(scored), "incident_report", f"{folder}/incident_report")
    stages = {
        "standardised_events": materialise(run.events, "standardised_events", f"{folder}/standardised_events"),
        "standardised_profiles": run.profiles,
        "duplicate_profiles": run.duplicate_profiles,
        "user_baselines": run.baselines,
        "role_baselines": run.roles,
        "event_features": run.features_stage,
        "scored_events": scored,
        "evaluated_events": evaluated,
        "dlp_audit_log": run.audit_log,
        "incident_report": report,
    }
    rows = [(name, f"{folder}/{name}", df.count()) for name, df in stages.items()]
    csv_stage.write_csv(report, f"{folder}/csv/incident_report")
    csv_stage.write_csv(X.llm_prompts(report), f"{folder}/csv/llm_prompts")
    metrics = E.detection_metrics(evaluated)
    metrics.write.mode("overwrite").parquet(f"{folder}/detection_metrics")
    rows.append(("detection_metrics", f"{folder}/detection_metrics", 1))
    return spark.createDataFrame(rows, "stage string, path string, n_rows bigint")


def investigation_dashboard(spark: SparkSession, base_dir: str, min_risk: float = 50.0,
                            severities=("CRITICAL", "HIGH"), departments=()) -> DataFrame:
    """Every dashboard panel from one stored audit table, as (panel, row as JSON)."""
    run = shared_run(spark, base_dir)
    audit = run.audit_log
    evaluated = E.evaluated_events(audit)
    alerts = R.filter_alerts(audit, min_risk, severities, departments)
    listed = audit.where(R.alert_filter(min_risk, severities, departments))  # what the picker offers
    chosen = alerts.orderBy("rank").select("event_id").first()
    panels = {
        "overview_kpis": R.overview_kpis(audit),
        "severity_distribution": R.severity_distribution(audit),
        "department_risk": R.department_risk(audit),
        "monthly_risk": R.monthly_risk(audit),
        "flagged_timeline": R.flagged_timeline(audit),
        "filter_alerts": alerts,
        "top_alerts": R.top_alerts(listed, 50),
        "alert_context": X.alert_context(audit, chosen["event_id"] if chosen else -1),
        "dlp_summary": D.dlp_summary(audit),
        "dlp_rules_fired": D.dlp_rules_fired(audit).where(F.col("dlp_policy_rule") != "DLP-000"),
        "dlp_block_queue": D.dlp_queue(audit, "BLOCK", 5),
        "dlp_quarantine_queue": D.dlp_queue(audit, "QUARANTINE", 5),
        "detection_metrics": E.detection_metrics(evaluated),
        "severity_precision": E.severity_precision(evaluated),
        "threshold_sweep": E.threshold_sweep(evaluated),
    }
    out = None
    for name, df in panels.items():
        part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB): two whole scoring runs side by side.
MODEL_ROLLOUT_REVIEW_SQL = f"""
SELECT event_id, a."timestamp", a.user_id, a.action, a.resource, b.risk_score AS risk_before, b.severity AS severity_before,
       a.risk_score AS risk_after, a.severity AS severity_after,
       CASE WHEN a.is_anomaly > b.is_anomaly THEN 'new' WHEN a.is_anomaly < b.is_anomaly THEN 'lost' ELSE 'moved' END AS alert_change
FROM ({SCORED_EVENTS_SQL.replace(config.DEFAULT_MODEL_ID, "iforest-2025-12")}) b
JOIN ({SCORED_EVENTS_SQL}) a USING (event_id) WHERE a.severity <> b.severity"""
