"""Streaming risk scoring, inline DLP and alert routing over the feed, against saved history.

Baselines, the user dimension, the (user, resource) pairs already seen and the score distribution
are taken from the historical log once and saved beside the checkpoint: a restarted stream reads
them back and scores as before. Ranking inside each micro-batch would make risk depend on batch
size. Each micro-batch standardises its new events, joins the users, flags pairs seen neither in
history nor in earlier batches, scores the events with the saved model and places each score in
the saved distribution. Output is written per batch id, so a repeated batch replaces its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from accessrisk import config
from accessrisk.functions.exprs import timestamp_text
from accessrisk.operators import baselines as B
from accessrisk.operators import features as FE
from accessrisk.operators import forest as FO
from accessrisk.operators import ranking as RK
from accessrisk.operators.explain import recommendation, signals
from accessrisk.operators.joins import fits_broadcast
from accessrisk.operators.scoring import SCORED_COLUMNS, score_columns
from accessrisk.operators.standardise import clean_events
from accessrisk.plans.audit import AuditRun
from accessrisk.session import materialise, stage_path
from accessrisk.sources.tables import table_path
from accessrisk.streaming.feed_ingest import read_batches, start_feed, write_batch


PAIR_SCHEMA = "user_id string, resource string"


class FrozenHistory:
    """What the stream scores against: saved under ``folder`` at the first start, read back later."""

    def __init__(self, run: AuditRun, folder: str, model_id: str = config.DEFAULT_MODEL_ID):
        spark = run.spark
        self.forest = FO.load_forest(run.table("forest_node"), run.table("forest_model"), model_id)
        try:
            spark.read.parquet(f"{folder}/distribution")  # written last
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            scores = materialise(FO.score_counts(FO.score_vectors(run.features, self.forest)), "score_counts")
            materialise(run.users, "users", f"{folder}/users")
            materialise(run.pairs.select("user_id", "resource"), "pairs", f"{folder}/pairs")
            materialise(RK.weighted_distribution(scores, "n"), "distribution", f"{folder}/distribution")
        self.users = spark.read.parquet(f"{folder}/users")
        self.pairs = spark.read.parquet(f"{folder}/pairs")
        self.distribution = RK.read_distribution(spark.read.parquet(f"{folder}/distribution"))


def new_pairs(events: DataFrame, known: DataFrame) -> DataFrame:
    """First accesses of the batch to a (user, resource) that ``known`` lacks.

    Only the batch's own pairs are looked up: if they fit a broadcast, ``known`` is not shuffled.
    Events without a resource are a pair too, so nulls have to match.
    """
    same = F.expr("new.user_id <=> old.user_id and new.resource <=> old.resource")
    firsts = materialise(B.first_access_events(B.pair_activity(events)), "batch_pairs")
    asked = firsts.select("user_id", "resource")
    asked = F.broadcast(asked) if fits_broadcast(asked) else asked
    old = known.alias("old").join(asked.alias("new"), same, "left_semi").distinct()
    return firsts.alias("new").join(old.alias("old"), same, "left_anti")


def score_batch(batch: DataFrame, frozen: FrozenHistory, seen_pairs: DataFrame | None = None
                ) -> DataFrame:
    """Scored columns for a batch of raw log records without copies, against the saved history."""
    events = clean_events(batch)
    firsts = new_pairs(events, frozen.pairs if seen_pairs is None else frozen.pairs.unionByName(seen_pairs))
    scored = FO.score_vectors(FE.event_features(events, frozen.users, firsts), frozen.forest)
    ranked = RK.apply_score_distribution(scored, frozen.distribution)
    return score_columns(ranked).select(*SCORED_COLUMNS)


def siem_alerts(scored: DataFrame) -> DataFrame:
    """One message for every CRITICAL or HIGH event: its figures, reasons and advice as a JSON line."""
    alerts = scored.where(F.col("severity").isin("CRITICAL", "HIGH")).select(
        "event_id", "timestamp", "user_id", "username", "action", "resource", "risk_score", "severity",
        signals().alias("signals"), recommendation().alias("recommendation"))
    fields = [F.regexp_replace(timestamp_text("timestamp"), " ", "T").alias(c) if c == "timestamp" else F.col(c) for c in alerts.columns]
    return alerts.withColumn("message", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def start_risk_stream(spark: SparkSession, source: str, history: AuditRun, out: str,
                      checkpoint: str, *, result: Callable[[DataFrame], DataFrame] | None = None, **opts) -> StreamingQuery:
    """Score the feed's events as they come; ``result`` turns a batch's scores into what is written.

    ``opts``: see ``start_feed``.
    """
    base = checkpoint.rstrip("/")
    frozen = FrozenHistory(history, f"{base}_history")

    def score(batch: DataFrame, batch_id: int) -> None:
        # pairs of earlier batches: one small row per (user, resource), not per event
        earlier = read_batches(spark, f"{base}_pairs", PAIR_SCHEMA, batch_id)
        scored = score_batch(batch, frozen, earlier)
        write_batch(result(scored) if result else scored, out, batch_id)
        write_batch(batch.select("user_id", "resource").distinct(), f"{base}_pairs", batch_id)

    return start_feed(spark, source, score, f"{base}_quarantine", checkpoint, **opts)


def run_risk_stream(spark: SparkSession, base_dir: str, folder: str, **opts) -> DataFrame:
    history = AuditRun.from_dir(spark, base_dir)
    start_risk_stream(spark, table_path(base_dir, "log_feed"), history, f"{folder}/scored", f"{folder}/checkpoint",
                      **opts).awaitTermination()
    return spark.read.parquet(f"{folder}/scored").drop("batch_id")


def siem_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The messages that a whole feed sends to security monitoring."""
    return run_risk_stream(spark, base_dir, stage_path(spark, "siem_feed"), result=siem_alerts)
