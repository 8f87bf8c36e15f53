"""Baselines and scores that grow night by night, with every version kept.

All events received on one date are that night's load, however old they are. The store keeps each
night's activity per user and resource as sums, so a version is an addition of nights, not a
new pass over the log. Each night is a partition of its own: loading it again replaces it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import accounts as AC
from accessrisk.operators import baselines as B
from accessrisk.operators import features as FE
from accessrisk.operators import standardise as S
from accessrisk.operators.forest import FlatForest, load_forest, score_vectors
from accessrisk.operators.joins import dimension_join
from accessrisk.operators.ranking import nightly_rank
from accessrisk.operators.scoring import score_columns
from accessrisk.plans.audit import shared_run
from accessrisk.session import materialise, stage_path
from accessrisk.sources.tables import read_named

SUMS = ("n_offhours", "n_weekend", "n_export", "n_failure", "sum_sensitivity")
SCORE_COLUMNS = ("event_id", "scored_on", "baseline_date", "timestamp", "user_id", "action", "resource",
                 "is_first_time_resource", "ml_score", "risk_score", "severity", "is_anomaly")
#: What the baselines and scores need of an event.
EVENT_COLUMNS = ("event_id", "timestamp", "user_id", "action", "resource", "time_classification", "sensitivity_score",
                 "time_risk_score", "action_risk_score", "is_weekend", "is_offhours", "is_export", "is_failure", "received_at")
#: What the rules that raise or cap a risk need besides the columns of the result.
RULE_COLUMNS = ("time_classification", "sensitivity_score", "is_offhours", "is_export", "is_failure", "cross_dept_access",
                "priv_mismatch", "admin_op_by_nonadmin", "stale_account_active")
VERSION_COLUMNS = ("user_id", "refresh_date") + B.USER_BASELINE_COLUMNS[1:14]


def received_events(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """The standardised log with the date of ``received_at`` as ``refresh_date``, stored by account; and the busy accounts."""
    events, busy = AC.events_by_account(log, EVENT_COLUMNS)
    return events.withColumn("refresh_date", F.to_date("received_at")), busy


def baseline_versions(nights: DataFrame) -> DataFrame:
    """A baseline for every user and night with new events, over all the user's nights up to it.

    ``nights`` has one row per user, resource and night. The most used resource needs no recount:
    counts only grow, so the best count of all nights so far is the best one now.
    """
    up_to_now = (Window.unboundedPreceding, Window.currentRow)
    pair = Window.partitionBy("user_id", "resource").orderBy("refresh_date").rowsBetween(*up_to_now)
    known = F.col("resource").isNotNull()
    counted = nights.withColumns({
        "_uses": F.when(known, F.struct((-F.sum("n_events").over(pair)).alias("less"), "resource")),
        "_new": F.when(known & (F.count(F.lit(1)).over(pair) == 1), 1).otherwise(0)})
    nightly = counted.groupBy("user_id", "refresh_date").agg(
        *(F.sum(c).alias(c) for c in ("n_events", "_new", *SUMS)), F.max("max_sensitivity").alias("max_sensitivity"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.min("_uses").alias("_uses"))
    user = Window.partitionBy("user_id").orderBy("refresh_date").rowsBetween(*up_to_now)

    def total(name: str) -> Column:
        return F.sum(name).over(user)

    rolled = nightly.select(
        "user_id", "refresh_date", total("n_events").alias("total_events"), total("_new").alias("n_unique_resources"),
        *(total(c).alias(c) for c in SUMS), F.max("max_sensitivity").over(user).alias("max_sensitivity"),
        F.min("first_seen").over(user).alias("first_seen"), F.max("last_seen").over(user).alias("last_seen"),
        F.min("_uses").over(user)["resource"].alias("top_resource"))
    return rolled.select("user_id", "refresh_date", *B.habit_columns(*SUMS))


def _write_nights(table: DataFrame, path: str, night: str) -> None:
    """Write each night of ``table`` as a partition of its own; all other nights stay."""
    (table.hint("rebalance", F.col(night)).write.mode("overwrite").partitionBy(night)
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def load_nights(log: DataFrame, store: str) -> DataFrame:
    """Fold the events of ``log`` into the baseline store and return all its versions.

    ``log`` holds whole nights, usually one. Nights from the first loaded one on get new
    versions; earlier ones stay as they are. Loading a night twice changes nothing.
    """
    return add_nights(received_events(log)[0], store)


def add_nights(events: DataFrame, store: str) -> DataFrame:
    """``load_nights`` for events that are stored by account already."""
    spark = events.sparkSession
    loaded = B.pair_activity(events, by=("user_id", "resource", "refresh_date")).drop("first_event_id")
    schema = loaded.schema
    first = events.agg(F.min("refresh_date")).first()[0]
    if first is not None:
        _write_nights(loaded, f"{store}/nights", "refresh_date")
        nights = spark.read.schema(schema).parquet(f"{store}/nights")
        users = nights.where(F.col("refresh_date") >= first).select("user_id").distinct()
        versions = baseline_versions(nights.join(users, "user_id", "left_semi"))
        _write_nights(versions.where(F.col("refresh_date") >= first), f"{store}/versions", "refresh_date")
    return spark.read.parquet(f"{store}/versions").select(*VERSION_COLUMNS)


# -- scores with what was known by then -------------------------------------------------

def roles_by_night(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Role baselines over all users' latest versions before each date ``scored_on``.

    A version changes its role's sums by its difference to the user's version before; the sums
    so far are the role's state. One row a role and night reaches the ordered windows.
    """
    habits = ("pct_offhours", "pct_export", "mean_sensitivity", "pct_failure")
    user = Window.partitionBy("user_id").orderBy("refresh_date")
    changes = versions.join(profiles.select("user_id", "privilege_level").where("privilege_level is not null"), "user_id").select(
        "privilege_level", "refresh_date", F.when(F.lag("refresh_date").over(user).isNull(), 1).otherwise(0).alias("users"),
        *((F.col(h) - F.coalesce(F.lag(h).over(user), F.lit(0.0))).alias(h) for h in habits))
    nightly = changes.groupBy("privilege_level", "refresh_date").agg(*(F.sum(c).alias(c) for c in ("users", *habits)))
    role = Window.partitionBy("privilege_level").orderBy("refresh_date")
    last = F.lit(versions.agg(F.max("refresh_date")).first()[0]).cast("date")
    so_far = role.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = nightly.select(
        "privilege_level", *((F.sum(h).over(so_far) / F.sum("users").over(so_far)).alias(r) for h, r in zip(habits, B.ROLE_COLUMNS)),
        F.date_add("refresh_date", 1).alias("_from"), F.coalesce(F.lead("refresh_date").over(role), last).alias("_to"))
    days = F.when(F.col("_from") <= F.col("_to"), F.sequence("_from", "_to"))
    return state.withColumn("scored_on", F.explode(days)).drop("_from", "_to")


def nightly_features(events: DataFrame, busy: list[str], versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every event with ``scored_on``, ``baseline_date`` and the features known on that date.

    A user has a version for each night with events, so the one before is found by its place. All
    that was known of a user, by night, goes to their events as one map: the log stays where it lies.
    """
    user = Window.partitionBy("user_id").orderBy("refresh_date")
    before = versions.where("refresh_date is not null").select(
        "user_id", F.col("refresh_date").alias("scored_on"), F.lag("refresh_date").over(user).alias("baseline_date"),
        *(F.lag(c).over(user).alias(c) for c in (*FE.HABIT_COLUMNS, "total_events")))
    people = profiles.select("user_id", "department", "privilege_level", "stale_account")
    before = before.join(people.select("user_id", "privilege_level"), "user_id", "left")
    before = FE.with_fallback(dimension_join(before, roles_by_night(versions, profiles), ["privilege_level", "scored_on"]))
    night = F.struct("scored_on", F.struct("baseline_date", *FE.HABIT_COLUMNS))
    known = before.groupBy("user_id").agg(F.map_from_entries(F.collect_list(night)).alias("_nights"))
    firsts = events.groupBy("user_id", "resource").agg(B.event_id_of_key(F.min(B.first_event_key("received_at"))).alias("event_id"))
    joined = AC.with_accounts(events.withColumnRenamed("refresh_date", "scored_on"), busy, known.join(people, "user_id", "left"),
                              firsts.select("user_id", "event_id"))
    joined = joined.withColumn("_known", F.col("_nights")[F.col("scored_on")]).select("*", "_known.*")
    return joined.withColumns(FE.deviation_features()).withColumns(FE.policy_flags()).select(
        *dict.fromkeys(("event_id", "timestamp", "user_id", "action", "resource", *RULE_COLUMNS, *config.FEATURE_COLUMNS)),
        "scored_on", "baseline_date")


def score_nights(log: DataFrame, store: str, profiles: DataFrame, forest: FlatForest, since: _dt.date | None = None) -> DataFrame:
    """Score each event of ``log`` once, on the date it was received, with only what was known by then.

    An event's rank is taken among all events received up to its night, so a late event changes no
    score of an earlier night. ``log`` is the whole log and ``store`` holds its baseline versions;
    the nights from ``since`` on are written to its table ``scores``, which is returned. Scoring a
    night again replaces it by the same rows.
    """
    return add_scores(*received_events(log), store, profiles, forest, since)


def add_scores(events: DataFrame, busy: list[str], store: str, profiles: DataFrame, forest: FlatForest,
               since: _dt.date | None = None) -> DataFrame:
    """``score_nights`` for events that are stored by account already."""
    spark = events.sparkSession
    versions = spark.read.parquet(f"{store}/versions")
    scored = score_vectors(nightly_features(events, busy, versions, profiles), forest).select(
        *SCORE_COLUMNS[:8], *RULE_COLUMNS, "anomaly_score")
    ranked = score_columns(nightly_rank(materialise(scored, "nightly_scores"), "scored_on")).select(*SCORE_COLUMNS)
    _write_nights(ranked if since is None else ranked.where(F.col("scored_on") >= F.lit(since)), f"{store}/scores", "scored_on")
    return spark.read.parquet(f"{store}/scores").select(*SCORE_COLUMNS)


# -- as named queries -----------------------------------------------------------------------

def nightly_baseline_refresh(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Every version of every user's baseline, from the log of a folder of tables."""
    return load_nights(read_named(spark, base_dir, "access_log"), store or stage_path(spark, "nightly"))


def nightly_risk_scoring(spark: SparkSession, base_dir: str, store: str | None = None,
                         model_id: str = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Every event's score on the night it was received, with the baselines of the night before."""
    run, store = shared_run(spark, base_dir), store or stage_path(spark, "nightly")
    events, busy = received_events(run.access_log)
    add_nights(events, store)
    forest = load_forest(run.table("forest_node"), run.table("forest_model"), model_id)
    return add_scores(events, busy, store, run.profiles, forest)


# Reference SQL (DuckDB): every version of the baselines from all events received by then.
NIGHTLY_BASELINE_REFRESH_SQL = f"""WITH {S.STANDARDISED_EVENTS_CTE},
received AS (
  SELECT e.*, CAST(d.received_at AS DATE) AS night FROM standardised_events e JOIN std_dedup d USING (event_id)),
versions AS (SELECT DISTINCT user_id, night AS refresh_date FROM received),
known AS (SELECT v.refresh_date, r.* FROM versions v JOIN received r ON r.user_id = v.user_id AND r.night <= v.refresh_date),
favourites AS (
  SELECT user_id, refresh_date, resource AS top_resource FROM known WHERE resource IS NOT NULL
  GROUP BY user_id, refresh_date, resource
  QUALIFY row_number() OVER (PARTITION BY user_id, refresh_date ORDER BY count(*) DESC, resource) = 1),
figures AS (
  SELECT user_id, refresh_date, count(*) AS total_events, count(DISTINCT resource) AS n_unique_resources,
         avg(is_offhours) AS pct_offhours, avg(is_weekend) AS pct_weekend, avg(is_export) AS pct_export,
         avg(is_failure) AS pct_failure, avg(sensitivity_score) AS mean_sensitivity,
         max(sensitivity_score) AS max_sensitivity, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
         (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) // 86400000000 + 1 AS active_days
  FROM known GROUP BY user_id, refresh_date)
SELECT f.*, round_even(total_events / active_days * 100, 0) / 100 AS avg_daily_events, top_resource
FROM figures f LEFT JOIN favourites USING (user_id, refresh_date)"""
