"""One audit run: the shared intermediate tables, built lazily and at most once.

Stage boundaries that feed more than one consumer are materialised as
Parquet in the shared checkpoint folder (see ``accessrisk.session``), which
both cuts lineage and keeps a Python scorer from running twice.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import accounts as AC
from accessrisk.operators import baselines as B
from accessrisk.operators import features as FE
from accessrisk.operators import standardise as S
from accessrisk.session import materialise
from accessrisk.sources.tables import read_named


class AuditRun:
    """Lazily built tables of one audit over a given access log and directory."""

    def __init__(self, spark: SparkSession, access_log: DataFrame, user_profile: DataFrame, *,
                 as_of: _dt.date = config.DEFAULT_AS_OF, stage: bool = True,
                 base_dir: str | None = None, folder: str | None = None):
        self.spark = spark
        self.access_log = access_log
        self.user_profile = user_profile
        self.as_of = as_of
        self.stage = stage
        self.base_dir = base_dir
        self.folder = folder  # where the stage tables are to stay; a folder of their own each if None

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kwargs) -> AuditRun:
        """An audit over the ``access_log`` and ``user_profile`` tables of a folder."""
        return cls(spark, read_named(spark, base_dir, "access_log"),
                   read_named(spark, base_dir, "user_profile"), base_dir=base_dir, **kwargs)

    def table(self, name: str) -> DataFrame:
        """Another Parquet table of the same input folder (models, feed)."""
        if self.base_dir is None:
            raise ValueError(f"no input folder to read {name} from")
        return read_named(self.spark, self.base_dir, name)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialise(df, name, self.folder and f"{self.folder}/{name}") if self.stage else df

    # -- ingest ------------------------------------------------------------
    @cached_property
    def _by_account(self) -> tuple[DataFrame, list[str]]:
        return AC.events_by_account(self.access_log)

    @cached_property
    def events(self) -> DataFrame:
        return self._by_account[0].select(*S.STANDARDISED_EVENT_COLUMNS)

    @property
    def log(self) -> DataFrame:
        """The standardised events for a single pass: the stored stage if there is one already.

        A report that reads two columns once is then not made to store the whole log first.
        """
        if "events" in self.__dict__:
            return self.events
        return S.standardise_events(self.access_log)

    @cached_property
    def _profile_versions(self) -> DataFrame:
        return S.split_profiles(self.user_profile, self.as_of)[0]

    @cached_property
    def profiles(self) -> DataFrame:
        return self._keep(S.accepted_profiles(self._profile_versions, self.as_of), "standardised_profiles")

    @cached_property
    def duplicate_profiles(self) -> DataFrame:
        return self._keep(S.rejected_profiles(self._profile_versions), "duplicate_profiles")

    # -- baselines ---------------------------------------------------------
    @cached_property
    def pairs(self) -> DataFrame:
        return self._keep(B.pair_activity(self.events), "pair_activity")

    @cached_property
    def baselines(self) -> DataFrame:
        return self._keep(B.user_baselines_from_pairs(self.pairs, self.profiles), "user_baselines")

    @cached_property
    def roles(self) -> DataFrame:
        return self._keep(B.role_baselines(self.baselines), "role_baselines")

    @cached_property
    def first_access(self) -> DataFrame:
        return B.first_access_events(self.pairs)

    # -- features ----------------------------------------------------------
    @cached_property
    def users(self) -> DataFrame:
        return FE.user_dimension(self.baselines, self.profiles, self.roles)

    @cached_property
    def features(self) -> DataFrame:
        return AC.features_by_account(*self._by_account, self.users, self.first_access)

    # -- scoring -------------------------------------------------------------
    model_id: str = config.DEFAULT_MODEL_ID

    @cached_property
    def forest(self):
        from accessrisk.operators.forest import load_forest
        return load_forest(self.table("forest_node"), self.table("forest_model"), self.model_id)

    @cached_property
    def features_stage(self) -> DataFrame:
        return self._keep(self.features, "event_features")

    @property
    def feature_rows(self) -> DataFrame:
        """The feature table for a single pass: the stored stage if there is one already."""
        return self.__dict__.get("features_stage", self.features)

    @cached_property
    def model_scores(self) -> DataFrame:
        """Features with raw_score and anomaly_score for every event."""
        from accessrisk.operators.forest import score_vectors
        return self._keep(score_vectors(self.feature_rows, self.forest), "model_scores")

    @cached_property
    def _risks(self) -> DataFrame:
        from accessrisk.operators.scoring import scored_events
        return scored_events(with_risk(self.model_scores))

    @cached_property
    def scored(self) -> DataFrame:
        return self._keep(self._risks, "scored_events")

    @property
    def risks(self) -> DataFrame:
        """The scored events for a pass or two: the stored stage if there is one already.

        A report over a few columns is then not made to store the whole table first.
        """
        return self.__dict__.get("scored", self._risks)

    # -- downstream of scoring ------------------------------------------------
    @cached_property
    def evaluated(self) -> DataFrame:
        from accessrisk.operators.evaluate import evaluated_events
        return self._keep(evaluated_events(self.risks), "evaluated_events")

    @cached_property
    def audit_log(self) -> DataFrame:
        from accessrisk.operators.dlp import dlp_audit_log
        return self._keep(dlp_audit_log(self.risks), "dlp_audit_log")


def with_risk(scored: DataFrame) -> DataFrame:
    """Add ``base_risk``, to its rounding step, and ``ml_score`` from the rank among all events of ``scored``.

    ``scored`` should be stored: it is read for the ranks and again for the result.
    """
    from accessrisk.operators.forest import score_counts
    from accessrisk.operators.ranking import apply_risk_steps, risk_steps
    return apply_risk_steps(scored, risk_steps(materialise(score_counts(scored), "score_counts")))


_RUNS: dict[tuple, AuditRun] = {}


def _fingerprint(spark: SparkSession, base_dir: str) -> tuple:
    """Equal while no file of the audit inputs is added, removed or changed.

    Spark lists the files, also those in partition folders and in remote stores; their
    contents are not read.
    """
    tables = "{access_log,user_profile,forest_node,forest_model,log_feed}.parquet"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{base_dir.rstrip('/')}/{tables}"))
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())


def shared_run(spark: SparkSession, base_dir: str) -> AuditRun:
    """The audit run over ``base_dir``; queries in one session share its stage tables
    while the input files are unchanged (otherwise a fresh run is built)."""
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), _fingerprint(spark, base_dir))
    if key not in _RUNS:
        _RUNS[key] = AuditRun.from_dir(spark, base_dir)
    return _RUNS[key]


def fresh_run(spark: SparkSession, base_dir: str) -> AuditRun:
    """Forget the shared stages of ``base_dir`` so the next query rebuilds them."""
    for key in [k for k in _RUNS if k[1] == base_dir.rstrip("/")]:
        del _RUNS[key]
    return shared_run(spark, base_dir)
