"""Events kept together by account, so that an account's figures meet them without a shuffle.

The log is dealt out once, by account. Copies of an event, the sums per user and resource and the
join with the user's habits all work on that layout. Accounts with a large share of the log are cut
into ``SHARES`` shares by their event ids; what is joined to them is repeated for each share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessrisk import config
from accessrisk.operators import features as FE
from accessrisk.operators import standardise as S
from accessrisk.session import materialise_by_key
from accessrisk.sources.tables import require_columns

ACCOUNT = ["user_id", "account_share"]
SHARES = 64
#: The log is cut finer than the session's shuffles if their partitions would hold more events than this.
EVENTS_PER_TASK = 1_000_000


def busy_accounts(log: DataFrame, partitions: int) -> list[str]:
    """Every user with more than one partition's fair part of the log, and perhaps a few others.

    At most one name a partition.
    """
    found = log.select("user_id").stat.freqItems(["user_id"], max(1.0 / max(partitions, 1), 1e-4)).first()[0]
    return sorted(u for u in found or [] if u is not None)


def account_share(busy: list[str]) -> Column:
    """The share of its account that an event is in: 0 but for busy accounts."""
    share = F.pmod(F.xxhash64("event_id"), F.lit(SHARES)).cast("int")
    return F.when(F.col("user_id").isin(busy), share).otherwise(F.lit(0)) if busy else F.lit(0)


def events_by_account(log: DataFrame, columns: tuple[str, ...] = S.STANDARDISED_EVENT_COLUMNS) -> tuple[DataFrame, list[str]]:
    """The standardised log, stored by account, and the busy accounts.

    Only ``columns`` are kept; ``received_at`` may be one of them.
    """
    require_columns(log, config.REQUIRED_LOG_COLUMNS, "access log")
    partitions = max(int(log.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-log.count() // EVENTS_PER_TASK))
    busy = busy_accounts(log, partitions)
    dealt = S.with_event_ids(log).withColumn("account_share", account_share(busy)).repartition(partitions, *ACCOUNT)
    as_logged = [c for c in columns if c not in S.STANDARDISED_EVENT_COLUMNS]
    events = S.clean_events(S.first_copies(dealt, within=tuple(ACCOUNT)), *as_logged, "account_share")
    return materialise_by_key(events.select(*columns, "account_share"), "standardised_events", ACCOUNT, partitions), busy


def with_accounts(events: DataFrame, busy: list[str], accounts: DataFrame, firsts: DataFrame) -> DataFrame:
    """Events of a log stored by account with the columns of their user's row in ``accounts``.

    ``is_first_time_resource`` marks the events in ``firsts`` (user_id, event_id).
    """
    firsts = (firsts.withColumn("account_share", account_share(busy))
              .groupBy(*ACCOUNT).agg(F.collect_list("event_id").alias("_firsts")))
    shares = F.when(F.col("user_id").isin(busy), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    accounts = accounts.withColumn("account_share", F.explode(shares)).join(firsts, ACCOUNT, "left")
    first = F.coalesce(F.array_contains("_firsts", F.col("event_id")), F.lit(False))
    return events.join(accounts, ACCOUNT, "left").withColumn("is_first_time_resource", first.cast("int"))


def features_by_account(events: DataFrame, busy: list[str], users: DataFrame, first_access: DataFrame) -> DataFrame:
    """``features.event_features`` of a log stored by account."""
    firsts = first_access.select("user_id", F.col("first_event_id").alias("event_id"))
    return FE.derived_features(with_accounts(events, busy, users, firsts))
