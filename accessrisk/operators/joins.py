"""Joining the event table to keyed dimensions without a hot key owning one task.

A dimension that provably fits the session's broadcast budget (row count x
schema row size, checked on the table itself) is broadcast, so the event
table is never shuffled for it. Beyond that budget the join is a shuffle
join; when the dimension carries a per-key event count, keys holding more
than one shuffle partition's fair share of events are salted: their events
spread over sub-keys by a hash of the event id and their
dimension row is replicated once per sub-key. The hot-key list is bounded by
construction (fewer keys than shuffle partitions can each hold more than
1/partitions of the weight) and is itself broadcast. Each hot key gets
ceil(weight / fair share) sub-keys, so a key with a third of all events
spreads over about a third of the partitions, and the dimension rows added
by replication total at most twice the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessrisk.session import broadcast_budget_bytes


_FIXED_SIZES = {
    "boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4,
    "long": 8, "double": 8, "timestamp": 8, "timestamp_ntz": 8,
}


def _type_bytes(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_type_bytes(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 100
    return _FIXED_SIZES.get(dt.typeName(), 20)


def estimated_row_bytes(df: DataFrame) -> int:
    """Per-row size estimate from the schema, as Catalyst sizes rows (strings 20 bytes)."""
    return max(sum(_type_bytes(f.dataType) for f in df.schema.fields), 1) + 8


def fits_broadcast(dim: DataFrame, budget_bytes: int | None = None) -> bool:
    """True when ``dim`` is proven small enough to broadcast (counts its rows)."""
    budget = broadcast_budget_bytes(dim.sparkSession) if budget_bytes is None else budget_bytes
    if budget <= 0:
        return False
    max_rows = budget // estimated_row_bytes(dim)
    # count at most max_rows + 1 rows: the check stops early on a large table
    return dim.limit(max_rows + 1).count() <= max_rows


def dimension_join(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    *,
    weight: str | None = None,
    salt_source: str = "event_id",
    how: str = "left",
    budget_bytes: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` on equal ``on`` keys, broadcasting or salting as sizes require."""
    on = list(on)
    if fits_broadcast(dim, budget_bytes):
        return facts.join(F.broadcast(dim), on, how)
    if weight is None:
        return facts.join(dim, on, how)
    spark = dim.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    total = dim.agg(F.sum(weight)).first()[0] or 0
    share = max(float(total) / max(parts, 1), 1.0)
    hot = (dim.where(F.col(weight) > F.lit(share))
           .groupBy(*on).agg(F.max(F.ceil(F.col(weight) / F.lit(share))).cast("int").alias("_subkeys")))
    salted_facts = (facts.join(F.broadcast(hot), on, "left")
                    .withColumn("_salt", F.when(F.col("_subkeys").isNotNull(),
                                                F.pmod(F.xxhash64(F.col(salt_source)), F.col("_subkeys")))
                                .otherwise(F.lit(0)).cast("int"))
                    .drop("_subkeys"))
    salted_dim = (dim.join(F.broadcast(hot), on, "left")
                  .withColumn("_salt", F.explode(
                      F.when(F.col("_subkeys").isNotNull(),
                             F.sequence(F.lit(0), F.col("_subkeys") - F.lit(1)))
                      .otherwise(F.array(F.lit(0)))))
                  .drop("_subkeys"))
    return salted_facts.join(salted_dim, on + ["_salt"], how).drop("_salt")
