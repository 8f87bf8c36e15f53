"""Where intermediate tables live, and how lineage is cut.

Long jobs cut lineage by writing a stage as Parquet into the shared folder
the cluster names in ``spark.checkpoint.dir`` and reading it back: a lost
executor then recomputes from that table, not from the raw log. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}
_WRITTEN: list[str] = []


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for stage tables: ``spark.checkpoint.dir``.

    Raises on a cluster where it is unset, since an executor-local folder
    would not survive the loss of that executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        folder = tempfile.mkdtemp(prefix="accessrisk-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_FALLBACK[key] = folder
    return _LOCAL_FALLBACK[key]


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one stage table of this run."""
    return f"{shared_dir(spark)}/accessrisk/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (a lineage cut)."""
    spark = df.sparkSession
    target = path or stage_path(spark, name)
    df.write.mode("overwrite").parquet(target)
    if path is None:
        _WRITTEN.append(target)
    # the schema is known: no footer pass to infer it again
    return spark.read.schema(df.schema).parquet(target)


def materialise_by_key(df: DataFrame, name: str, keys: list[str], parts: int) -> DataFrame:
    """Like ``materialise``, with the rows of equal ``keys`` in one of ``parts`` buckets.

    A join or grouping on exactly these keys then reads the table as it lies, without a shuffle.
    """
    spark = df.sparkSession
    target = stage_path(spark, name)
    table = f"accessrisk_{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(parts, *keys).write.option("path", target).format("parquet")
     .bucketBy(parts, *keys).sortBy(*keys).saveAsTable(table))
    _WRITTEN.append(target)
    kept = spark.table(table)
    kept.schema  # resolves the table, after which its name is not needed
    spark.sql(f"DROP TABLE {table}")  # the files stay
    return kept


def remove_stages(spark: SparkSession) -> int:
    """Delete the stage tables that this process wrote under names of its own; returns their number.

    Call it when no result that reads them is needed any more. Tables written to a path that
    the caller chose stay.
    """
    removed = 0
    while _WRITTEN:
        path = spark._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed


def broadcast_budget_bytes(spark: SparkSession) -> int:
    """Largest table size the session allows to be broadcast (0 when disabled)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            value = int(text[: -len(suffix)]) * units[suffix]
            break
    else:
        value = int(text)
    return max(value, 0)
