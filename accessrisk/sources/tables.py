"""Input tables of the audit: the access log and the user directory.

Inputs are bound by column *name* and cast to fixed types, so extra columns
pass through and column order never matters. Missing required columns and
missing paths fail early with a message that names them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from accessrisk import config

LOG_TYPES = {
    "event_id": "bigint",
    "timestamp": "timestamp_ntz",
    "user_id": "string",
    "username": "string",
    "action": "string",
    "resource": "string",
    "resource_sensitivity": "string",
    "status": "string",
    "source_ip": "string",
    "time_classification": "string",
    "received_at": "timestamp_ntz",
}

PROFILE_TYPES = {
    "user_id": "string",
    "username": "string",
    "email": "string",
    "department": "string",
    "job_title": "string",
    "privilege_level": "string",
    "systems_access": "string",
    "last_login": "date",
    "days_inactive": "int",
    "is_active": "boolean",
    "hire_date": "date",
}


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming every required column absent from ``df``."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def read_path(spark: SparkSession, path: str, fmt: str, **options) -> DataFrame:
    """Read ``path``; raises ``FileNotFoundError`` naming it if it does not exist."""
    try:
        reader = spark.read.options(**options)
        return reader.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"input path does not exist: {path}") from exc
        raise


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def cast_by_name(df: DataFrame, types: dict[str, str], strict: Iterable[str] = ()) -> DataFrame:
    """Cast known columns by name; ``strict`` columns fail on bad values, others become NULL."""
    strict = set(strict)
    cols = []
    for name in df.columns:
        if name in types and dict(df.dtypes)[name] != types[name]:
            target = types[name]
            c = F.col(name).cast(target) if name in strict else F.col(name).try_cast(target)
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_access_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an access log (Parquet, headed CSV or JSON records) with typed columns."""
    if fmt == "csv":
        df = read_path(spark, path, "csv", header=True, inferSchema=False, multiLine=True, escape='"')
    elif fmt == "json":
        df = read_path(spark, path, "json", multiLine=False)
    else:
        df = read_path(spark, path, fmt)
    require_columns(df, config.REQUIRED_LOG_COLUMNS, "access log")
    if fmt in ("csv", "json"):
        df = df.withColumn("timestamp", F.regexp_replace("timestamp", "T", " "))
    return cast_by_name(df, LOG_TYPES, strict=("timestamp", "event_id"))


def read_user_profile(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the user directory with typed columns; bad dates and flags become NULL."""
    if fmt == "csv":
        df = read_path(spark, path, "csv", header=True, inferSchema=False, escape='"')
    else:
        df = read_path(spark, path, fmt)
    require_columns(df, config.REQUIRED_PROFILE_COLUMNS, "user profile")
    if "email" not in df.columns:
        df = df.withColumn("email", F.lit(None).cast("string"))
    return cast_by_name(df, PROFILE_TYPES)


def read_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read Parquet table ``name`` from a folder of tables."""
    return read_path(spark, table_path(base_dir, name), "parquet")
