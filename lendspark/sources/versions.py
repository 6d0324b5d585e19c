"""Versioned outputs: write each run to a fresh folder, then publish it with one commit record.

A reader resolves the latest commit and reads only the folder it names, so it
sees either the previous output or the new one, never a partial write.  Commit
records are one-row JSON files appended with Spark's own committer; a folder
without a commit record is invisible.  Nothing is ever deleted: superseded
versions stay until an operator's retention job removes them.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_COMMIT_SCHEMA = "seq long, path string, batch long, upper string, extra string, committed_at string"


def new_version_path(root: str, label: str = "v") -> str:
    """A folder under ``root`` that no earlier run can have used.

    File readers skip folders that start with an underscore, so a plain read
    of ``root`` never mixes versions.
    """
    return f"{root.rstrip('/')}/_versions/{label}={uuid.uuid4().hex}"


def _has_commits(spark: SparkSession, root: str) -> bool:
    path = f"{root.rstrip('/')}/{_COMMITS}"
    try:
        spark.read.schema(_COMMIT_SCHEMA).json(path).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return True


def latest_commit(spark: SparkSession, root: str) -> Row | None:
    """The newest commit record under ``root`` (highest ``seq``), or None before the first commit."""
    if not _has_commits(spark, root):
        return None
    commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/{_COMMITS}")
    return commits.orderBy(F.col("seq").desc()).first()


def commit(
    spark: SparkSession, root: str, path: str, batch: int = 0, upper: str | None = None, extra: dict | None = None
) -> Row:
    """Publish ``path`` (and the named ``extra`` paths) as the newest version under ``root``."""
    last = latest_commit(spark, root)
    seq = (last.seq + 1) if last else 1
    record = Row(
        seq=seq,
        path=path,
        batch=batch,
        upper=upper,
        extra=json.dumps(extra or {}),
        committed_at=_dt.datetime.now(_dt.timezone.utc).isoformat(),
    )
    spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root.rstrip('/')}/{_COMMITS}")
    return record


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet"):
    """Read the newest committed version under ``root``; raises when nothing was committed yet."""
    last = latest_commit(spark, root)
    if last is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).load(last.path)


def extra_path(record: Row, name: str) -> str:
    """The path a commit record published under ``name``."""
    return json.loads(record.extra or "{}")[name]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; opening a reader lists the folder without reading any data."""
    try:
        spark.read.schema("value string").text(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
    return True
