"""Session settings the jobs are tuned for, and the shared scratch folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session clock, adaptive execution with
# skew splitting for joins on hot customers or merchants, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Rows that one task is to join, sort or sum at a time, and how many compressed
#: bytes of small parts adaptive execution may merge for it.
TASK_ROWS, TASK_BYTES = 500_000, 16 << 20


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Run what is inside with shuffles cut finely enough for tables of ``rows``.

    A fixed number of shuffle partitions makes every task grow with its table.
    Here their number grows instead, so that a task's memory stays the same.  Few
    rows keep the session's own settings."""
    parts, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (parts, merged)}
    if rows > TASK_ROWS:
        spark.conf.set(parts, max(int(before[parts]), -(-rows // TASK_ROWS)))
        spark.conf.set(merged, f"{TASK_BYTES}b")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "centsible",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with RECOMMENDED_CONF plus caller overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  On a
    cluster it must be set by the caller to a folder every executor can reach;
    only a local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="centsible-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the scratch root for one run."""
    import uuid

    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
