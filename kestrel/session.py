"""Session settings and shared storage locations.

Event times in this package are epoch seconds or UTC instants, so sessions
run with ``spark.sql.session.timeZone=UTC``.  Intermediate tables that cut a
long lineage, and the checkpoints of streaming queries, live under the folder
the cluster names in ``spark.checkpoint.dir``; a machine-local temporary
folder would be lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job in the package relies on.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Merge session windows inside each input partition before the shuffle,
    # so a busy sensor ships a few partial sessions instead of every reading.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "kestrel", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session.

    Also makes the package's Python functions travel with the tasks that use
    them (pickled by value), so executors need no installed copy.
    """
    _ship_by_value()
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings keep the cluster's value
            pass
    return spark


def _ship_by_value() -> None:
    from pyspark import cloudpickle

    import kestrel

    try:
        cloudpickle.register_pickle_by_value(kestrel)
    except ValueError:
        pass  # already registered


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; fails when the cluster names none,
    because a local fallback would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stream_run(df: DataFrame) -> str:
    """The id of the streaming query that runs a micro-batch.

    It belongs to the query's checkpoint: a restart keeps it, a query with a new
    checkpoint has another.  Batch ids start at 0 in each, so both ids together
    name a batch.  Outside a query it is "none".
    """
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def attempt_folder(base: str, batch_id: int, run: str = "none") -> str:
    """A new folder for one attempt of run ``run`` at writing micro-batch ``batch_id`` under ``base``.

    A batch replayed after a restart writes a second attempt next to the
    first instead of deleting it; :func:`one_attempt_per_batch` reads back
    exactly one committed attempt per batch.
    """
    return f"{base.rstrip('/')}/run=r{run}/batch_id={int(batch_id)}/attempt=a{uuid.uuid4().hex}"


def one_attempt_per_batch(df):
    """Rows of one attempt per run and ``batch_id`` (the smallest attempt id) of a table written per attempt.

    Spark commits an attempt's files only when its write finishes, so every
    visible attempt is complete; batches are deterministic, so any one of
    them is the batch's output.
    """
    from pyspark.sql import functions as F

    chosen = df.select("run", "batch_id", "attempt").distinct().groupBy("run", "batch_id").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, on=["run", "batch_id", "attempt"], how="left_semi").drop("attempt")
