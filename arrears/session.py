"""Spark session helpers.

The library never starts servers: the Spark UI stays off. The checkpoint folder is read from
``spark.checkpoint.dir`` when the cluster names one; a caller-provided fallback is used only
when that setting is absent (for example in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "arrears",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library relies on.

    Time zone UTC matters: wall-clock columns are ``timestamp_ntz`` and month boundaries
    must not move with the machine's zone.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    ``fallback`` is set only when the session names none, which happens in local runs.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    if not fallback:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    try:
        spark.conf.set("spark.checkpoint.dir", fallback)
    except Exception:
        # Some deployments refuse runtime changes to core settings; the context still works.
        pass
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_root(spark: SparkSession) -> str:
    """Folder for tables the library writes itself (layers, checkpoints, run state).

    It is the cluster's ``spark.checkpoint.dir`` when set. Otherwise the session's warehouse
    folder is used, and ``spark.checkpoint.dir`` is set to a folder inside it so that
    ``DataFrame.checkpoint`` works too.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_arrears"
    checkpoint_dir(spark, base + "/checkpoints")
    return base


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of a job (never reused)."""
    import uuid
    return f"{shared_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
