"""Session helpers: time zone, scratch space and a builder with sane defaults."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00", "Etc/GMT"}


def build_session(
    app_name: str = "tripyard",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured for the trip jobs.

    Adaptive execution stays on (it coalesces small shuffles and splits
    skewed join partitions at run time), the session clock is UTC, and the
    web UI is off. ``shuffle_partitions`` should be sized so that one shuffle
    partition holds roughly 128-256 MB at the target scale.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Read zone-less trip times as UTC wall-clock time.

    Casts from ``timestamp_ntz`` to ``timestamp`` and calendar functions
    follow the session zone, so every job pins it to UTC; this keeps
    durations free of daylight-saving jumps.
    """
    if spark.conf.get("spark.sql.session.timeZone") not in _UTC_NAMES:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir``. A local-mode session without one gets
    a fresh folder under the system temp directory; a cluster session without
    one is an error, since a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if not sc_dir:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tripyard-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the shared work folder for one job run."""
    return f"{work_dir(spark)}/tripyard/{label}-{uuid.uuid4().hex[:12]}"


def observed(obs) -> dict:
    """The metrics of a ``pyspark.sql.Observation`` once its action has run.

    When the observed plan ran no task at all (adaptive execution can
    coalesce an empty shuffle to zero partitions) Spark returns an empty row,
    which PySpark cannot convert; that case means nothing was observed and
    gives an empty dict. Any other failure is raised.
    """
    from py4j.protocol import Py4JJavaError

    try:
        return dict(obs.get)
    except Py4JJavaError as exc:
        if "toPyRow" in str(exc):
            return {}
        raise
