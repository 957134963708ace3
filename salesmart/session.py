"""Session helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints cut lineage where a job reads the same sampled partitioning
    twice; they must sit on storage every executor can reach, so the folder is
    taken from the session and never invented here.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the session's shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def build_session(master: str = "local[*]", app: str = "salesmart", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on; extra settings come from ``conf``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
