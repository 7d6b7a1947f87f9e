"""Session settings and the shared work folder.

Every job in this package is a plain function over DataFrames; the only
session-level state it relies on is:

* the UTC session time zone (all tables carry UTC instants), and
* a shared work folder for tables that cut lineage, streaming checkpoints and
  sink targets.  The folder is the one the cluster names in
  ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``); jobs never
  invent a machine-local folder of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a job of this package expects.  ``build_session`` applies them;
# on a managed cluster put them in the cluster's defaults instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidepool",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Reads ``SparkContext.getCheckpointDir()`` first, then the
    ``spark.checkpoint.dir`` setting.  Raises when neither is set: the caller
    (a deployment or a test) decides where shared work files live.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job")
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/tidepool-{label}-{uuid.uuid4().hex[:12]}"


def ensure_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Run a block with ``spark.sql.shuffle.partitions = n`` and restore the
    previous value afterwards.  A streaming query fixes its state partitions
    from this setting at its first start, so stateful jobs start inside this
    block with one partition per core of the cluster."""
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
