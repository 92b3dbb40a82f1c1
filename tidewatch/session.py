"""Session settings and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the folder
that ``spark.checkpoint.dir`` names, or in the shared warehouse if it is not set.
The library never picks a machine-local folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a production job wants regardless of data size: UTC timestamps
# (arrival days are UTC calendar days), adaptive execution for runtime
# coalescing and skew splitting, and Arrow for the few pandas-backed steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tidewatch",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; also registers it with the context.

    That is the folder named in ``spark.checkpoint.dir``, or else one inside the
    session's warehouse, which all executors share as well."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a frame that
    reads it back, so later steps that use it more than once (a pooled
    statistic joined back onto its own rows, say) do not recompute its
    lineage from the raw tables, and a lost executor recomputes from here.

    The rows are stored by columns, so readers take only those that they need."""
    return saved(df)


def work_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidewatch/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str = "intermediate") -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared checkpoint folder and read it back.

    The steps before are run only once, which counts where they are costly Python stages, and
    readers take only the columns they need."""
    path = work_root(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
