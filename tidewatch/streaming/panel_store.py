"""A panel table maintained incrementally from arriving releases.

The table holds one row per ``(iso, year)``: the release with the latest
vintage, ties to the largest release id. Merging is a maximum over
``(vintage, release_id)``, which is commutative, associative and idempotent:

* a late row with an older vintage never overwrites a newer one;
* re-applying a batch changes nothing;
* applying several arrival days at once gives exactly what applying them one
  by one in day order gives.

Storage is Parquet partitioned by ``year``. A merge reads only the partitions
its batch touches (partition pruning), resolves them against the batch and
writes the result with dynamic partition overwrite, so untouched years are never
rewritten. That puts the new files in place once all of them are written, so the
stored rows are read straight from the files that they replace. Invalid rows are
appended to a quarantine table beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.operators.panel import (
    PANEL_VALUE_COLUMNS, clean_releases, latest_vintage, quarantine_reason,
)
from tidewatch.session import materialise
from tidewatch.sources.releases import quarantine_rows
from tidewatch.sources.schemas import MACRO_RELEASES

PANEL_COLUMNS = ["iso", "year", *PANEL_VALUE_COLUMNS]
PARTITION = "year"


def panel_schema() -> T.StructType:
    fields = {f.name: f for f in MACRO_RELEASES.fields}
    return T.StructType([T.StructField(c, fields[c].dataType) for c in PANEL_COLUMNS])


class PanelTable:
    """The latest-vintage panel stored at ``path``, quarantine at ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str, quarantine: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.quarantine = quarantine or f"{self.path}_quarantine"

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], panel_schema())
        return self.spark.read.schema(panel_schema()).parquet(self.path).select(*PANEL_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).dropDuplicates(["release_id"])

    def merge(self, raw_batch: DataFrame) -> None:
        """Merge a batch of raw releases (any mix of valid and invalid rows)."""
        bad = quarantine_rows(raw_batch)
        bad.write.mode("append").parquet(self.quarantine)
        incoming = latest_vintage(clean_releases(raw_batch)).select(*PANEL_COLUMNS)
        self.merge_panel_rows(incoming)

    def merge_panel_rows(self, incoming: DataFrame) -> None:
        """Merge rows already in panel form (one or more per key)."""
        seen = Observation()
        incoming = materialise(incoming.observe(
            seen, F.count(F.lit(1)).alias("rows"), F.collect_set(PARTITION).alias("touched")))
        if not seen.get["rows"]:
            return
        stored = self.read().where(F.col(PARTITION).isin(seen.get["touched"]))
        # Dealt by partition before they are resolved, the rows need no second exchange for the files.
        merged = latest_vintage(stored.unionByName(incoming).repartition(PARTITION), keys=(PARTITION, "iso"))
        (merged.select(*PANEL_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION).parquet(self.path))


def start_panel_stream(spark: SparkSession, landing: str, table: PanelTable, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start a streaming job that keeps ``table`` up to date from release files
    landing in ``landing``.

    Progress (which files were read) and the running per-key state live in
    ``checkpoint``: the stream aggregates the latest release per economy-year
    in Spark's state store and, in update mode, hands each micro-batch's
    changed keys to :meth:`PanelTable.merge_panel_rows`. Because the merge is
    idempotent, a micro-batch replayed after a failure writes the same rows
    again. Invalid rows are appended to the quarantine by a second query with
    its own checkpoint (file sinks are exactly-once)."""
    reader = spark.readStream.schema(MACRO_RELEASES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(landing)

    winners = latest_vintage(clean_releases(raw)).select(*PANEL_COLUMNS)

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        table.merge_panel_rows(batch)

    def trig(w):
        return w.trigger(availableNow=True) if available_now else w

    panel_q = trig(winners.writeStream.outputMode("update")
                   .option("checkpointLocation", f"{checkpoint}/panel")
                   .foreachBatch(upsert)).start()
    bad_q = trig(quarantine_rows_stream(raw).writeStream.format("parquet")
                 .option("checkpointLocation", f"{checkpoint}/quarantine")
                 .option("path", table.quarantine)).start()
    return panel_q, bad_q


def quarantine_rows_stream(raw: DataFrame) -> DataFrame:
    """Streaming form of the quarantine: invalid rows as they arrive (copies of
    a release are collapsed when the quarantine is read)."""
    return (raw.select("release_id", "year", quarantine_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))
