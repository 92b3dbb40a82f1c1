"""The master panel kept current as revised releases arrive.

A revised release changes its own economy's rows (lags, and the quantiles that growth rates are
clamped to) and, through the peer means, a little of every row of the same years. So the table stores
what depends on an economy alone: its latest releases, flags and domestic features. Peer means follow on
reading, from the sums of each year.

A batch rebuilds the economies that it really changes and writes only these, as a folder of its own
(``batch=1``, ``batch=2``, ...). An economy's rows are those of the newest folder that has any, so a batch costs
as much as its economies do, however large the table is. Folders are split into buckets of economies, and a
small batch reads only the buckets it needs. Each batch is one write: if it is cut short, the table stays as
it was. Applying a batch twice changes nothing, since releases only ever replace older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.chronology import crisis_flags
from tidewatch.operators.features import period_totals, with_peer_means
from tidewatch.operators.master import FLAGS, domestic_feature_names, domestic_features, global_feature_names
from tidewatch.operators.panel import PANEL_VALUE_COLUMNS, clean_releases, latest_vintage
from tidewatch.session import materialise

BUCKETS = 32
PANEL_COLUMNS = ["iso", "year", *PANEL_VALUE_COLUMNS]


class MasterTable:
    """The master panel stored below ``path``. ``bank`` is the cleaned second chronology."""

    def __init__(self, spark: SparkSession, path: str, bank: DataFrame, buckets: int = BUCKETS):
        self.spark, self.path, self.bank, self.buckets = spark, path.rstrip("/"), bank, buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("iso"), F.lit(self.buckets)).cast("int")

    def _write(self, panel: DataFrame, bank: DataFrame, batch: int) -> None:
        """Store whole economies. Their rows are brought together once, for the features and the files alike."""
        flags = crisis_flags(panel, bank, keep=panel.columns).withColumn("bucket", self._bucket())
        rows = domestic_features(flags.repartitionByRange("bucket", "iso"), ["bucket"], keep=PANEL_VALUE_COLUMNS)
        rows.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.path}/batch={batch}")

    def _current(self, stored: DataFrame) -> DataFrame:
        """The rows of ``stored`` that no later batch has replaced. Only codes of economies are broadcast."""
        newest = stored.where("batch > 0").groupBy("iso").agg(F.max("batch").alias("_newest"))
        return stored.join(F.broadcast(newest), "iso", "left").where(
            F.col("batch") == F.coalesce("_newest", F.lit(0))).drop("_newest")

    def _last_batch(self) -> int:
        """The number of the newest folder, by the names of the folders alone."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in files]
        return max(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))

    def create(self, raw: DataFrame) -> None:
        """Build the table from all of ``raw``. There must be none yet."""
        self._write(latest_vintage(clean_releases(raw)), self.bank, 0)

    def apply(self, raw: DataFrame) -> int:
        """Apply a batch of releases; return the number of economies that it changed."""
        incoming = materialise(latest_vintage(clean_releases(raw)).withColumn("bucket", self._bucket()))
        buckets = [r[0] for r in incoming.select("bucket").distinct().collect()]            # at most ``self.buckets``
        of = lambda rows, economies: rows.join(F.broadcast(economies), "iso", "left_semi")
        stored = self.spark.read.parquet(self.path).where(F.col("bucket").isin(buckets))
        known = self._current(of(stored, incoming.select("iso").distinct()))
        # The table is read once, for the comparison and for the rows to write. A stored release stays if it comes again.
        marked = lambda rows, known: rows.select(*PANEL_COLUMNS, F.lit(known).alias("_known"))
        panel = materialise(latest_vintage(
            marked(known, True).unionByName(marked(incoming, False)),
            order=("vintage", "release_id", "_known"), values=[*PANEL_VALUE_COLUMNS, "_known"]))
        changed = materialise(panel.where(~F.col("_known")).select("iso").distinct())
        count = changed.count()
        if count:
            bank = self.bank.join(F.broadcast(changed), F.col("iso3") == F.col("iso"), "left_semi")
            self._write(of(panel, changed).select(*PANEL_COLUMNS), bank, self._last_batch() + 1)
        return count

    def read(self) -> DataFrame:
        """The whole master panel: flags, domestic features and their global twins."""
        names = domestic_feature_names()
        rows = self._current(self.spark.read.parquet(self.path)).select("iso", "year", *FLAGS, *names)
        return with_peer_means(rows, period_totals(rows, names), names, strip="_dom").select(
            "iso", "year", *FLAGS, *names, *global_feature_names())
