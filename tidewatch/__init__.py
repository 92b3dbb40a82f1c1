"""tidewatch: crisis early-warning analytics on Spark.

The library turns raw macro-financial releases and banking-crisis chronologies
into a country-by-year panel, derives lagged, winsorised and peer-average
features, labels pre-crisis years, fits static and time-varying logistic
models, and evaluates them with ROC/AUC and coefficient reports. Every pass
over observations runs as a Spark job; only fixed-size statistics (per-period
sums, coefficient vectors) ever reach the driver.

Subpackages
-----------
sources    declared schemas, readers, ingest/quarantine and table writers
functions  column helpers and distributed rank/quantile primitives
operators  DataFrame -> DataFrame building blocks (panel, features, labels,
           design, statistics, posterior summaries, evaluation, models)
plans      end-to-end jobs that read the input tables and return results
streaming  incremental and streaming maintenance of the latest-vintage panel
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
