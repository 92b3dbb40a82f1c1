"""Splits of documents into those that models learn from and those that are kept apart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning; a null id never does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
