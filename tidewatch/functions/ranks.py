"""Distributed ranks and exact quantiles.

Exact quantiles, medians and ROC sums all need the position of a value among
the sorted values of its group. A window ``partitionBy(group).orderBy(value)``
would put a whole group into one task, which fails when one group (a single
pooled sample, one hot economy, one run with millions of draws) holds a large
share of the data. Instead:

1. count rows per distinct ``(group, value)`` (partial aggregation map-side);
2. range-partition those counts on ``(group, value)`` so that a large group is
   cut into contiguous chunks spread over many tasks;
3. compute running counts inside each chunk, and per-chunk totals, and
   materialise that table once (chunk boundaries come from sampling, so every
   later use must read the same chunks);
4. turn the (small) table of chunk totals into offsets with a window over the
   chunks of each group, and add them back.

Every step is a DataFrame operation; no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import materialise, shuffle_partitions


def _window(by: list[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy()


def ranked_values(df: DataFrame, by: list[str], value: str,
                  counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per distinct non-null ``(by, value)``.

    For each count name ``c`` (default ``n``, counting rows) the result holds
    ``c`` (weight at this value), ``c_before`` (weight at smaller values of the
    group) and ``c_total`` (weight of the group). ``next_value`` is the next
    larger distinct value of the group, NULL for the largest.
    """
    counts = counts or {"n": F.lit(1)}
    names = list(counts)
    nparts = shuffle_partitions(df.sparkSession)

    agg = (df.where(F.col(value).isNotNull())
           .groupBy(*by, value)
           .agg(*[F.sum(expr).cast("bigint").alias(name) for name, expr in counts.items()]))
    ranged = (agg.repartitionByRange(nparts, *[F.col(b) for b in by], F.col(value))
              .withColumn("_chunk", F.spark_partition_id()))

    w_chunk = Window.partitionBy("_chunk", *by)
    w_sorted = w_chunk.orderBy(value)
    w_run = w_sorted.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        *by, value, "_chunk", *names,
        *[F.sum(c).over(w_run).alias(f"_run_{c}") for c in names],
        *[F.sum(c).over(w_chunk).alias(f"_tot_{c}") for c in names],
        F.lead(value).over(w_sorted).alias("_next_local"),
        F.min(value).over(w_chunk).alias("_chunk_min"),
    )
    # Chunk boundaries come from sampling the input; both branches below must
    # see the same chunks, so the chunked counts are materialised once (in the
    # shared checkpoint folder, which also cuts the lineage).
    local = materialise(local)

    chunks = (local.groupBy("_chunk", *by)
              .agg(*[F.max(f"_tot_{c}").alias(f"_tot_{c}") for c in names],
                   F.min("_chunk_min").alias("_chunk_min")))
    w_chunks = _window(by).orderBy("_chunk")
    offsets = chunks.select(
        "_chunk", *by,
        *[F.coalesce(F.sum(f"_tot_{c}").over(
            w_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_off_{c}")
          for c in names],
        *[F.sum(f"_tot_{c}").over(_window(by)).alias(f"{c}_total") for c in names],
        F.lead("_chunk_min").over(w_chunks).alias("_next_chunk"),
    )

    joined = local.join(offsets, ["_chunk", *by])
    return joined.select(
        *by, value, *names,
        *[(F.col(f"_off_{c}") + F.col(f"_run_{c}") - F.col(c)).alias(f"{c}_before") for c in names],
        *[F.col(f"{c}_total") for c in names],
        F.coalesce("_next_local", "_next_chunk").alias("next_value"),
    )


def exact_quantiles(df: DataFrame, by: list[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, interpolating linearly between order
    statistics at position ``1 + (n-1)q`` (the usual "type 7" rule).

    Returns one row per group that has at least one non-null value, with one
    column per entry of ``probs`` and ``n`` (number of non-null values).
    """
    ranked = ranked_values(df, by, value)
    lo_hi = {}
    for name, q in probs.items():
        pos = (F.col("n_total") - 1) * F.lit(float(q))
        lo_hi[name] = (F.floor(pos) + 1, F.ceil(pos) + 1, pos - F.floor(pos))

    def holds(rank: Column) -> Column:
        return (F.col("n_before") < rank) & (rank <= F.col("n_before") + F.col("n"))

    keep = None
    for lo, hi, _ in lo_hi.values():
        cond = holds(lo) | holds(hi)
        keep = cond if keep is None else (keep | cond)
    picked = ranked.where(keep)

    aggs = [F.max("n_total").alias("n")]
    for name, (lo, hi, frac) in lo_hi.items():
        aggs += [F.max(F.when(holds(lo), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(holds(hi), F.col(value))).alias(f"_{name}_hi"),
                 F.max(frac).alias(f"_{name}_frac")]
    summary = picked.groupBy(*by).agg(*aggs)
    return summary.select(
        *by,
        *[(F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
          for n in probs],
        "n",
    )


QUANTILE_BANDS = {"p05": 0.05, "p16": 0.16, "median": 0.5, "p84": 0.84, "p95": 0.95}
