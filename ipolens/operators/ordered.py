"""Operators over a global order: positions, exact quantiles, running and
rolling means, top-k.

A window without ``partitionBy`` would move every row into one task. Instead,
rows are range-partitioned on the sort key into balanced blocks, numbered
inside each block, and shifted by the sizes of the earlier blocks, which form
a table with one row per block (broadcast, bounded by the block count). The
sort key must be a total order, so every ordering ends in unique columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of the rolling mean, and the minimum before it is reported.
ROLLING_ROWS = 20
ROLLING_MIN_ROWS = 5
# Most groups whose statistics are broadcast; more are joined by key.
BROADCAST_GROUPS = 100_000
# Rows per block when rolling windows are recomputed over global positions.
ROLLING_BLOCK_ROWS = 1_000_000


def _blocks(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                         blocks: int | None = None, extra_sums: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position ``name`` of each row in ``order``.

    For every column in ``extra_sums`` a running total ``cum_<col>`` (over rows
    1 to pos) is added as well. Two shuffles: the range exchange and the
    per-block window; the block offsets are a broadcast table of one row per
    block. Block borders come from a sample of the rows, so the partitioned
    rows are checkpointed: numbering and sizes must see the same blocks.
    """
    n = blocks or _blocks(df)
    ranged = df.repartitionByRange(n, *order).withColumn("_block", F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy("_block").orderBy(*order)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.row_number().over(local_w)).withColumns(
        {f"_run_{c}": F.sum(c).over(running) for c in extra_sums}
    )
    sizes = ranged.groupBy("_block").agg(
        F.count(F.lit(1)).alias("_size"), *[F.sum(c).alias(f"_bsum_{c}") for c in extra_sums]
    )
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_block",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        *[F.coalesce(F.sum(f"_bsum_{c}").over(before), F.lit(0)).alias(f"_boff_{c}") for c in extra_sums],
    )
    out = local.join(F.broadcast(offsets), "_block").withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
    for c in extra_sums:
        out = out.withColumn(f"cum_{c}", F.col(f"_boff_{c}") + F.col(f"_run_{c}"))
    drop = ["_block", "_local", "_offset", *[f"_run_{c}" for c in extra_sums], *[f"_boff_{c}" for c in extra_sums]]
    return out.drop(*drop)


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group of ``keys``, linear interpolation
    between order statistics at position ``p x (n - 1)`` (0-based).

    NULL values are ignored; groups with no values are absent. Without keys
    there is one group, whose quantiles are NULL if it has no values. Rows are
    ranked by a distributed sort, so a very large group is spread over many
    tasks instead of being held in one. ``probs`` maps output column to p.
    """
    # The last key tells equal values apart, so that a frequent one is spread over blocks.
    vals = df.filter(F.col(value).isNotNull()).select(
        *keys, F.col(value).cast("double").alias("_v"), F.monotonically_increasing_id().alias("_tie"))
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v"), F.col("_tie")]
    placed = with_global_position(vals, order, "_pos").drop("_tie")
    firsts = placed.groupBy(*keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    if keys:
        firsts = firsts.checkpoint()
        few = firsts.count() <= BROADCAST_GROUPS
        ranked = placed.join(F.broadcast(firsts) if few else firsts, list(keys))
    else:
        ranked = placed.withColumns({"_first": F.lit(1), "_n": F.lit(firsts.first()["_n"])})
    ranked = ranked.withColumn("_rank", F.col("_pos") - F.col("_first"))
    needed = F.lit(False)
    aggs = []
    for name, p in probs.items():
        h = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        needed = needed | (F.col("_rank") == lo) | (F.col("_rank") == hi)
        ranked = ranked.withColumns({f"_lo_{name}": lo, f"_hi_{name}": hi, f"_fr_{name}": h - lo})
    kept = ranked.filter(needed)
    for name in probs:
        v_lo = F.max(F.when(F.col("_rank") == F.col(f"_lo_{name}"), F.col("_v")))
        v_hi = F.max(F.when(F.col("_rank") == F.col(f"_hi_{name}"), F.col("_v")))
        frac = F.max(F.col(f"_fr_{name}"))
        aggs.append((v_lo + (v_hi - v_lo) * frac).alias(name))
    return kept.groupBy(*keys).agg(*aggs)


def median_over(df: DataFrame, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Exact median of ``value`` per group (see :func:`quantiles`)."""
    return quantiles(df, keys, value, {"median": 0.5})


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated medians of several numeric columns, None where all values are NULL.

    Approximate quantiles enclose each median. Only the few different values
    between them are put in order; all others are counted.
    """
    near = df.agg(*[F.percentile_approx(c, [0.499, 0.501]).alias(c) for c in columns]).first().asDict()
    known = [c for c in columns if near[c] is not None]
    if not known:
        return dict.fromkeys(columns)
    sizes = df.agg(*[F.count(c).alias(f"n_{c}") for c in known],
                   *[F.count_if(F.col(c) < near[c][0]).alias(f"below_{c}") for c in known]).first()
    middle = df.select(F.explode(F.array_compact(F.array(*[
        F.when(F.col(c).between(*near[c]), F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))) for c in known
    ]))).alias("x")).groupBy("x.column", "x.v").agg(F.count(F.lit(1)).alias("n"))
    places = df.sparkSession.createDataFrame(
        [(c, sizes[f"below_{c}"], (sizes[f"n_{c}"] - 1) // 2, sizes[f"n_{c}"] // 2) for c in known],
        "column string, below long, low long, high long")
    upto = F.col("below") + F.sum("n").over(Window.partitionBy("column").orderBy("v"))

    def value_at(place: str) -> Column:
        return F.max(F.when((F.col(place) < F.col("upto")) & (F.col(place) >= F.col("upto") - F.col("n")), F.col("v")))

    found = middle.join(F.broadcast(places), "column").withColumn("upto", upto).groupBy("column").agg(
        value_at("low").alias("low"), value_at("high").alias("high")).collect()
    return dict.fromkeys(columns) | {r["column"]: r["low"] + (r["high"] - r["low"]) * 0.5 for r in found}


def cumulative_mean(df: DataFrame, value: str, order: Sequence[Column]) -> DataFrame:
    """Position ``pos`` in ``order`` and the mean ``cum_mean`` of rows 1 to pos."""
    placed = with_global_position(df, order, "pos", extra_sums=[value])
    return placed.withColumn("cum_mean", F.col(f"cum_{value}") / F.col("pos")).drop(f"cum_{value}")


def rolling_mean(df: DataFrame, value: str, order: Sequence[Column], rows: int = ROLLING_ROWS,
                 min_rows: int = ROLLING_MIN_ROWS, block_rows: int = ROLLING_BLOCK_ROWS) -> DataFrame:
    """Position ``pos`` and ``rolling_mean``, the mean of rows
    ``max(1, pos - rows + 1)`` to pos, NULL while fewer than ``min_rows``.

    Rows are re-blocked by position; the last ``rows - 1`` rows of each block
    are copied into the next one, so every window is complete inside a block.
    """
    placed = with_global_position(df, order, "pos")
    block = F.floor((F.col("pos") - 1) / F.lit(block_rows)).cast("long")
    own = placed.withColumn("_blk", block).withColumn("_copy", F.lit(False))
    carried = (
        placed.filter(((F.col("pos") - 1) % F.lit(block_rows)) >= F.lit(block_rows - (rows - 1)))
        .withColumn("_blk", block + 1)
        .withColumn("_copy", F.lit(True))
    )
    w = Window.partitionBy("_blk").orderBy("pos").rowsBetween(-(rows - 1), Window.currentRow)
    both = own.unionByName(carried).withColumns({
        "_m": F.avg(value).over(w),
        "_c": F.count(F.lit(1)).over(w),
    })
    return (
        both.filter(~F.col("_copy"))
        .withColumn("rolling_mean", F.when(F.col("_c") >= F.lit(min_rows), F.col("_m")))
        .drop("_blk", "_copy", "_m", "_c")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-k and a final merge of at
    most ``k`` rows per partition; the rank is numbered over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
