"""Group statistics joined back to rows, without moving a whole group to one task.

A window partitioned by a hot key (the airport zone holds a tenth of all trips)
sorts that whole group in a single task. Here the per-group moments are a
partial aggregate (one small row per group and partition), and the moments are
joined back. The moments side is broadcast only after its row count is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmetrics.session import stored_once

# Largest side we are willing to ship to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``(df, fits)``: ``df`` stored once by a checkpoint, and whether it has at most ``max_rows`` rows."""
    df = stored_once(df)
    return df, df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows. ``df`` is stored once by a
    reliable checkpoint because it is used twice (the count and the join); it
    should be small.
    """
    df = stored_once(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_on_keys(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left",
                 salts: int = 0) -> DataFrame:
    """Join where NULL keys match NULL keys (grouping semantics), keeping ``df``'s key columns.

    With ``salts > 1`` (for a shuffled join of per-group rows back onto many
    rows), each row of ``df`` takes a salt from a hash of the whole row and each
    row of ``other`` is copied once per salt, so a hot key is split over
    ``salts`` tasks instead of landing in one.
    """
    renamed = other
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__k_{k}")
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"__k_{k}"])
    if salts > 1:
        df = df.withColumn("__salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)))
        renamed = renamed.withColumn("__salt_o", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
        cond = cond & (df["__salt"] == renamed["__salt_o"])
        return df.join(renamed, cond, how).drop(*[f"__k_{k}" for k in keys], "__salt", "__salt_o")
    return df.join(renamed, cond, how).drop(*[f"__k_{k}" for k in keys])


def zscore(
    df: DataFrame,
    value: str,
    keys: Sequence[str],
    out: str,
    constant_group: str = "zero",
    materialize: bool = True,
    broadcast_max: int = BROADCAST_MAX_ROWS,
    salts: int = 32,
) -> DataFrame:
    """Add ``out`` = (value - group mean) / group sample standard deviation.

    ``constant_group="zero"`` gives 0 for a group whose values are all equal and
    NULL for a one-row group; ``constant_group="null"`` gives NULL whenever the
    deviation is 0 or undefined. A constant group is found with ``min == max``,
    which is exact, rather than a deviation that rounding may leave just above 0.
    NULL keys form a group of their own. ``materialize`` stores the input once
    (it is meant for aggregated rows, such as zone-hours); pass ``False`` for
    an input that is cheap to recompute. The per-group moments are broadcast
    when there are at most ``broadcast_max`` groups, else joined back with
    ``salts`` salts.
    """
    keys = list(keys)
    if materialize:
        # The rows are read twice (moments, then the join back); store them once instead of
        # recomputing the whole upstream plan. A reliable checkpoint also cuts the lineage.
        df = stored_once(df)
    x = F.col(value).cast("double")
    moments = [
        F.avg(x).alias("__mean"),
        F.stddev_samp(x).alias("__sd"),
        F.count(x).alias("__n"),
        F.min(x).alias("__min"),
        F.max(x).alias("__max"),
    ]
    if keys:
        stats, small = small_enough(df.groupBy(*keys).agg(*moments), broadcast_max)
        joined = join_on_keys(df, F.broadcast(stats) if small else stats, keys, salts=0 if small else salts)
    else:
        row = df.agg(*moments).first()
        joined = df.select(
            "*",
            *[F.lit(row[n]).cast(t).alias(n) for n, t in
              [("__mean", "double"), ("__sd", "double"), ("__n", "long"), ("__min", "double"), ("__max", "double")]],
        )
    const = (F.col("__n") > 1) & (F.col("__min") == F.col("__max"))
    raw = (x - F.col("__mean")) / F.col("__sd")
    if constant_group == "zero":
        score = F.when(x.isNull(), None).when(const, F.lit(0.0)).when(F.col("__n") > 1, raw)
    else:
        score = F.when(~const & (F.col("__n") > 1), raw)
    return joined.withColumn(out, score.cast("double")).drop("__mean", "__sd", "__n", "__min", "__max")


def compute_zscore(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``<col>_zscore`` standardized within ``keys`` (0 for a constant group, NULL for one row)."""
    return zscore(df, col, keys, f"{col}_zscore", constant_group="zero")
