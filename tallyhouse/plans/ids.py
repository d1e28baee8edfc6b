"""Dense, deterministic surrogate ids in a total order, without a one-task window.

Rows are range-partitioned and sorted on (group, ordering key); each row's
partition number and its position inside the partition are then written out
with the rows, which fixes them even if executors are lost later.  One
small aggregate per (partition, group) gives each group's running offset.
Ids are ``start[group] + 1 .. start[group] + n`` in key order within each
group, whatever the input partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.store import materialize

_LOW_BITS = 33
_LOW_MASK = (1 << _LOW_BITS) - 1


def number_in_order(df: DataFrame, order_cols: list[str], id_col: str, start,
                    group_col: str | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of each row in ``order_cols`` order.

    With ``group_col``, numbering restarts in every group and ``start`` maps
    each group value to its own starting id.  ``order_cols`` must identify
    rows uniquely within a group.  The offsets table has one row per
    (partition, group), so its size is bounded by the partition count times
    the number of groups and it is safe to broadcast.
    """
    spark = df.sparkSession
    keys = ([group_col] if group_col else []) + list(order_cols)
    grouped = df if group_col else df.withColumn("_g", F.lit(0))
    g = group_col or "_g"
    starts = start if isinstance(start, dict) else {0: start}
    # monotonically_increasing_id holds the partition in its high bits and the
    # row's index within the (sorted) partition in its low 33 bits.
    tagged = (
        grouped.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOW_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_MASK)))
        .drop("_mid")
    )
    fixed = materialize(tagged, "ordered")
    stats = sorted(
        (r[g], r["_pid"], r["n"], r["first"])
        for r in fixed.groupBy(g, "_pid").agg(
            F.count(F.lit(1)).alias("n"), F.min("_local").alias("first")).collect()
    )
    offsets, running = [], {}
    for grp, pid, n, first in stats:
        base = running.get(grp, int(starts.get(grp, 0) or 0))
        offsets.append((grp, int(pid), base - int(first)))
        running[grp] = base + int(n)
    schema = fixed.select(g).schema.fields[0].dataType.simpleString()
    offset_df = spark.createDataFrame(offsets, f"{g} {schema}, _pid long, _offset long")
    out = (
        fixed.join(F.broadcast(offset_df), [g, "_pid"], "left")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )
    return out if group_col else out.drop("_g")
