"""Gap-free consecutive ids, assigned in parallel.

``row_number()`` over a global order would move every row into one task.
Instead the rows are range-partitioned and sorted by the wanted order, the
sorted result is materialized once (so later passes see the same partitions),
each partition's row count per group is taken, and running offsets of those
counts (one row per partition and group, a bounded table) give every row
its place: ``base + offset + position in partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.session import checkpoint_dir

# monotonically_increasing_id() keeps the row's position in the low 33 bits.
_POSITION_BITS = 33


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the session's checkpoint folder.

    The result is read back from reliable storage, so a lost executor cannot
    force a recomputation that might order rows differently.  The folder is
    the session's ``spark.checkpoint.dir``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def assign_consecutive_ids(df: DataFrame, order: list[Column | str], id_col: str = "Id",
                           group_col: str | None = None, base: Column | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (per ``group_col`` if given), plus ``base``.

    ``order`` must be total (no ties) for the numbering to be repeatable.
    ``base`` is a column of ``df`` holding the value to add to the row's number,
    e.g. the previous maximum id of its target table.
    """
    base = base if base is not None else F.lit(0).cast("bigint")
    sort_keys = ([group_col] if group_col else []) + order
    staged = materialize(
        df.withColumn("_base", base).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()
                    .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    group = [F.col(group_col)] if group_col else []
    group_names = [group_col] if group_col else []
    counts = staged.groupBy("_pid", *group_names).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first_pos")
    )
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per (partition, group): small enough to broadcast whatever the data size.
    joined = staged.join(F.broadcast(offsets.drop("_n")), ["_pid"] + group_names)
    numbered = joined.withColumn(
        id_col,
        (F.col("_base") + F.col("_offset") + (F.col("_pos") - F.col("_first_pos")) + 1).cast("bigint"),
    )
    return numbered.drop("_base", "_pid", "_pos", "_first_pos", "_offset")
