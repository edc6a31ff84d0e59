"""Dense surrogate keys numbered 1..N across partitions.

A global ``row_number()`` over an unpartitioned window pulls every row into a
single task.  Here the rows are range-partitioned on the full ordering and
sorted within each partition, and the sorted partitions are checkpointed to
the shared checkpoint folder so that both passes below see exactly the same
partitions (range boundaries are sampled and could move between evaluations;
the checkpoint also survives the loss of an executor).

Pass 1 counts rows per partition -- one small row per partition.  Their
running sum gives each partition's offset; that table has exactly as many
rows as there are partitions, a bound fixed by configuration, so it is
broadcast.  Pass 2 adds the offset to each row's position in its partition.
No step moves more than one partition's rows through one task.

Rows that compare equal on every ordering column are exact copies of each
other, and a large group of copies would land in one range partition.  A last
sort key spreads such copies over partitions: each input partition is sorted
by all its columns and numbered, so the key depends only on which rows the
partition holds, not on the order they arrived in, and a re-run task after an
executor loss assigns the same keys.  The relative order of copies is
immaterial because they are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_POSITION_BITS = 33          # monotonically_increasing_id: partition << 33 | position


def assign_dense_key(df: DataFrame, order: Sequence[Column], name: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows 1..N in ``order`` (first column of the result).

    ``order`` should be a total order over the rows (add tie-breaking columns);
    rows that compare equal on every column receive consecutive numbers in an
    arbitrary but fixed order, which is harmless because they are identical.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [*order, F.col("_copy_spread")]
    spread = (df.sortWithinPartitions(*[F.col(c) for c in df.columns])
              .withColumn("_copy_spread", F.monotonically_increasing_id()))
    ordered = spread.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    stable = ordered.checkpoint(eager=True)

    with_id = stable.withColumn("_row_id", F.monotonically_increasing_id())
    partition = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))

    counts = with_id.groupBy(partition.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))

    keyed = (with_id.withColumn("_part", partition)
             .join(F.broadcast(offsets), "_part")
             .withColumn(name, (F.col("_offset") + position + F.lit(1)).cast("long")))
    cols = [name] + [c for c in df.columns if c != name]
    return keyed.select(*cols)
