"""Running totals over a whole table without bringing it to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: So many successive key values form a block.
BLOCK = 4096


def totals_before(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """rows with `name`, the sum of `value` over all rows with a smaller key.

    Keys are whole numbers, one row each. A running total is kept within every
    block of keys, and one over the blocks' totals.
    """
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_block", F.floor(F.col(key) / BLOCK))
    starts = rows.groupBy("_block").agg(F.sum(value).alias("_total")).select("_block", F.sum("_total").over(earlier_blocks).alias("_start"))
    zero = F.lit(0).cast("long")
    total = F.coalesce("_start", zero) + F.coalesce(F.sum(value).over(earlier_rows), zero)
    return rows.join(starts, "_block").withColumn(name, total.cast("long")).drop("_block", "_start")
