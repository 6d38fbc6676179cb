"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_place(rows: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add each row's 1-based place within its group by the given order, which must leave no ties.

    Rows are dealt into ranges by group and order, numbered within each range, and moved on by the number
    of the group's rows in the ranges before. No group has to fit one task.
    """
    ranges = (rows.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id())
              .checkpoint())  # ranges are cut by a sample, so they must not be cut again
    here = Window.partitionBy(*group, "_range").orderBy(*order)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    counts = ranges.groupBy(*group, "_range").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    return (ranges.withColumn("_here", F.row_number().over(here))
            .join(counts.drop("count"), [*group, "_range"])
            .withColumn(name, (F.col("_before") + F.col("_here")).cast("int")).drop("_range", "_here", "_before"))
