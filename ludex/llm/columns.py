"""Column expressions and running sums that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import ensure_checkpoint_dir

# A word is a run of characters other than ASCII white space.
BLANK = r"\x20\x09-\x0D"
WORD = f"[^{BLANK}]+"

#: Running sums cut each group into this many bits' worth of cells by the leading bits of the order.
CELL_BITS = 14


#: Rows that go to a Python worker at a time. Texts can be long, so the usual 10,000 would fill its memory.
ROWS_PER_BATCH = 500


def small_batches(df: DataFrame) -> None:
    """Let the session send ROWS_PER_BATCH rows to Python workers at a time, at most."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= ROWS_PER_BATCH:
        conf.set(name, ROWS_PER_BATCH)


def written(df: DataFrame, name: str) -> DataFrame:
    """df as a Parquet table in a fresh folder that all machines share, so that nothing before it runs again."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once and use it many times in body, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def running_start(df: DataFrame, group: list[str], order: str, value: Column, out: str) -> DataFrame:
    """Add out: the sum of value over all earlier rows of the group, by the unsigned 64-bit order.

    order must be spread evenly (a hash). Its leading bits deal a group into cells; the cells' totals
    are added up first, then only rows of one cell are sorted together, so that no group, however
    large, meets in one task. Nulls in the group columns form a group.
    """
    # One struct, as its null fields compare equal: sums and rows can then be joined where they lie.
    df = df.withColumn("__group", F.struct(*group)).withColumn("__cell", F.shiftrightunsigned(F.col(order), 64 - CELL_BITS)).withColumn("__value", value)
    before = (Window.partitionBy("__group").orderBy("__cell")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    keys = ["__group", "__cell"]
    cells = (df.groupBy(*keys).agg(F.sum("__value").alias("__total"))
             .withColumn("__offset", F.coalesce(F.sum("__total").over(before), F.lit(0)))
             .select(*keys, "__offset"))
    inside = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    joined = df.withColumn("__inside", F.coalesce(F.sum("__value").over(inside), F.lit(0))).join(cells, keys)
    return (joined.withColumn(out, F.col("__offset") + F.col("__inside"))
            .drop("__value", "__offset", "__inside", *keys))
