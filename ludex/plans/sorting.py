"""The library list sorted by any of its columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.operators.ranks import with_place

TEXT_COLUMNS, LIST_COLUMNS = ("title", "rating"), ("platforms", "genres")


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter; these two letters would otherwise depend on their neighbours or become two."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def list_positions(rows: DataFrame) -> DataFrame:
    """(account_id, title, sort_column, asc_position, desc_position) for each row of the list and each of its columns.

    Text is compared in lower case, lists as their joined names, false before true. Missing values and empty
    lists come last both ways; ties go by title.
    """
    def sort_values(name: str) -> DataFrame:
        value, text = F.col(name), F.lit(None).cast("string")
        number = F.lit(None).cast("double")
        if name in TEXT_COLUMNS:
            text = simple_lower(value)
        elif name in LIST_COLUMNS:
            text = F.when(F.size(value) > 0, simple_lower(F.array_join(value, ", ")))
        elif name == "last_played_at":
            number = F.unix_micros(value).cast("double")
        else:
            number = value.cast("double")
        return rows.select("account_id", "title", F.lit(name).alias("sort_column"), text.alias("text"), number.alias("number"))

    rows = rows.checkpoint()  # read once per column, and again to cut ranges
    names = [c for c in rows.columns if c != "account_id"]
    values = reduce(DataFrame.union, map(sort_values, names)).withColumn("lower_title", simple_lower(F.col("title")))
    group, missing = ["account_id", "sort_column"], (F.col("text").isNull() & F.col("number").isNull()).asc()
    ties = [F.col("lower_title").asc(), F.col("title").asc()]
    up = with_place(values, group, [missing, F.col("number").asc(), F.col("text").asc(), *ties], "asc_position")
    down = with_place(up, group, [missing, F.col("number").desc(), F.col("text").desc(), *ties], "desc_position")
    return down.select("account_id", "title", "sort_column", "asc_position", "desc_position")
