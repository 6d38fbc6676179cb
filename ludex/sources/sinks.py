"""Output writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXPORT_FIELDS = ["name", "app_id", "playtime_mins", "genres", "tags", "cover_url"]


def write_library_json(library: DataFrame, path: str) -> None:
    """One JSON array per account under ``path/account_id=<id>/``, entries ordered by app id.

    Each account's array is built by one aggregation over that account's rows only; an
    account's library is bounded by the games it owns.
    """
    docs = (library.groupBy("account_id")
            .agg(F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("app_id", F.struct(*EXPORT_FIELDS)
                                                                                 .alias("doc")))),
                                       lambda x: x["doc"])).alias("value")))
    docs.write.mode("errorifexists").partitionBy("account_id").text(path)
