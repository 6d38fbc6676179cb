"""Per key the first and the last version of a value, kept so that later versions can be added.

Rows hold their key columns and ``last``, a struct that starts with the order of the version;
``first`` is the same for values that only the first version sets. Folded rows have the same
form, so folding them again with new rows gives what folding everything at once would. Both
picks are plain minima and maxima and combine before rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(rows: DataFrame) -> DataFrame:
    """One row per key: the smallest ``first``, if there is one, and the greatest ``last``."""
    picks = {"first": F.min, "last": F.max}
    values = [c for c in rows.columns if c in picks]
    return rows.groupBy(*[c for c in rows.columns if c not in picks]).agg(*[picks[c](c).alias(c) for c in values])


def fold_at(rows: DataFrame, moments: DataFrame) -> DataFrame:
    """What was known at each moment: the folded rows with ``moment`` in place of ``account_id``.

    moments: (account_id, moment, at). Rows hold ``account_id`` and ``last.order.fetched_at``. Each row
    meets only its account's sorted list of moments and is folded into the first one that knows it;
    these few folded rows are then repeated at the later moments.
    """
    lists = moments.groupBy("account_id").agg(F.array_sort(F.collect_set(F.struct("at", "moment"))).alias("moments"))
    earlier = F.size(F.filter("moments", lambda m: m["at"] < F.col("last.order.fetched_at")))
    known = (rows.join(lists, "account_id").withColumn("since", earlier)
             .where(F.col("since") < F.size("moments")).drop("moments").transform(fold))
    return (known.join(lists, "account_id")
            .withColumn("moment", F.explode(F.slice("moments", F.col("since") + 1, F.size("moments"))))
            .withColumn("moment", F.col("moment.moment")).drop("account_id", "since", "moments").transform(fold))
