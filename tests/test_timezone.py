"""Dates and text stamps do not depend on the session time zone."""

import os

from ludex import jobs


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_equal_in_another_session_zone(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    names = ["last_synced", "flatten_products", "flatten_catalog_metadata", "entity_source_details"]
    utc_rows = {n: _rows(getattr(jobs, n)(spark, root)) for n in names}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        other = {n: _rows(getattr(jobs, n)(spark, root).selectExpr(
            *[f"cast({c} as string) as {c}" if t in ("date", "string") else c
              for c, t in getattr(jobs, n)(spark, root).dtypes if t not in ("timestamp",)])) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for n in names:
        cols = [c for c, t in getattr(jobs, n)(spark, root).dtypes if t != "timestamp"]
        base = getattr(jobs, n)(spark, root).select(*cols)
        assert _rows(base) == other[n], n
    assert utc_rows["last_synced"]
