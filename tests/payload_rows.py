"""Builders of small landed-payload tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools

from ludex.sources.tables import SCHEMAS

_ids = itertools.count(1)


def payload(account, endpoint, body, fetched, request_key=None, status=200, source="steam", payload_id=None):
    pid = payload_id if payload_id is not None else next(_ids)
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=fetched)
    return (pid, account, source, endpoint, request_key, ts, ts, status, body)


def payload_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["payloads"])
