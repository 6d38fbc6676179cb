"""Streams over landed files equal the batch jobs over the same rows, whatever the arrival order."""

import datetime as dt
import os
from types import SimpleNamespace

from pyspark.sql import Window

from pyspark.sql import functions as F

from ludex.plans.model import Model
from ludex.sources import steam
from ludex.sources.tables import SCHEMAS, load_inputs
from ludex.streaming import pref_stream, stage_upsert
from ludex.streaming.state import compact, write_batch
from tests.payload_rows import payload, payload_df


def _land_in_parts(df, order_col, folder, parts=3):
    """Write the rows as several files, earliest landing first (file names sort in landing order)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_stage_upsert_equals_batch(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    payloads = load_inputs(spark, root).payloads
    landed = str(tmp_path / "landed")
    _land_in_parts(payloads, "landed_at", landed)
    query = stage_upsert.start(spark, landed, str(tmp_path / "state"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    streamed = stage_upsert.staged(spark, str(tmp_path / "state"))
    assert _rows(streamed) == _rows(steam.stage_steam_library(payloads))


def test_stream_pref_events_equals_batch(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    model = Model(load_inputs(spark, root))
    landed = str(tmp_path / "events")
    _land_in_parts(model.inputs.pref_events, F.col("event_id").desc(), landed)
    streamed = pref_stream.stream_pref_events(spark, model, landed)
    assert _rows(streamed) == _rows(model.prefs)


def test_landed_edits_are_looked_up_together(spark, tmp_path):
    """Edits made up for the test: each run takes all new files as one batch and goes on where the last one stopped."""
    links = spark.createDataFrame([(1, "gog", "7", "Alpha"), (1, "gog", "8", "Beta")],
                                  "account_id long, platform string, external_id string, entity_title string")
    landed, run = str(tmp_path / "edits"), str(tmp_path / "run")
    edits = [(1, "7", "up", 3), (2, "8", "down", 1), (3, "7", "down", 2), (4, "9", "up", 4), (5, "8", "up", 5)]

    def land(rows):
        for number, game, value, day in rows:
            row = (number, 1, "gog", game, "rating", value, dt.datetime(2025, 1, day))
            spark.createDataFrame([row], SCHEMAS["pref_events"]).coalesce(1).write.parquet(f"{landed}/{number}")
        prefs = pref_stream.stream_pref_events(spark, SimpleNamespace(links=links), landed, run)
        return {r.entity_title: r.rating for r in prefs.collect()}, len(os.listdir(f"{run}/state"))

    assert land(edits[:4]) == ({"Alpha": "up", "Beta": "down"}, 1)
    assert land(edits[4:]) == ({"Alpha": "up", "Beta": "up"}, 2)
    assert [r.event_id for r in spark.read.parquet(f"{run}/rejects").collect()] == [4]


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    payloads = load_inputs(spark, os.path.join(data_root, "sf0.001")).payloads
    payloads.repartition(3).write.parquet(str(tmp_path / "payloads.parquet"))
    expected = _rows(steam.stage_steam_library(payloads))
    assert expected and _rows(stage_upsert.stream_stage_upsert(spark, str(tmp_path))) == expected


def test_stream_resumes_after_stop(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    payloads = load_inputs(spark, root).payloads
    staged = str(tmp_path / "staged")
    _land_in_parts(payloads, "landed_at", staged, parts=4)
    landed = tmp_path / "landed"
    landed.mkdir()
    parts = sorted(os.listdir(staged))
    dirs = (str(landed), str(tmp_path / "state"), str(tmp_path / "ckpt"))
    for part in parts[:2]:
        os.rename(os.path.join(staged, part), landed / part)
    stage_upsert.start(spark, *dirs).awaitTermination()
    for part in parts[2:]:
        os.rename(os.path.join(staged, part), landed / part)
    stage_upsert.start(spark, *dirs).awaitTermination()
    streamed = stage_upsert.staged(spark, str(tmp_path / "state"))
    assert _rows(streamed) == _rows(steam.stage_steam_library(payloads))


def test_batches_write_only_their_own_keys(spark, tmp_path):
    """Fetches made up for the test: late, repeated and written twice, with the state compacted in between."""
    state, parts = str(tmp_path / "state"), []

    def listed(account, at, *games):
        return payload(account, "owned_games", '{"response":{"games":[%s]}}' % ",".join(
            '{"appid":%d,"name":"%s","playtime_forever":%d}' % g for g in games), at)

    first, late = listed(1, 5, (10, "New", 50), (11, "B", 1)), listed(1, 2, (10, "Old", 20))
    for number, rows in enumerate([[first, listed(2, 1, (10, "New", 5))], [late], [late, first], [listed(2, 9, (12, "C", 7))]]):
        parts += rows
        batch = stage_upsert.merge(stage_upsert._candidates(payload_df(spark, rows)))
        for _ in range(1 + number % 2):  # an attempt that was repeated after its write
            write_batch(batch, state, number)
        if number == 1:
            compact(spark, state, stage_upsert.STATE_SCHEMA, stage_upsert.merge)
        assert _rows(stage_upsert.staged(spark, state)) == _rows(steam.stage_steam_library(payload_df(spark, parts)))
    written = {f: spark.read.parquet(f"{state}/{f}").count() for f in os.listdir(state)}
    assert {f.split(".")[0]: n for f, n in written.items()} == {"batch=0": 3, "batch=1": 1, "upto=1": 3, "batch=2": 2, "batch=3": 1}
