import os

from feedlake.plans import archive, capture, writers
from feedlake.sinks.tables import append_new
from tests.test_segments import FILE_SCHEMA, body


def counts(tables):
    return {name: df.count() for name, df in tables.items()}


def test_normalized_capture_rerun_adds_nothing(spark, odd, scratch_dir):
    dest = os.path.join(scratch_dir, "typed")
    first = counts(writers.write_normalized_capture(spark, odd, dest))
    again = counts(writers.write_normalized_capture(spark, odd, dest))
    assert first == again and first["book_levels"] > 0 and first["rejects"] > 0
    assert spark.sql("SELECT count(*) AS n FROM book_levels").first().n == first["book_levels"]


def test_streamed_capture_equals_batch_and_survives_restart(spark, odd, scratch_dir):
    batch = counts(writers.write_normalized_capture(spark, odd, os.path.join(scratch_dir, "batch")))
    dest, ckpt = os.path.join(scratch_dir, "stream"), os.path.join(scratch_dir, "ckpt")
    first = counts(writers.stream_normalized_capture(spark, odd, dest, ckpt))
    again = counts(writers.stream_normalized_capture(spark, odd, dest, ckpt))
    assert first == again == batch


def test_candles_rerun_replaces_days(spark, odd, scratch_dir):
    dest = os.path.join(scratch_dir, "candles")
    n1 = writers.write_candles(spark, odd, dest).count()
    n2 = writers.write_candles(spark, odd, dest).count()
    assert n1 == n2 > 0


def test_lifecycle_and_backfill_reruns(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.1")
    dest = os.path.join(scratch_dir, "logs")
    a = counts(writers.write_lifecycle(spark, folder, dest))
    b = counts(writers.write_lifecycle(spark, folder, dest))
    assert a == b and a["lifecycle"] > 0
    table, rejects = os.path.join(scratch_dir, "frames"), os.path.join(scratch_dir, "rejects")
    n1 = writers.backfill_segments(spark, folder, table, rejects).count()
    n2 = writers.backfill_segments(spark, folder, table, rejects).count()
    assert n1 == n2 > 0 and spark.read.parquet(rejects).count() >= 1


def test_late_rows_join_a_written_day(spark, scratch_dir):
    path = os.path.join(scratch_dir, "late")
    rows = spark.createDataFrame([(1, "2025-03-01"), (2, "2025-03-01")], "id int, day string")
    append_new(rows.where("id = 1"), path, ["id"])
    append_new(rows.where("id = 2"), path, ["id"])
    append_new(rows, path, ["id"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_older_segment_file_joins_an_import(spark, scratch_dir):
    # Segment bodies are made up for the test.
    folder, table = os.path.join(scratch_dir, "capture"), os.path.join(scratch_dir, "frames")
    spark.createDataFrame([("BTCUSD", "BTC/USD")], "file_symbol string, symbol string").write.parquet(f"{folder}/symbol_aliases")
    for millis, messages in ((1740787200500, ["n0", "n1"]), (1740787200000, ["o0", "o1"])):
        content = body(messages)
        file = (f"capture/a/book_BTCUSD_{millis}.bin", None, len(content), content)
        spark.createDataFrame([file], FILE_SCHEMA).write.mode("append").parquet(f"{folder}/segment_files")
        frames = writers.backfill_segments(spark, folder, table, os.path.join(scratch_dir, "rejects"))
    assert [(r.seq, r.raw) for r in frames.orderBy("seq").collect()] == [(0, "o0"), (1, "o1"), (2, "n0"), (3, "n1")]


def test_routes_are_stored_apart_in_batch_and_stream(spark, odd, scratch_dir):
    wanted = {r.route: r["count"] for r in capture.feed_router(spark, odd).groupBy("route").count().collect()}
    batch, stream = os.path.join(scratch_dir, "batch"), os.path.join(scratch_dir, "stream")
    for _ in range(2):
        assert counts(writers.write_routes(spark, odd, batch)) == wanted
        assert counts(writers.stream_routes(spark, odd, stream, os.path.join(scratch_dir, "checkpoint"))) == wanted
    assert {f"route={r}" for r in wanted} <= set(os.listdir(batch))


def test_rollover_stores_closed_periods_and_their_manifest(spark, odd, scratch_dir):
    for as_of in ("2025-03-17 00:00:00", "2025-03-31 00:00:00", "2025-03-31 00:00:00"):
        stored = archive.archive_rollover_write(spark, odd, scratch_dir, as_of=as_of)
        wanted = archive.archive_rollover(spark, odd, as_of=as_of)
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, wanted.collect()))
        frames = spark.read.parquet(os.path.join(scratch_dir, "weekly", "frames")).count()
        assert frames == stored.agg({"frames": "sum"}).first()[0] > 0


def test_quarantines_keep_earlier_loads(spark, scratch_dir):
    # Log lines and segment files are made up for the test.
    folder, dest = os.path.join(scratch_dir, "capture"), os.path.join(scratch_dir, "logs")
    spark.createDataFrame([("BTCUSD", "BTC/USD")], "file_symbol string, symbol string").write.parquet(f"{folder}/symbol_aliases")
    frames, rejects = os.path.join(scratch_dir, "frames"), os.path.join(scratch_dir, "rejects")
    for number in (1, 2):
        lines = spark.createDataFrame([("a.log", number, "no event"), ("a.log", number + 10, "")], "log_file string, line_no bigint, line string")
        lines.write.mode("overwrite").parquet(f"{folder}/collector_log_lines")
        file = (f"capture/{number}.pid", None, 1, b"1")
        spark.createDataFrame([file], FILE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/segment_files")
        for _ in range(2):
            stored = writers.write_lifecycle(spark, folder, dest)["lifecycle_quarantine"]
            writers.backfill_segments(spark, folder, frames, rejects)
    assert sorted(r.line_no for r in stored.collect()) == [1, 2, 11, 12]
    assert sorted(r.path for r in spark.read.parquet(rejects).collect()) == ["capture/1.pid", "capture/2.pid"]
