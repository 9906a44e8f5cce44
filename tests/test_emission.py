import datetime as dt

from pyspark import TaskContext
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators.candles import candle_build
from feedlake.streaming.emission import CandleTable, LatestTable, SegmentTable


def test_a_dominant_key_is_ranked_in_buckets(spark, scratch_dir):
    # Frames made up for the test; some come twice, in one micro-batch or in two.
    start = F.timestamp_seconds(F.lit(1740787200) + F.col("id") * 100)
    frames = spark.range(5000).select(F.lit("kraken").alias("provider"), F.when(F.col("id") % 50 == 0, "X/USD").otherwise("BTC/USD").alias("symbol"),
                                      F.lit("book").alias("feed_type"), F.col("id").alias("seq"), start.alias("recv_ts"),
                                      F.lit("text").alias("frame_kind"), F.lit("").alias("raw"))
    spread, whole = (SegmentTable(spark, f"{scratch_dir}/{rows}", target_rows=rows) for rows in (100, 10 ** 6))
    for table in (spread, whole):
        for number, (low, high) in enumerate(((0, 2000), (1500, 2010), (2010, 2011), (1000, 5000))):
            batch = frames.where(F.col("seq").between(low, high - 1))
            for _ in range(2):
                # A micro-batch that is repeated after a failure changes nothing.
                table.add(batch.unionByName(batch.limit(20)), number)
    got = sorted(map(tuple, spread.segments().collect()))
    assert got == sorted(map(tuple, whole.segments().collect()))
    for symbol in ("BTC/USD", "X/USD"):
        seqs = [i for i in range(5000) if (i % 50 == 0) == (symbol == "X/USD")]
        wanted = [("kraken", symbol, "book", seq, i // 29, i % 29) for i, seq in enumerate(seqs[:len(seqs) // 29 * 29])]
        assert [row for row in got if row[1] == symbol] == wanted


def test_each_window_is_written_once_and_corrected_for_late_trades(spark, scratch_dir):
    # Trades made up for the test: (seq, minute of the day, price) by micro-batch.
    batches = [[(1, 5, 10), (2, 50, 12), (3, 65, 11)], [(4, 71, 13), (3, 65, 11)], [(5, 20, 9), (6, 130, 14), (1, 5, 10)], [(5, 20, 9)],
               [(7, 75, 20), (8, 400, 15)], []]
    kind = "provider string, symbol string, seq bigint, event_ts timestamp, price decimal(28,10), qty decimal(28,10)"
    made = lambda rows: spark.createDataFrame([("kraken", "BTC/USD", s, dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m), p, 1) for s, m, p in rows],
                                              kind.replace("decimal(28,10)", "int")).selectExpr(
        "provider", "symbol", "seq", "event_ts", "cast(price as decimal(28,10)) price", "cast(qty as decimal(28,10)) qty")
    table = CandleTable(spark, scratch_dir)
    for number, rows in enumerate(batches):
        for _ in range(2):
            table.add(made(rows), number)
    got = sorted((r.start_ts.hour, r.revision, int(r.low), int(r.high), r.n) for r in table.emitted().collect())
    # The first hour closes at 01:10, and its late trade corrects it; the second closes at 02:10 and is corrected once.
    assert got == [(0, 0, 10, 12, 2), (0, 1, 9, 12, 3), (1, 0, 11, 13, 2), (1, 1, 11, 20, 3), (2, 0, 14, 14, 1)]
    wanted = candle_build(made({r for rows in batches for r in rows}), "1 hour").where("start_ts < '2025-03-01 06:00:00'")
    assert sorted(map(tuple, table.current().select(wanted.columns).collect())) == sorted(map(tuple, wanted.collect()))
    assert schemas.PRICE == table.current().schema["open"].dataType


def test_reading_latest_rows_costs_the_same_after_many_batches(spark, scratch_dir):
    table, wanted = LatestTable(spark, scratch_dir, ["k"]), {}
    for number in range(23):
        rows = [(k, number) for k in range(number % 5, 7)]
        for _ in range(2):
            table.add(spark.createDataFrame(rows, "k int, n int"), number)
        wanted |= dict(rows)
        assert len(table.store.parts()) <= 10
    assert dict(map(tuple, table.current().collect())) == wanted


def test_latest_rows_are_computed_in_as_many_tasks_as_they_come_in(spark, scratch_dir):
    # Each row, made up for the test, holds the number of the task that computed it.
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint")
    made = spark.range(4000).repartition(4).select(F.col("id").alias("k"), task("id").alias("task"))
    table = LatestTable(spark, scratch_dir, ["k"])
    table.add(made, 0)
    assert table.current().select("task").distinct().count() == 4


def test_parts_of_many_micro_batches_are_merged(spark, scratch_dir):
    # Frames and trades made up for the test: one of each a minute, three to a micro-batch.
    segments, candles = SegmentTable(spark, f"{scratch_dir}/segments", capacity=7), CandleTable(spark, f"{scratch_dir}/candles", "5 minutes", "1 minute")
    assert segments.size == 2
    start = F.timestamp_seconds(F.lit(1740787200) + F.col("id") * 60)
    rows = spark.range(36).select(F.lit("kraken").alias("provider"), F.lit("A/B").alias("symbol"), F.lit("trades").alias("feed_type"), F.col("id").alias("seq"),
                                  start.alias("recv_ts"), start.alias("event_ts"), F.lit("text").alias("frame_kind"), F.lit("").alias("raw"),
                                  F.col("id").cast(schemas.PRICE).alias("price"), F.lit(1).cast(schemas.PRICE).alias("qty"))
    for number in range(12):
        batch = rows.where(F.col("seq").between(number * 3, number * 3 + 2))
        for _ in range(2):
            segments.add(batch, number)
            candles.add(batch, number)
    assert sorted((r.seq, r.segment_id, r.pos) for r in segments.segments().collect()) == [(i, i // 2, i % 2) for i in range(36)]
    assert sorted((int(r.open), r.n, r.revision) for r in candles.emitted().collect()) == [(i, 5, 0) for i in range(0, 30, 5)]
    for table, names in ((segments, ["segments"]), (candles, ["trades", "candles"])):
        held = [facts["table"] for facts in table.store.parts().values()]
        assert all(held.count(name) == 3 for name in names)
