import datetime as dt
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import book_state, decode
from feedlake.operators.frames import distinct_text_frames, feed_select
from tests import brute

TS = dt.datetime(2025, 3, 1, 12, 0, 0)


def frames_df(spark, feed_type, payloads, symbol="BTC/USD"):
    rows = [("kraken", symbol, feed_type, i + 1, TS, "text", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.FRAMES)


# Payloads below are made up for the test, including the deliberately broken ones.
TICKER_OK = ('{"channel":"ticker","type":"update","data":[{"ask":101.5,"ask_qty":2.0,"bid":101.0,"bid_qyt":1.0,'
             '"change":1.25,"change_pct":1.25,"high":103.0,"last":101.25,"low":99.0,"symbol":"BTC/USD",'
             '"timestamp":"2024-01-01T00:00:01.000000Z","volume":40.0,"vwap":100.75}]}')
BOOK_OK = ('{"channel":"book","type":"update","data":[{"asks":[{"price":101.5,"qty":2.0}],"bids":[{"price":101.0,'
           '"qty":1.0},{"price":100.5,"qty":0.0}],"checksum":4294967295,"symbol":"BTC/USD",'
           '"timestamp":"2024-01-01T00:00:02.000000Z"}]}')
ORDERS_OK = ('{"channel":"level3","type":"update","data":[{"symbol":"BTC/USD","bids":[{"order_id":"o1",'
             '"limit_price":101.0,"order_qty":0.5,"timestamp":"2024-01-01T00:00:02.500000Z"}],"asks":[],'
             '"checksum":7,"timestamp":"2024-01-01T00:00:03.000000Z"}]}')


def statuses(classified):
    return [r._status for r in classified.orderBy("seq").select("_status").collect()]


def test_fixture_messages_decode_to_expected_row_counts(spark):
    assert decode.ticker_decode(frames_df(spark, "ticks", [TICKER_OK]))[0].count() == 1
    assert decode.book_decode(frames_df(spark, "book", [BOOK_OK]))[0].count() == 3
    assert decode.orders_decode(frames_df(spark, "orders", [ORDERS_OK]))[0].count() == 1
    trades, rejects = decode.trade_normalize(frames_df(spark, "trades", ['{"p":"101.25","q":"0.50"}']))
    row = trades.first()
    assert str(row.price) == "101.2500000000" and str(row.qty) == "0.5000000000" and rejects.count() == 0


def test_ticker_reads_old_spelling_as_bid_qty(spark):
    row = decode.ticker_decode(frames_df(spark, "ticks", [TICKER_OK]))[0].first()
    assert row.bid_qty == 1.0 and row.feed_symbol == "BTC/USD" and row.event_ts == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_book_reasons(spark):
    payloads = [
        BOOK_OK,
        BOOK_OK.replace('"type":"update"', '"type":"snapshot"'),
        BOOK_OK[:-7],                                              # cut off
        BOOK_OK.replace('"price":101.5', '"price":"101.5"'),       # quoted number
        BOOK_OK.replace('"checksum":4294967295,', ''),             # missing field
        BOOK_OK.replace('2024-01-01T00:00:02.000000Z', '2024-01-01 00:00:02'),
        '{"channel":"heartbeat"}',
        '{"method":"subscribe","result":{"channel":"book"},"success":true}',
        '{"channel":"book","type":"update","data":[]}',
        "",
        "   ",
        "{'channel':'book','data':[]}",
        BOOK_OK.replace('"qty":2.0', '"qty":NaN'),
        BOOK_OK.replace('"symbol":"BTC/USD"', '"symbol":"BTC/USD","extra":{"x":[1,2]}'),
        '  ' + BOOK_OK + '\n',
        '[1,2,3]',
        BOOK_OK.replace('"bids":[{', '"bids":[7,{'),
    ]
    got = statuses(decode.classify_book(frames_df(spark, "book", payloads)))
    assert got == ["ok", "skip", "invalid_json", "bad_item", "bad_item", "bad_timestamp", "skip", "skip", "ok",
                   "invalid_json", "invalid_json", "invalid_json", "invalid_json", "ok", "ok", "skip", "bad_item"]
    snap = statuses(decode.classify_book(frames_df(spark, "book", payloads[:2]), snapshot=True))
    assert snap == ["ok", "ok"]


def test_unknown_fields_may_have_any_type_and_name(spark):
    fields = ('"timestamp":1704067202,', '"symbol":["x"],', '"order_id":{"timestamp":1},')
    outside = [ok.replace('"type"', field + '"type"') for ok in (TICKER_OK, BOOK_OK, ORDERS_OK) for field in fields]
    inside = [ok.replace('"data":[{', '"data":[{"note":{' + field + '"x":1},') for ok in (TICKER_OK, BOOK_OK, ORDERS_OK) for field in fields]
    for payloads in (outside, inside):
        for i, (feed, classify) in enumerate((("ticks", decode.classify_ticker), ("book", decode.classify_book), ("orders", decode.classify_orders))):
            assert statuses(classify(frames_df(spark, feed, payloads[3 * i:3 * i + 3]))) == ["ok"] * 3


def test_known_text_fields_of_other_types_are_rejected(spark):
    number = lambda ok, name, text: ok.replace(f'"{name}":"{text}"', f'"{name}":17')
    assert statuses(decode.classify_book(frames_df(spark, "book", [number(BOOK_OK, "symbol", "BTC/USD")]))) == ["bad_item"]
    orders = [number(ORDERS_OK, "order_id", "o1"), number(ORDERS_OK, "timestamp", "2024-01-01T00:00:02.500000Z"),
              BOOK_OK.replace('"channel":"book"', '"channel":"level3"').replace('"qty"', '"timestamp":"2024-01-01T00:00:02Z","order_qty"')
              .replace('"price"', '"order_id":true,"limit_price"')]
    assert statuses(decode.classify_orders(frames_df(spark, "orders", orders))) == ["bad_item"] * 3


def test_bad_item_wins_over_bad_timestamp(spark):
    two = BOOK_OK.replace('}]}', '},{"symbol":"ETH/USD","bids":[],"asks":[],"timestamp":"bad"}]}')
    assert statuses(decode.classify_book(frames_df(spark, "book", [two]))) == ["bad_item"]


def test_rejects_carry_frame_columns_and_reason(spark):
    rows, rejects = decode.orders_decode(frames_df(spark, "orders", [ORDERS_OK, ORDERS_OK[:30]]))
    assert rows.count() == 1
    r = rejects.collect()
    assert len(r) == 1 and r[0].reason == "invalid_json" and r[0].seq == 2 and r[0].frame_kind == "text"


def test_trade_rules(spark):
    payloads = [
        '{"p":"101.25","q":"0.50"}',
        '{"p":"1","q":"-2"}',                   # negative quantity is kept
        '{"p":101.25,"q":"1"}',                 # unquoted number
        '{"p": "1","q":"1"}',                   # space after the colon
        '{"p":"","q":"1"}',
        '{"p":"n/a","q":"1"}',
        '{"meta":{"p":"2","src":"agg"},"p":"3","q":"1"}',
        '{"p":"5","q":"1","s":"buy","t":"tru',  # cut off, but p and q are complete
        '{"channel":"heartbeat"}',
        '{"method":"subscribe","result":{}}',
        '',
    ]
    c = decode.classify_trades(frames_df(spark, "trades", payloads))
    assert statuses(c) == ["ok", "ok", "bad_trade", "bad_trade", "bad_trade", "bad_trade", "ok", "ok", "skip",
                           "skip", "bad_trade"]
    prices = [str(r.price) for r in decode.trade_rows(c).orderBy("seq").collect()]
    assert prices == ["101.2500000000", "1.0000000000", "2.0000000000", "5.0000000000"]


def test_feed_select(spark):
    payloads = [BOOK_OK, BOOK_OK.replace('"type":"update"', '"type":"snapshot"'), TICKER_OK, BOOK_OK[:20]]
    df = frames_df(spark, "book", payloads).unionByName(frames_df(spark, "book", [BOOK_OK], symbol="XRP/USD"))
    assert [r.seq for r in feed_select(df, "book", ["BTC/USD"]).collect()] == [1]
    assert sorted(r.seq for r in feed_select(df, "book", ["BTC/USD"], snapshot=True).collect()) == [1, 2]
    with pytest.raises(ValueError):
        feed_select(df, "trade", ["BTC/USD"])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("feed_type", ["book", "orders", "ticks"])
def test_classification_matches_python_decoder(spark, data_root, folder, feed_type):
    path = os.path.join(data_root, folder, "feed_frames.parquet")
    frames = spark.read.parquet(path).where(F.col("feed_type") == feed_type)
    got = {(r.provider, r.symbol, r.seq): r._status
           for r in decode.CLASSIFIERS[feed_type](distinct_text_frames(frames)).select(
               "provider", "symbol", "seq", "_status").collect()}
    rows = duckdb.connect().execute(
        f"SELECT DISTINCT provider, symbol, seq, raw FROM '{path}' WHERE frame_kind = 'text' AND feed_type = ?",
        [feed_type]).fetchall()
    expected = {(p, s, q): brute.classify(raw, *brute.RULES[feed_type])[0] for p, s, q, raw in rows}
    assert got == expected


def test_user_normalizer_replaces_a_feed_rule(spark, odd):
    from feedlake.plans import capture

    def refuse_all(frames):
        return frames.limit(0), frames.select(*schemas.FRAME_COLUMNS, F.lit("custom").alias("reason"))

    built_in = capture.frame_rejects(spark, odd)
    custom = capture.frame_rejects(spark, odd, normalizers={(None, "trades"): refuse_all})
    trades = capture.normalized_frames(capture.Capture(spark, odd), "trades").count()
    assert custom.where("reason = 'custom'").count() == trades > 0
    assert custom.where("feed_type <> 'trades'").count() == built_in.where("feed_type <> 'trades'").count()


def test_frame_scan_reads_json_lines(spark, scratch_dir):
    from feedlake.sources import frame_scan
    path = os.path.join(scratch_dir, "frames_json")
    frames_df(spark, "book", [BOOK_OK, ""]).write.json(path)
    assert frame_scan(spark, path, fmt="json").count() == 2


# Deliberately corrupted copies of the made-up messages above.
STRICT_CASES = [
    (BOOK_OK + " \n", "ok"),
    (BOOK_OK + " xyz", "invalid_json"),
    (BOOK_OK + BOOK_OK, "invalid_json"),
    (BOOK_OK + "]", "invalid_json"),
    (BOOK_OK + "}", "invalid_json"),
    (BOOK_OK + "} xyz", "invalid_json"),
    (BOOK_OK.replace('"symbol":"BTC/USD"', '"symbol":7'), "bad_item"),
    (BOOK_OK.replace('"symbol":"BTC/USD"', '"symbol":{"a":"b"}'), "bad_item"),
    (BOOK_OK.replace('"2024-01-01T00:00:02.000000Z"', "1704067202"), "bad_item"),
    (BOOK_OK.replace("02.000000Z", r"02.000000Z\n"), "bad_timestamp"),
]


def test_book_decoding_is_strict(spark):
    found = statuses(decode.classify_book(frames_df(spark, "book", [c for c, _ in STRICT_CASES])))
    assert found == [s for _, s in STRICT_CASES]


def test_feed_select_needs_one_json_object(spark):
    frames = frames_df(spark, "book", [c for c, _ in STRICT_CASES])
    assert sorted(r.seq for r in feed_select(frames, "book", ["BTC/USD"]).collect()) == [1, 7, 8, 9, 10]


def test_numeric_order_id_is_a_bad_item(spark):
    assert statuses(decode.classify_orders(frames_df(spark, "orders", [ORDERS_OK, ORDERS_OK.replace('"o1"', "1")]))) == ["ok", "bad_item"]


def test_trades_keep_all_their_decimals(spark):
    payloads = ['{"p":"1.5","q":"2"}', '{"p":"1.12345678901","q":"2"}', '{"p":"1\n","q":"2"}', '{"p":"1.50000000000","q":"2"}']
    assert statuses(decode.classify_trades(frames_df(spark, "trades", payloads))) == ["ok", "bad_trade", "bad_trade", "ok"]


def test_an_empty_snapshot_clears_its_books(spark):
    def state(build, classify, rows, payload):
        snapshot = re.sub(r'"(bids|asks)":\[.*?\]', r'"\1":[]', payload).replace('"update"', '"snapshot"')
        classified = classify(frames_df(spark, "book", [payload, snapshot]), snapshot=True)
        return build(rows(classified)).count()

    assert state(book_state.book_state, decode.classify_book, lambda c: decode.book_rows(c, with_marks=True), BOOK_OK) == 0
    assert state(book_state.l3_book, decode.classify_orders, lambda c: decode.order_rows(c, with_event=True, with_marks=True), ORDERS_OK) == 0
