"""Correlations between the returns of all quoted instruments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import materialize

KEY = ["provider", "symbol"]
#: Instruments of one block; each pair of blocks meets in one place.
BLOCK = 64


def hourly_returns(tickers: DataFrame) -> DataFrame:
    """``provider, symbol, returns``: for each instrument, one entry per hour of the whole time span.

    An hour's price is the middle of the last quote that arrived before its
    end, however old.  Its return is the logarithm of that price over the
    previous hour's, and null if either is missing or not above 0.
    """
    quote = F.struct((F.col("bid") + F.col("ask")).alias("sum"))
    hour = F.date_trunc("hour", "recv_ts").alias("hour")
    closes = materialize(tickers.groupBy(*KEY, hour).agg(F.max_by(quote, F.struct("recv_ts", "feed_symbol", "seq", "item")).alias("quote")), "closes")
    ends = closes.agg(F.unix_micros(F.min("hour")), F.unix_micros(F.max("hour"))).first()
    first, last = (F.timestamp_micros(F.lit(end).cast("bigint")) for end in ends)
    grid = closes.select(*KEY).distinct().select(*KEY, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    order = Window.partitionBy(*KEY).orderBy("hour")
    price = F.last("quote", ignorenulls=True).over(order)["sum"] / 2
    priced = grid.join(closes, [*KEY, "hour"], "left").withColumn("price", price)
    before = F.lag("price").over(order)
    change = F.when((F.col("price") > 0) & (before > 0), F.log(F.col("price") / before))
    return (priced.withColumn("change", change).groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct("hour", "change"))).alias("hours")).select(*KEY, F.col("hours.change").alias("returns")))


def _pearson(both: Column) -> Column:
    """The correlation of ``x`` and ``y`` over an array of pairs; null below two pairs or if either never changes."""
    def total(value) -> Column:
        return F.aggregate(both, F.lit(0.0), lambda sum_, pair: sum_ + value(pair))
    n = F.size(both)
    x_mean, y_mean = total(lambda p: p["x"]) / n, total(lambda p: p["y"]) / n

    def moments(x_mean: Column, y_mean: Column) -> Column:
        product = lambda a, b: total(lambda p: a(p) * b(p))
        dx, dy = (lambda p: p["x"] - x_mean), (lambda p: p["y"] - y_mean)
        return product(dx, dy) / F.sqrt(product(dx, dx) * product(dy, dy))
    varies = [F.array_min(F.transform(both, lambda p: p[v])) < F.array_max(F.transform(both, lambda p: p[v])) for v in ("x", "y")]
    # Bound to a lambda, the means are computed once.
    means = F.array(F.struct(x_mean.alias("x"), y_mean.alias("y")))
    return F.when((n > 1) & varies[0] & varies[1], F.transform(means, lambda m: moments(m["x"], m["y"]))[0])


def return_correlations(returns: DataFrame, instruments: int) -> DataFrame:
    """The correlation of each unordered pair of the ``instruments`` rows of :func:`hourly_returns`, over the hours that both have.

    Every instrument carries its returns as one array, so a pair costs one
    row, not one an hour.  Blocks of instruments meet each other once.
    """
    blocks = -(-instruments // BLOCK) or 1
    rows = returns.withColumn("block", F.pmod(F.xxhash64(*KEY), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select(F.struct(*KEY).alias("a"), F.col("returns").alias("x"), F.col("block").alias("first"), others.alias("second"))
    right = rows.select(F.struct(*KEY).alias("b"), F.col("returns").alias("y"), others.alias("first"), F.col("block").alias("second"))
    zipped = F.zip_with("x", "y", lambda x, y: F.when(x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y"))))
    pairs = left.join(right, ["first", "second"]).where(F.col("a") < F.col("b")).select("a", "b", F.array_compact(zipped).alias("both"))
    return pairs.select(F.col("a.provider").alias("provider_a"), F.col("a.symbol").alias("symbol_a"), F.col("b.provider").alias("provider_b"),
                        F.col("b.symbol").alias("symbol_b"), F.size("both").cast("bigint").alias("hours"), F.round(_pearson(F.col("both")), 6).alias("correlation"))
