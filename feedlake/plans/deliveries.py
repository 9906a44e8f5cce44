"""Loading delivered frames: each frame once, decoded once, into all tables in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake import schemas
from feedlake.operators import decode
from feedlake.operators.routing import subscription_route
from feedlake.plans.inputs import Capture
from feedlake.session import materialize, work_dir
from feedlake.sinks.ledger import Ledger

FRAME_TABLE = T.StructType([*schemas.FRAMES.fields, *[T.StructField(name, T.StringType()) for name in ("route", "outcome")],
                            T.StructField("load", T.IntegerType()), T.StructField("day", T.DateType())])
INPUTS = "uri string, bytes bigint, modified timestamp"


class Deliveries:
    """The tables that deliveries fill below ``dest``.

    ``frames`` holds every frame and route, unchanged, with its outcome and
    the load that brought it.  The typed tables and ``rejects`` hold what the
    decoders made of the normalized ones, and ``inputs`` the loaded files.
    A load appears in all of them at once, or in none if it is broken off.
    """

    def __init__(self, cap: Capture, dest: str):
        self.cap, self.spark, self.dest = cap, cap.spark, dest
        self.store = Ledger(cap.spark, f"{dest}/table")

    def table(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """One of the tables, also registered for SQL under its name."""
        found = self.store.read(schema, lambda facts: facts["table"] == name)
        found.createOrReplaceTempView(name)
        return found

    def _known(self, first: str, last: str) -> DataFrame:
        """Ids and routes of the loaded frames of some days.  Loads that hold none of these days are not opened."""
        held = self.store.read(FRAME_TABLE, lambda facts: facts["table"] == "frames" and facts["first_day"] <= last and facts["last_day"] >= first)
        return held.where(F.col("day").between(first, last)).select(*schemas.FRAME_ID, "route")

    def load(self, frames: DataFrame, inputs: DataFrame | None = None) -> None:
        """Add the frames that are not there yet.  Copies of a frame share its time, so only days that ``frames`` touches are searched."""
        span = frames.agg(F.min("recv_ts").alias("first"), F.max("recv_ts").alias("last")).select(F.to_date("first"), F.to_date("last")).first()
        facts = dict(zip(("first_day", "last_day"), map(str, span)))
        facts["load"] = 1 + max((part["load"] for part in self.store.parts().values()), default=0)
        tables: dict[str, DataFrame] = {}
        if span[0]:
            routed = subscription_route(frames.select(*schemas.FRAME_COLUMNS), self.cap.subscriptions, self.cap.capabilities)
            new = routed.join(self._known(facts["first_day"], facts["last_day"]), [*schemas.FRAME_ID, "route"], "left_anti")
            new = materialize(new.select(*schemas.FRAME_COLUMNS, "route"), "delivered_frames")
            decoded = (F.col("route") == "normalized") & F.col("feed_type").isin(*decode.CLASSIFIERS)
            loaded = new.where(~decoded).withColumn("outcome", F.col("route"))
            rejects = []
            for feed_type, classify in decode.CLASSIFIERS.items():
                # All tables of a feed come from this one parse.
                found = materialize(classify(new.where(decoded & (F.col("feed_type") == feed_type))), f"classified_{feed_type}")
                name, rows = decode.TYPED_ROWS[feed_type]
                tables[name] = rows(found)
                rejects.append(decode.rejected_rows(found))
                loaded = loaded.unionByName(found.select(*new.columns, decode.outcome().alias("outcome")))
            tables["frames"] = loaded.withColumn("load", F.lit(facts["load"]))
            tables["rejects"] = rejects[0].unionByName(rejects[1]).unionByName(rejects[2]).unionByName(rejects[3])
            tables = {name: df.withColumn("day", F.to_date("recv_ts")).hint("rebalance", "day").sortWithinPartitions("day") for name, df in tables.items()}
        if inputs is not None:
            tables["inputs"] = inputs
        self.store.commit({self.store.write(df, f"{self.dest}/{name}"): facts | {"table": name} for name, df in tables.items()})

    def load_files(self, path: str) -> int:
        """Load the Parquet files below ``path`` that no earlier load has read; return how many there were.

        A file counts as new again if its size or time has changed.  With no
        new file nothing is read or written.
        """
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
        listed = listed.select("path", F.col("_metadata.file_path").alias("uri"), F.col("_metadata.file_size").alias("bytes"),
                               F.col("_metadata.file_modification_time").alias("modified"))
        done = self.table("inputs", INPUTS)
        new = listed.join(done, ["uri", "bytes", "modified"], "left_anti")
        paths = [r.path for r in new.select("path").collect()]
        if paths:
            read = self.spark.createDataFrame([(p,) for p in paths], "path string")
            self.load(self.spark.read.schema(schemas.FRAMES).parquet(*paths), listed.join(read, "path").select("uri", "bytes", "modified"))
        return len(paths)


def capture_increment(spark: SparkSession, folder: str, first_until: str = "2025-03-31 00:00:00",
                      second_from: str = "2025-03-24 00:00:00", run_dir: str | None = None) -> DataFrame:
    """Load two overlapping deliveries in turn and account for every frame: how many came to what, and when."""
    cap = Capture(spark, folder)
    arrived = F.col("recv_ts")
    loads = Deliveries(cap, run_dir or work_dir(spark, "capture_increment"))
    loads.load(cap.frames.where(arrived < F.lit(first_until).cast("timestamp")))
    loads.load(cap.frames.where(arrived >= F.lit(second_from).cast("timestamp")))
    return (loads.table("frames", FRAME_TABLE).groupBy(*schemas.FEED_KEY, "outcome")
            .agg(F.count(F.lit(1)).alias("frames"), F.count_if(F.col("load") > 1).alias("added"),
                 F.min("recv_ts").alias("first_recv_ts"), F.max("recv_ts").alias("last_recv_ts")))
