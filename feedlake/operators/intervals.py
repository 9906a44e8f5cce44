"""Finding, for each row, the nearest event of its key in time.

A window over a whole key would put a hot key into one task, and pairing
rows with all events of their hour grows with the square of the data.  Here
rows and events are sorted together within each hour, and a small table
carries the last event of each hour into later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import materialize


def nearest_mark(points: DataFrame, marks: DataFrame, keys: Sequence[str], order: Sequence[str],
                 backward: bool = False) -> DataFrame:
    """``points`` with ``mark``: that of the latest row of ``marks`` with the same keys at or before the point.

    With ``backward`` it is the first mark after the point.  ``order`` names
    columns of both sides, the first of them a timestamp; ``mark`` is an
    orderable struct that also breaks ties.  A mark may be of any age, and a
    point without one gets null.
    """
    rows = materialize(points.withColumn("_point", F.lit(True))
                       .unionByName(marks.withColumn("_point", F.lit(False)), allowMissingColumns=True)
                       .withColumn("_hour", F.date_trunc("hour", order[0])), "marked")
    step, nearest = (F.desc, F.min_by) if backward else (F.asc, F.max_by)
    earlier = Window.partitionBy(*keys).orderBy(step("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    within = (Window.partitionBy(*keys, "_hour").orderBy(*[step(c) for c in (*order, "_point", "mark")])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (rows.groupBy(*keys, "_hour").agg(nearest("mark", F.when(~F.col("_point"), F.struct(*order, "mark"))).alias("_last"))
               .select(*keys, "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    return (rows.withColumn("mark", F.last("mark", ignorenulls=True).over(within)).where("_point")
            .join(carried, [*keys, "_hour"]).withColumn("mark", F.coalesce("mark", "_carried"))
            .drop("_point", "_hour", "_carried"))
