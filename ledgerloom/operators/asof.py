"""Joins that take the newest earlier row when there is none for the very moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..storage import stage_table


def join_as_of(left: DataFrame, right: DataFrame, at: str, since: str) -> DataFrame:
    """Every row of ``left`` with the row of ``right`` whose ``since`` is the latest not after ``at``; nulls if there is none.

    Only the distinct moments of ``left`` are sorted in among the rows of
    ``right``, so a moment that very many rows share costs no more than others.
    Ranges of moments are filled side by side, and each passes its last row on to
    the next ones. Moments in ``right`` must be unique.
    """
    row = F.struct(*[right[c] for c in right.columns])
    known = right.where(F.col(since).isNotNull()).select(F.col(since).alias("moment"), row.alias("row"))
    asked = left.select(F.col(at).alias("moment")).where(F.col("moment").isNotNull()).distinct()
    merged = known.unionByName(asked, allowMissingColumns=True).repartitionByRange("moment").withColumn("part", F.spark_partition_id())
    merged = stage_table(merged)  # a range keeps its rows

    order = Window.partitionBy("part").orderBy("moment", F.col("row").isNull())
    own = merged.select("part", "moment", F.last("row", True).over(order).alias("own"), F.col("row").isNull().alias("asked"))
    ends = merged.groupBy("part").agg(F.max_by("row", F.when(F.col("row").isNotNull(), F.col("moment"))).alias("end"))
    # One row per range: few enough for one task.
    earlier = F.last("end", True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    found = own.where("asked").join(ends.select("part", earlier.alias("earlier")), "part")
    found = found.select("moment", F.coalesce("own", "earlier").alias("row"))
    joined = left.join(found, left[at] == found["moment"], "left")
    return joined.select(*[left[c] for c in left.columns], *[F.col("row").getField(c).alias(c) for c in right.columns])
