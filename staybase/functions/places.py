"""Numbering of rows in order, over all tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staybase.functions.joins import spread_join
from staybase.sources.tables import work_root


def ranked(rows: DataFrame, group: str, order: list) -> DataFrame:
    """Number the rows of each group from 1 by ``order``, also where one group holds nearly all rows.

    Rows are sorted over all tasks and numbered within each; then every number
    grows by how many rows of the group earlier tasks hold.
    """
    work_root(rows.sparkSession)
    columns = rows.columns
    rows = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    rows = rows.withColumn("task", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    tasks = rows.groupBy(group, "task").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).drop("n", "first")
    numbered = spread_join(rows, tasks, [group, "task"], ["place"])
    return numbered.select(*columns, (F.col("place") + F.col("before") + 1).alias("place"))
