"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 500_000
FEW_KEYS = 2_000_000


def deal_out(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` out by ``keys`` to tasks of about ``TASK_ROWS`` rows.

    Adaptive execution merges partitions by their bytes. Ids compress so well that it
    would leave a large table's to one task, which then needs memory for all of them. The rows are
    counted, so ``df`` should be a stored table; ``rows`` states another number to plan for.
    """
    return df.repartition(1 + (df.count() if rows is None else rows) // TASK_ROWS, *keys)


def spread_join(
    large: DataFrame, small: DataFrame, keys: list[str], by: list[str], how: str = "inner", salts: int = 16
) -> DataFrame:
    """Join ``large`` with ``small``, which has few rows per key, so that no key is one task's alone.

    The rows of each key in ``large`` are dealt to ``salts`` groups by a hash of the
    columns ``by``, and ``small`` is repeated for each group. Adaptive execution splits
    hot partitions too, but not where a side arrives without a shuffle of its own
    or a later step needs the partitioning of the join.
    """
    salt = F.pmod(F.xxhash64(F.lit("salt"), *by), F.lit(salts)).cast("int")
    repeated = small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return large.withColumn("salt", salt).join(repeated, [*keys, "salt"], how).drop("salt")


def join_few(large: DataFrame, few: DataFrame, keys: list[str], by: list[str], how: str, most: int = FEW_KEYS) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows of ``large`` whose keys are in ``few``.

    Up to ``most`` keys are sent to all tasks, some hundred megabytes at worst, so that wide rows such as
    whole texts aren't shuffled for it. More are joined by ``spread_join``. ``few`` is
    counted, so it should be stored.
    """
    if few.count() <= most:
        return large.join(F.broadcast(few), keys, how)
    return spread_join(large, few, keys, by, how)
