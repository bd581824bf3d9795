"""Column expressions and small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybase.sources.tables import table_path

ASCII_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
NO_ID = -(2**63)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of the folder ``root``."""
    return spark.read.parquet(table_path(root, "documents"))


def id_key(col: str = "doc_id") -> Column:
    """A document id that can be joined on: a missing id counts as the smallest one."""
    return F.coalesce(F.col(col), F.lit(NO_ID))


def id_of(key: str) -> Column:
    """The document id behind ``id_key``."""
    return F.when(F.col(key) != NO_ID, F.col(key))


def whole_text(col: str = "text") -> Column:
    """The text, with a missing one as the empty string."""
    return F.coalesce(F.col(col), F.lit(""))


def ascii_lower(col: Column) -> Column:
    """``col`` with A-Z in lower case and every other character as it is.

    ``lower`` is much faster than ``translate`` and does the same where all characters are ASCII.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(col) == F.char_length(col), F.lower(col)).otherwise(
        F.translate(col, upper, upper.lower())
    )


def salt(col: str, salts: int) -> Column:
    """A number below ``salts`` that spreads the rows of one hot key over as many groups."""
    return F.pmod(F.xxhash64(F.lit("salt"), F.col(col)), F.lit(salts)).cast("int")
