"""Preparing a batch of new rows for a table: defaults, by-name append, coercion.

These are the steps a database performs while binding an INSERT, written as
column expressions over the whole batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import timestamp_ntz
from staybase.sources.specs import NOW, TableSpec


def apply_defaults(batch: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """The batch in the table's full declared schema, omitted columns filled.

    A column the batch omits takes its declared default (``now`` is one value
    for the whole batch), or NULL when it has none. A column the batch has
    keeps its values, an explicit NULL included.
    """
    present = set(batch.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            value = F.col(c.name)
        elif c.default is NOW:
            value = timestamp_ntz(now)
        else:
            value = F.lit(c.default)
        cols.append(value.cast(c.dtype).alias(c.name))
    return batch.select(*cols)


def append_rows(table: DataFrame, batch: DataFrame) -> DataFrame:
    """``table`` followed by ``batch``, columns matched by name, not position.

    The batch must hold every column of the table (fill omitted ones with
    ``apply_defaults`` first); values are cast to the table's types.
    """
    types = dict(table.dtypes)
    aligned = batch.select(*[F.col(c).cast(types[c]).alias(c) for c in table.columns])
    return table.unionByName(aligned)


# Casts to dates and timestamps also take text that only begins like one, so its form is checked first.
FORMS = {
    "date": r"^\d{4}-\d{2}-\d{2}$",
    "timestamp_ntz": r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$",
}


def _typed(text: Column, dtype: str, max_length: int | None) -> Column:
    if dtype == "string":
        return text if max_length is None else F.when(F.length(text) <= max_length, text)
    if dtype in FORMS:
        return F.when(text.rlike(FORMS[dtype]), text.try_cast(dtype))
    return text.try_cast(dtype)


def coerce_types(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert a batch of text columns to the declared types.

    Returns the typed columns of the table plus ``bad_columns``: the sorted
    names of the columns whose non-NULL text could not be converted (not a
    number, date or timestamp; a decimal overflowing its precision; text
    longer than its declared limit, counted in characters). A failed value
    becomes NULL. Extra fraction digits of a decimal are rounded half away
    from zero, not flagged.
    """
    present = [c for c in spec.columns if c.name in batch.columns]
    typed = {c.name: _typed(F.col(c.name), c.dtype, c.max_length) for c in present}
    failed = [
        F.when(F.col(c.name).isNotNull() & typed[c.name].isNull(), F.lit(c.name))
        for c in sorted(present, key=lambda c: c.name)
    ]
    bad = F.filter(F.array(*failed), lambda x: x.isNotNull())
    return batch.select(*[typed[c.name].alias(c.name) for c in present], bad.alias("bad_columns"))
