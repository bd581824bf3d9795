"""Table-scale integrity checks.

Parquet tables do not enforce keys, NOT NULL or CHECK rules, so each declared
rule becomes a job that lists its violations as ``(table_name, rule,
row_key)``: ``rule`` names the rule and column (``not_null:email``,
``enum:status``, ``foreign_key:listing_id``, ...), ``row_key`` is the
offending row's primary key as decimal text (parts joined by '|', a NULL
part written NULL). Every result is a set.

A rule fails only when it is false: NULL passes every CHECK, enum list,
bound and reference, as in SQL. Conditions are therefore written as
"violated when true" and NULL is read as not violated.

Row-local rules (required columns, enum lists, bounds, stay dates, text
lengths) of one table are evaluated in one scan: each row yields the array
of rules it breaks, which is exploded. Keys and unique columns are counted by
grouped aggregation; references by one anti-join of the child's narrow
(key, reference) projection against the parent keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybase.functions.exprs import key_text
from staybase.functions.joins import TASK_ROWS, deal_out, spread_join
from staybase.sources.specs import SPECS, TableSpec
from staybase.sources.tables import Tables

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]
ROW_RULE_KINDS = ("not_null", "enum", "range", "stay_dates", "length")


def _violated(cond: Column) -> Column:
    """A condition that is violated when true; NULL counts as not violated."""
    return F.coalesce(cond, F.lit(False))


def row_rules(spec: TableSpec, kinds: Iterable[str] = ROW_RULE_KINDS) -> list[tuple[str, Column]]:
    """(rule name, violated-when-true condition) for the row-local rules of a table."""
    kinds = set(kinds)
    rules: list[tuple[str, Column]] = []
    if "not_null" in kinds:
        rules += [(f"not_null:{c.name}", F.col(c.name).isNull()) for c in spec.columns if c.required]
    if "enum" in kinds:
        rules += [(f"enum:{c}", ~F.col(c).isin(*vals)) for c, vals in spec.enums.items()]
    if "range" in kinds:
        for b in spec.bounds:
            c = F.col(b.column)
            ok = F.lit(True)
            if b.low is not None:
                ok = ok & ((c > F.lit(b.low)) if b.low_strict else (c >= F.lit(b.low)))
            if b.high is not None:
                ok = ok & (c <= F.lit(b.high))
            rules.append((f"range:{b.column}", ~ok))
    if "stay_dates" in kinds and spec.stay_dates:
        check_in, check_out = spec.stay_dates
        rules.append(("stay_dates", F.col(check_out) <= F.col(check_in)))
    if "length" in kinds:
        rules += [
            (f"length:{c.name}", F.length(c.name) > F.lit(c.max_length))
            for c in spec.columns
            if c.max_length
        ]
    return [(name, _violated(cond)) for name, cond in rules]


def broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """The names of the rules that a row breaks, as an array."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def has_null(cols: Iterable[str]) -> Column:
    """Whether any of the columns is NULL."""
    return F.greatest(F.lit(False), *[F.col(c).isNull() for c in cols])


def row_violations(df: DataFrame, spec: TableSpec, kinds: Iterable[str] = ROW_RULE_KINDS) -> DataFrame:
    """Violations of the row-local rules of one table, in a single scan."""
    rules = row_rules(spec, kinds)
    if not rules:
        return _empty(df)
    return (
        df.select(key_text(spec.key).alias("row_key"), broken_rules(rules).alias("rules"))
        .where(F.size("rules") > 0)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.explode("rules").alias("rule"),
            "row_key",
        )
    )


def _empty(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")


def _union(frames: list[DataFrame], df_for_empty: DataFrame) -> DataFrame:
    if not frames:
        return _empty(df_for_empty)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _row_frames(t: Tables, kinds: Iterable[str]) -> list[DataFrame]:
    kinds = tuple(kinds)
    return [row_violations(t[n], SPECS[n], kinds) for n in t if n in SPECS and row_rules(SPECS[n], kinds)]


def _each(t: Tables, kinds: Iterable[str]) -> DataFrame:
    return _union(_row_frames(t, kinds), next(iter(t.values())))


def check_not_null(t: Tables) -> DataFrame:
    """NULLs in the columns declared required."""
    return _each(t, ["not_null"])


def check_enum(t: Tables) -> DataFrame:
    """Status and category values outside their declared lists (exact comparison)."""
    return _each(t, ["enum"])


def check_range(t: Tables) -> DataFrame:
    """Numbers outside their declared bounds."""
    return _each(t, ["range"])


def check_stay_dates(t: Tables) -> DataFrame:
    """Bookings whose check-out is not strictly after check-in."""
    return _each(t, ["stay_dates"])


def check_text_lengths(t: Tables) -> DataFrame:
    """Text longer than its declared maximum, counted in characters as stored."""
    return _each(t, ["length"])


def repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys without a NULL part that two or more rows hold."""
    keys = deal_out(df.select(*spec.key), list(spec.key))
    counts = keys.where(~has_null(spec.key)).groupBy(*spec.key).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).drop("n")


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values held by two or more rows, and keys with a NULL part."""
    key = list(spec.key)
    repeats = repeated_keys(df, spec).select(
        F.lit("primary_key:repeat").alias("rule"), key_text(key).alias("row_key")
    )
    nulls = df.where(has_null(key)).select(
        F.lit("primary_key:null").alias("rule"), key_text(key).alias("row_key")
    )
    return repeats.unionByName(nulls).select(F.lit(spec.name).alias("table_name"), "rule", "row_key")


def _key_frames(t: Tables) -> list[DataFrame]:
    return [primary_key_violations(t[n], SPECS[n]) for n in t if n in SPECS]


def check_primary_key(t: Tables) -> DataFrame:
    """Repeated or NULL primary keys in every table of ``t``."""
    return _union(_key_frames(t), next(iter(t.values())))


def shared_values(df: DataFrame, column: str, rows: int) -> DataFrame:
    """The values of ``column`` that two or more of the about ``rows`` rows have."""
    counts = deal_out(df.select(column), [column], rows).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > 1).drop("n")


def keys_sharing(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """The keys whose non-NULL value in ``column`` a row of another key has too.

    Any number of keys may share one value.
    """
    rows = df.count()
    pairs = deal_out(df.select(*spec.key, column), list(spec.key), rows).where(F.col(column).isNotNull()).distinct()
    return spread_join(pairs, shared_values(pairs, column, rows), [column], list(spec.key), "left_semi").select(*spec.key)


def unique_violations(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Rows whose non-NULL value in ``column`` is shared with a row of another key."""
    return keys_sharing(df, spec, column).select(
        F.lit(spec.name).alias("table_name"),
        F.lit(f"unique:{column}").alias("rule"),
        key_text(spec.key).alias("row_key"),
    )


def _unique_frames(t: Tables) -> list[DataFrame]:
    return [unique_violations(t[n], SPECS[n], c) for n in t if n in SPECS for c in SPECS[n].unique]


def check_unique(t: Tables) -> DataFrame:
    """Repeated values in the columns declared unique besides the keys."""
    return _union(_unique_frames(t), next(iter(t.values())))


def missing_parents(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` with no row in ``parent``."""
    values = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    keys = parent.select(F.col(parent_column).alias("_v"))
    return values.join(keys, "_v", "left_anti")


def keys_without_parent(df: DataFrame, spec: TableSpec, column: str, parents: DataFrame) -> DataFrame:
    """The keys of the rows whose non-NULL ``column`` isn't in the column of that name in ``parents``."""
    children, known = df.select(*spec.key, column), parents.count()
    if known > TASK_ROWS:  # fewer are sent to all tasks
        rows = known + children.count()
        children, parents = deal_out(children, [column], rows), deal_out(parents, [column], rows)
    return children.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def reference_violations(t: Tables, table: str, column: str, parent: str, parent_column: str) -> DataFrame:
    """Rows of ``table`` whose non-NULL ``column`` matches no ``parent`` key.

    One anti-join of the child's (key, reference) projection against the
    parent's key column: a single shuffle of two narrow columns. A value held
    by a large share of child rows (a busy listing) makes one skewed
    partition, which adaptive execution splits for anti-joins; a small parent
    is broadcast instead.
    """
    spec = SPECS[table]
    parents = t[parent].select(F.col(parent_column).alias(column))
    return keys_without_parent(t[table], spec, column, parents).select(
        F.lit(table).alias("table_name"),
        F.lit(f"foreign_key:{column}").alias("rule"),
        key_text(spec.key).alias("row_key"),
    )


def check_foreign_keys(t: Tables) -> DataFrame:
    """References to parent rows that do not exist, along every declared reference.

    Parents are the tables of ``t`` as they are, even where they break other rules.
    """
    return _union(_reference_frames(t), next(iter(t.values())))


def _reference_frames(t: Tables) -> list[DataFrame]:
    return [
        reference_violations(t, name, r.column, r.parent, r.parent_column)
        for name in t
        if name in SPECS
        for r in SPECS[name].refs
        if r.parent in t
    ]


def table_violations(t: Tables, name: str) -> DataFrame:
    """Every rule violation of one table (its references checked against ``t``), as a set."""
    spec = SPECS[name]
    frames = [row_violations(t[name], spec), primary_key_violations(t[name], spec)]
    frames += [unique_violations(t[name], spec, c) for c in spec.unique]
    frames += [
        reference_violations(t, name, r.column, r.parent, r.parent_column) for r in spec.refs if r.parent in t
    ]
    return _union(frames, t[name])


def integrity_report(t: Tables) -> DataFrame:
    """All rule violations of all tables in one set.

    Violations carry their table's name, so the per-table sets are disjoint
    and are concatenated without a global de-duplication.
    """
    frames = [table_violations(t, n) for n in t if n in SPECS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
