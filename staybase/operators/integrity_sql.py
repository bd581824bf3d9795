"""SQL stating the results of the integrity checks, one statement per check.

Each statement is a plain UNION of per-rule SELECTs over the stored tables
(views under their own names) and states what the check of the same name in
``integrity`` returns. They are spelled out from the table declarations so
that a new rule is checked both ways.
"""

from __future__ import annotations

from staybase.sources.specs import SPECS, TableSpec


def _key(spec: TableSpec, alias: str = "") -> str:
    pre = f"{alias}." if alias else ""
    parts = [f"COALESCE(CAST({pre}{k} AS VARCHAR), 'NULL')" for k in spec.key]
    return parts[0] if len(parts) == 1 else " || '|' || ".join(parts)


def _select(spec: TableSpec, rule: str, where: str) -> str:
    return f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, {_key(spec)} AS row_key FROM {spec.name} WHERE {where}"


def _set(selects: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(selects) + "\n) v"


def _lit(v) -> str:
    return str(v)


def _not_null() -> list[str]:
    return [_select(s, f"not_null:{c.name}", f"{c.name} IS NULL") for s in SPECS.values() for c in s.columns if c.required]


def _enum() -> list[str]:
    out = []
    for s in SPECS.values():
        for c, vals in s.enums.items():
            values = ", ".join(f"'{v}'" for v in vals)
            out.append(_select(s, f"enum:{c}", f"{c} IS NOT NULL AND {c} NOT IN ({values})"))
    return out


def _range() -> list[str]:
    out = []
    for s in SPECS.values():
        for b in s.bounds:
            bad = []
            if b.low is not None:
                bad.append(f"{b.column} {'<=' if b.low_strict else '<'} {_lit(b.low)}")
            if b.high is not None:
                bad.append(f"{b.column} > {_lit(b.high)}")
            out.append(_select(s, f"range:{b.column}", "(" + " OR ".join(bad) + ")"))
    return out


def _stay_dates() -> list[str]:
    return [
        _select(s, "stay_dates", f"{s.stay_dates[1]} <= {s.stay_dates[0]}")
        for s in SPECS.values()
        if s.stay_dates
    ]


def _length() -> list[str]:
    return [
        _select(s, f"length:{c.name}", f"length({c.name}) > {c.max_length}")
        for s in SPECS.values()
        for c in s.columns
        if c.max_length
    ]


def _primary_key() -> list[str]:
    out = []
    for s in SPECS.values():
        cols = ", ".join(s.key)
        no_null = " AND ".join(f"{k} IS NOT NULL" for k in s.key)
        some_null = " OR ".join(f"{k} IS NULL" for k in s.key)
        out.append(
            f"SELECT '{s.name}' AS table_name, 'primary_key:repeat' AS rule, {_key(s)} AS row_key "
            f"FROM {s.name} WHERE {no_null} GROUP BY {cols} HAVING COUNT(*) > 1"
        )
        out.append(_select(s, "primary_key:null", some_null))
    return out


def _unique() -> list[str]:
    out = []
    for s in SPECS.values():
        k = s.key[0]
        for c in s.unique:
            out.append(
                f"SELECT '{s.name}' AS table_name, 'unique:{c}' AS rule, CAST(a.{k} AS VARCHAR) AS row_key "
                f"FROM {s.name} a JOIN {s.name} b ON a.{c} = b.{c} AND a.{k} <> b.{k}"
            )
    return out


def _foreign_keys() -> list[str]:
    out = []
    for s in SPECS.values():
        for r in s.refs:
            out.append(
                f"SELECT '{s.name}' AS table_name, 'foreign_key:{r.column}' AS rule, {_key(s, 'c')} AS row_key "
                f"FROM {s.name} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
                f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column})"
            )
    return out


CHECK_NOT_NULL = _set(_not_null())
CHECK_ENUM = _set(_enum())
CHECK_RANGE = _set(_range())
CHECK_STAY_DATES = _set(_stay_dates())
CHECK_TEXT_LENGTHS = _set(_length())
CHECK_PRIMARY_KEY = _set(_primary_key())
CHECK_UNIQUE = _set(_unique())
CHECK_FOREIGN_KEYS = _set(_foreign_keys())
INTEGRITY_REPORT = _set(
    _not_null() + _enum() + _range() + _stay_dates() + _length() + _primary_key() + _unique() + _foreign_keys()
)
