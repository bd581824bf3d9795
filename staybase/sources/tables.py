"""Typed scans, named views and snapshot folders.

Tables are stored as Parquet. Every read states the declared schema, so a
file never decides the types of its columns, and every write produces a new
snapshot folder instead of changing files a running job may still read.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from staybase.sources.specs import SPECS, TABLE_NAMES, TableSpec

Tables = Mapping[str, DataFrame]


class Store(dict):
    """Tables by name, recording which of them hold no exact repeated rows.

    Stored tables may repeat rows, so the jobs de-duplicate every fact they
    read (a shuffle of the columns they need). A store whose tables are known
    to be clean, such as the output of ``booking_dedup_snapshot`` or the kept
    rows of ``quarantine_load``, names them in ``deduplicated`` and the jobs
    skip that shuffle. Any other mapping is treated as possibly repeating.
    """

    def __init__(self, tables: Mapping[str, DataFrame], deduplicated: Iterable[str] = ()):
        super().__init__(tables)
        self.deduplicated = frozenset(deduplicated)


def facts(t: Tables, name: str, cols: list[str], where: Column | None = None, by: str | None = None) -> DataFrame:
    """Distinct rows of table ``name`` (optionally filtered), projected on ``cols``.

    ``cols`` must include the table's key: copies of a row are identical, so
    the distinct projection equals projecting the distinct rows. Grouping on
    the projected columns stays hash-based and map-side combined, so a hot
    key is one row per task after the partial step. Tables a ``Store`` marks
    as free of repeats are only projected.

    ``by`` names the column that the next join or grouping uses: the rows are then
    dealt out by it once, for both steps. It must be one without hot values, such
    as a booking's id.
    """
    df = t[name] if where is None else t[name].where(where)
    df = df.select(*cols)
    if name in getattr(t, "deduplicated", ()):
        return df
    return (df.repartition(by) if by else df).distinct()


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives below a store folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """Read one table under its declared schema, never inferring types."""
    return spark.read.schema(spec.struct).parquet(path)


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES
) -> dict[str, DataFrame]:
    """Lazily read the named tables of the store at ``root``."""
    return {n: load_table(spark, SPECS[n], table_path(root, n)) for n in names}


MANIFEST = "_deduplicated"


def load_store(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> Store:
    """The tables of the store at ``root``, with the tables its manifest lists as free of repeats.

    A store written by ``plans.store.store_build`` lists its accepted tables
    (which have no repeated keys, hence no repeated rows) in
    ``root/_deduplicated``; jobs over it skip their de-duplication shuffles.
    Any other folder is read as possibly repeating.
    """
    names = list(names)
    listed = read_if_present(lambda: spark.read.schema("table_name string").parquet(f"{root.rstrip('/')}/{MANIFEST}"))
    clean = {r["table_name"] for r in listed.collect()} if listed is not None else set()
    return Store(load_tables(spark, root, names), deduplicated=clean & set(names))


def write_manifest(spark: SparkSession, root: str, deduplicated: Iterable[str]) -> None:
    """Record which tables of the store at ``root`` hold no repeated rows."""
    rows = [(n,) for n in sorted(deduplicated)]
    spark.createDataFrame(rows, "table_name string").write.parquet(f"{root.rstrip('/')}/{MANIFEST}")


def register_views(
    spark: SparkSession, tables: Tables, views: Mapping[str, DataFrame] | None = None
) -> None:
    """Make tables and read models queryable by name, replacing older definitions."""
    for name, df in {**tables, **(views or {})}.items():
        df.createOrReplaceTempView(name)


def work_root(spark: SparkSession) -> str:
    """The shared folder this session writes snapshots and stream state under.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage; it is also where ``DataFrame.checkpoint``
    writes, so this makes sure the context uses it. Only a local session
    without one gets a fresh private folder, since there nothing else can see
    its files anyway.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="staybase-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work root, one per run of a job."""
    return f"{work_root(spark)}/staybase/{label}-{uuid.uuid4().hex[:12]}"


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its folder does not exist yet (a first run)."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_table(df: DataFrame, path: str) -> None:
    """Write one table snapshot as Parquet to a new folder (an existing one is an error)."""
    df.write.parquet(path)


def write_store(tables: Tables, root: str) -> None:
    """Write every table of a mapping as ``root/<name>.parquet``."""
    for name, df in tables.items():
        write_table(df, table_path(root, name))
