"""Catalog table sinks.

Tables live in the session catalog and are stored as Parquet.  Locations
come from the caller or from the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never from a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by all executors")
    return d.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    When the setting was made at run time rather than at start-up, the
    context's checkpoint folder is set from it first.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database (if missing) stored under ``location``."""
    loc = location or f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{loc}'")
    return name


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """A new, uniquely named database under the shared folder."""
    return create_database(spark, unique_name(prefix))


def ensure_table(spark: SparkSession, table: str, ddl: str, partitioned_by: tuple[str, ...] = ()) -> None:
    """Create ``table`` with the declared schema if it does not exist."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet{part}")


def append_table(df: DataFrame, table: str) -> None:
    """Append by column name; the table must already have every column.

    Columns are matched by name and then inserted in the table's order, which
    also places partition columns correctly.
    """
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table)


def write_new_table(df: DataFrame, table: str, partitioned_by: tuple[str, ...] = ()) -> None:
    """Create ``table`` from ``df``; fails if it already exists."""
    w = df.write.mode("errorifexists").format("parquet")
    if partitioned_by:
        w = w.partitionBy(*partitioned_by)
    w.saveAsTable(table)


def cluster_for_partitions(df: DataFrame, partition_cols: list[str], spread_cols: list) -> DataFrame:
    """Hash-distribute rows by the table's partition columns plus ``spread_cols``.

    Each task then writes few partitions, so a partitioned write produces
    roughly one file per (partition, spread value) instead of one per task
    and partition; the spread columns keep a large partition on many tasks.
    """
    return df.repartition(*[F.col(c) for c in partition_cols], *spread_cols)


_REPLACED = "_version_"  # names that begin with an underscore are left out when the table's own folder is listed


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions ``df`` has rows for; others stay as they are.

    The rows go to a new folder beside the table's files.  Only when all of them are written does
    each partition point to its new files, in one catalog change, so a run that stops
    earlier leaves the old rows readable, and ``df`` may read from the table itself.
    Earlier versions of a partition stay on storage for readers that still use them; a
    ``_version_`` folder can go once no partition's location lies in it.
    """
    spark = df.sparkSession
    target = spark.table(table)
    described = [(r["col_name"], r["data_type"]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()]
    names = [name for name, _ in described]
    details = names.index("# Detailed Table Information")
    keys = [name for name in names[names.index("# Partition Information") + 2:details] if name]
    folder = f"{dict(described[details:])['Location'].rstrip('/')}/{unique_name(_REPLACED)}"
    df.select(*target.columns).write.partitionBy(*keys).parquet(folder)
    files = spark.read.schema(target.schema).parquet(folder).inputFiles()  # their paths name the partitions, so no row is read again
    written = {path.rpartition("/")[0].partition(f"/{folder.rpartition('/')[2]}/")[2] for path in files}
    known = {r[0].replace("=null", "=__HIVE_DEFAULT_PARTITION__") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}

    def text(value: str | None) -> str:
        return "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def value_of(part: str) -> str | None:
        value = part.partition("=")[2]
        return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)

    new = []
    for name in map(unquote, sorted(written)):
        spec = f"PARTITION ({', '.join(f'`{k}` = {text(value_of(part))}' for k, part in zip(keys, name.split('/')))})"
        if name in known:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION {text(f'{folder}/{name}')}")
        else:
            new.append(f"{spec} LOCATION {text(f'{folder}/{name}')}")
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")


def stage(df: DataFrame, prefix: str = "stage") -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting its lineage."""
    path = f"{shared_dir(df.sparkSession)}/{unique_name(prefix)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame, prefix: str = "stage", partition_by: tuple[str, ...] = ()):
    """:func:`stage` for the duration of a ``with`` block; the staged copy,
    which this call created, is deleted afterwards.  With ``partition_by``
    later filters on those columns read only the matching folders."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{unique_name(prefix)}"
    w = df.write.partitionBy(*partition_by) if partition_by else df.write
    w.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def clone_empty_partitioned(spark: SparkSession, source: str, target: str, partition_expr: str,
                            partition_col: str = "part_date") -> DataFrame:
    """Create ``target`` with ``source``'s columns plus ``partition_col``, partitioned by it, empty.

    Fails if ``target`` exists.  The ``WHERE false`` filter is folded away by
    the optimizer, so no source data is read.
    """
    spark.sql(
        f"CREATE TABLE {target} USING parquet PARTITIONED BY ({partition_col}) AS "
        f"SELECT *, {partition_expr} AS {partition_col} FROM {source} WHERE false"
    )
    return spark.table(target)
