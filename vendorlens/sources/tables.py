"""Catalog tables: create once, add a column, backfill, overwrite.

These are the table steps of the embedding and screening stages, written
against Spark's catalog so they run on any table format the session
supports (Parquet by default).

* :func:`create_if_absent` writes a query's rows only when the name is free;
* :func:`add_column` adds a nullable column once and is a no-op afterwards;
* :func:`swap_in` replaces a table's rows by one catalog change;
* :func:`merge_by_key` replaces rows by key, rewriting only the parts they lie in;
* :func:`drop_old_versions` cleans up after replacements;
* :func:`overwrite_table` replaces both data and schema.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.session import materialize

DEFAULT_FORMAT = "parquet"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def create_if_absent(spark: SparkSession, name: str, rows: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Create ``name`` from ``rows`` unless a table of that name exists.

    An existing table is left untouched, whatever its rows or schema; the
    table's contents after the step are returned.
    """
    if not table_exists(spark, name):
        rows.write.format(fmt).mode("ignore").saveAsTable(name)
    return spark.table(name)


def add_column(spark: SparkSession, name: str, column: str = "embedding_output",
               data_type: str | T.DataType = "array<double>") -> DataFrame:
    """Add a nullable column to ``name`` in place; existing rows read NULL.

    Running it again with the same type changes nothing. A column of the
    same name with another type is an error.
    """
    wanted = T._parse_datatype_string(data_type) if isinstance(data_type, str) else data_type
    current = {f.name: f.dataType for f in spark.table(name).schema.fields}
    if column in current:
        if current[column] != wanted:
            raise ValueError(f"{name}.{column} exists as {current[column].simpleString()},"
                             f" not {wanted.simpleString()}")
        return spark.table(name)
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{column}` {wanted.simpleString()})")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def overwrite_table(rows: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Save ``rows`` as ``name``, replacing the previous data and schema.

    ``rows`` may read the table it replaces: it is materialised first, so
    the write never reads files it is deleting.
    """
    spark = rows.sparkSession
    if table_exists(spark, name):
        rows = materialize(rows)
    (rows.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
     .saveAsTable(name))
    spark.catalog.refreshTable(name)
    return spark.table(name)


def swap_in(spark: SparkSession, name: str, rows: DataFrame, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Replace the rows of ``name`` by ``rows``, which has the same columns.

    The new rows are written completely as a table of their own, a version,
    before one catalog change points ``name`` at its files. A run stopped at
    any step leaves the old rows or the new ones under ``name``, never none,
    and ``rows`` may read ``name`` itself.

    Frames made before the change still read the version before. Versions older
    than that are dropped if this run wrote them; others stay in the catalog as
    ``<name>__version_<id>``. ``name`` reads the files of one of them, so never drop
    them by hand: :func:`drop_old_versions` spares the one in use.

    A partitioned table is refused, since its partitions keep their own locations.
    """
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        raise ValueError(f"{name} is partitioned; replace its rows with merge_by_key or overwrite_table")
    columns = spark.table(name).dtypes
    if columns != rows.dtypes:
        raise ValueError(f"the new rows of {name} must have its columns")
    version = f"{name}__version_{uuid.uuid4().hex[:8]}"
    rows.write.format(fmt).mode("errorifexists").saveAsTable(version)
    point_at(spark, name, version)
    written = _versions.setdefault((spark.sparkContext.applicationId, name), [])
    written.append(version)
    while len(written) > 2:
        spark.sql(f"DROP TABLE IF EXISTS {written.pop(0)}")
    return spark.table(name)


# Versions that this process wrote, by application and table, oldest first.
_versions: dict[tuple[str, str], list[str]] = {}


def location(spark: SparkSession, name: str) -> str:
    """Where the files of a table lie."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def point_at(spark: SparkSession, name: str, version: str) -> None:
    """Let ``name`` read the files of ``version``."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {_quoted(location(spark, version))}")
    spark.catalog.refreshTable(name)


def drop_old_versions(spark: SparkSession, name: str) -> list[str]:
    """Drop the versions of ``name`` that earlier runs of :func:`swap_in` left, but
    for the one whose files it reads. Returns the names dropped.

    Call it when no other job reads or replaces the table.
    """
    database, table = name.rsplit(".", 1) if "." in name else (spark.catalog.currentDatabase(), name)
    live = location(spark, name)
    found = [f"{database}.{t.name}" for t in spark.catalog.listTables(database)
             if not t.isTemporary and t.name.startswith(f"{table}__version_".lower())]
    old = [version for version in found if location(spark, version) != live]
    for version in old:
        spark.sql(f"DROP TABLE {version}")
    return old


# Parts of a table that merge_by_key fills, and the column that names a row's part.
PARTS = 64
PART = "_part"


def read_merged(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a table that :func:`merge_by_key` keeps, without their part."""
    return spark.table(name).drop(PART)


def merge_by_key(name: str, rows: DataFrame, keys: list[str], parts: int = PARTS,
                 distinct_keys: DataFrame | None = None) -> None:
    """Replace the rows of ``name`` that have a key of ``rows`` by those of ``rows``;
    a null key matches a null key.

    The table is created when it is missing, partitioned by a hash of the key into
    ``parts`` parts. A later call reads and rewrites only the parts that its keys fall
    in. Each part's new files are complete before the catalog points at them, so a
    stopped call leaves every part as it was or as it should be, and a second call
    with the same rows finishes the work.

    Where many rows share a key, a caller that has the ``distinct_keys`` of ``rows`` at
    hand passes them: stored rows are then compared with those few, not with all rows.
    """
    spark = rows.sparkSession
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    rows = materialize(rows.withColumn(PART, part))
    if not table_exists(spark, name):
        rows.repartition(PART).write.format(DEFAULT_FORMAT).partitionBy(PART).saveAsTable(name)
        return
    touched = [r[PART] for r in rows.select(PART).distinct().collect()]  # at most ``parts``
    if not touched:
        return
    current = spark.table(name).where(F.col(PART).isin(touched))
    gone = (rows if distinct_keys is None else distinct_keys.withColumn(PART, part)).select(PART, *keys)
    same = [current[k].eqNullSafe(gone[k]) for k in [PART, *keys]]
    merged = current.join(gone, functools.reduce(Column.__and__, same), "left_anti").unionByName(rows)
    folder = f"{location(spark, name)}/merged_{uuid.uuid4().hex}"
    merged.repartition(PART).write.format(DEFAULT_FORMAT).partitionBy(PART).save(folder)
    for part in touched:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({PART} = {part})")
        spark.sql(f"ALTER TABLE {name} PARTITION ({PART} = {part}) SET LOCATION {_quoted(f'{folder}/{PART}={part}')}")
    spark.catalog.refreshTable(name)
