"""Reading and writing stored tables.

Raw feeds are Parquet tables with one text column per CSV field.  They are
read with a declared all-text schema, never inferred, so a column that is
missing or mistyped fails the read instead of shifting the data.
"""

from __future__ import annotations

import os
import threading
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from larder.plans.feeds import Feed


# Folder of a database that records what was published there, and when.
PUBLICATIONS = "publications"
PUBLICATION_SCHEMA = "name string, location string, statement string, published_at bigint"

# Held while tables of the session's catalog are created or switched, as jobs may run side by side.
_catalog = threading.RLock()

# Folders that this run published for each table, oldest first.
_published: dict[str, list[str]] = {}


def text_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A stored Parquet table, read lazily; filters and projections push down."""
    return spark.read.parquet(table_path(source_dir, table))


def read_bronze(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """One raw feed with its declared all-text schema, in feed column order."""
    return spark.read.schema(text_schema(feed.columns)).parquet(table_path(source_dir, feed.bronze_table))


def _folder(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri


def _files(spark: SparkSession, path: str):
    """A path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def add_note(rows: DataFrame, folder: str, kind: str = "parquet") -> None:
    """Add a few rows to a log that several runs may write at the same time.

    Each note gets a folder of its own: whenever a write to a folder ends, Spark
    removes the temporary files of all others there, which would fail them.
    """
    rows.coalesce(1).write.format(kind).save(f"{folder}/{uuid.uuid4().hex}")


def read_notes(spark: SparkSession, folder: str, schema: str, kind: str = "parquet") -> DataFrame:
    """All rows that ``add_note`` put into a log; none if there is no log yet."""
    path, files = _files(spark, folder)
    if not files.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).load(folder, kind, recursiveFileLookup=True)


def _record(spark: SparkSession, database: str, entries: list[tuple[str, str | None, str | None]]) -> None:
    """Note published tables (name, location) and views (name, statement)."""
    now = time.time_ns()
    add_note(spark.createDataFrame([(*entry, now) for entry in entries], PUBLICATION_SCHEMA),
             f"{_folder(spark, database)}/{PUBLICATIONS}", "json")


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create a database if need be, with what earlier sessions published there.

    A session without a lasting catalog starts empty; it finds the current tables
    and views in the database's record of publications.
    """
    with _catalog:
        if spark.catalog.databaseExists(name):
            return
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        latest = (read_notes(spark, f"{_folder(spark, name)}/{PUBLICATIONS}", PUBLICATION_SCHEMA, "json").groupBy("name")
                  .agg(F.max_by(F.struct("location", "statement"), "published_at").alias("last")).select("name", "last.*").collect())
        for table in latest:
            if table.location:
                _attach(spark, name, table.name, table.location)
        for view in latest:
            if view.statement:
                spark.sql(view.statement)


def _attach(spark: SparkSession, database: str, name: str, location: str, schema: StructType | None = None) -> None:
    """Point a table at a folder: in one step, unless the table is new or its columns changed."""
    table = f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        if schema is not None and spark.table(table).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


@dataclass(frozen=True)
class StagedTable:
    """Rows written for a table that still shows its earlier contents."""
    spark: SparkSession
    database: str
    name: str
    location: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location)


def stage_table(df: DataFrame, database: str, name: str) -> StagedTable:
    """Write the rows of ``df`` to a new folder, to be checked and then published."""
    spark = df.sparkSession
    ensure_database(spark, database)
    location = f"{_folder(spark, database)}/{name}-version-{time.time_ns()}"
    df.write.parquet(location)
    return StagedTable(spark, database, name, location, df.schema)


def _remove(spark: SparkSession, location: str) -> None:
    path, files = _files(spark, location)
    files.delete(path, True)


def publish_tables(staged: list[StagedTable]) -> None:
    """Switch tables of one database to their staged rows.

    Readers that started before keep the version they read: of the folders that
    this run published, the current and the previous one stay.  Those of earlier runs
    are never removed.
    """
    spark, database = staged[0].spark, staged[0].database
    _record(spark, database, [(t.name, t.location, None) for t in staged])
    with _catalog:
        for table in staged:
            _attach(spark, database, table.name, table.location, table.schema)
            versions = _published.setdefault(f"{_folder(spark, database)}/{table.name}", [])
            versions.append(table.location)
            while len(versions) > 2:
                _remove(spark, versions.pop(0))


def discard_tables(staged: list[StagedTable]) -> None:
    """Remove the rows of staged tables that will not be published."""
    for table in staged:
        _remove(table.spark, table.location)


def current_version(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows that a published table holds now, also after it moves on to its next version."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{name}`").where(F.col("col_name") == "Location").first()
    return spark.read.schema(spark.table(f"`{database}`.`{name}`").schema).parquet(details.data_type)


def replace_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Write ``df`` as ``database.name``, replacing any earlier contents.

    The table moves to the new rows only when all are written, so a failed write
    leaves it as it was.  Returns the stored table, so later steps read what was
    written rather than recomputing it.
    """
    publish_tables([stage_table(df, database, name)])
    return df.sparkSession.table(f"`{database}`.`{name}`")


def replace_view(spark: SparkSession, database: str, name: str, select: str) -> DataFrame:
    """Publish a lasting view of stored tables; ``select`` names them with their database."""
    ensure_database(spark, database)
    statement = f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {select}"
    spark.sql(statement)
    _record(spark, database, [(name, None, statement)])
    return spark.table(f"`{database}`.`{name}`")


def insert_select(df: DataFrame, table: str, columns: list[str] | None = None) -> None:
    """Insert a query result into an existing table, coercing to its declared types.

    With ``columns``, values bind by name to those table columns (others get
    NULL); without, they bind by position.
    """
    spark = df.sparkSession
    target = spark.table(table)
    fields = target.schema.fields
    if columns is None:
        if len(df.columns) != len(fields):
            raise ValueError(f"{table} has {len(fields)} columns, the query {len(df.columns)}")
        values = [df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)]
    else:
        by_name = dict(zip(columns, df.columns))
        values = [(df[by_name[f.name]] if f.name in by_name else F.lit(None)).cast(f.dataType).alias(f.name)
                  for f in fields]
    df.select(*values).write.insertInto(table)
