"""Reading the store's tables and writing the package's own tables.

Readers always pass the declared schema, so a job never infers types from data
and the Parquet scan can prune columns and push filters down.

:class:`TableStore` keeps every table the package writes as a Parquet folder
under one root (by default the session's warehouse folder, which on a cluster is
shared storage) and registers it in the session catalog under its name.
Overwrites are whole-table or per-partition, so a retried write leaves the same
rows, never doubled ones.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from actiscope.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` (``<root>/<name>.parquet``) with its declared schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_stored_columns(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` with the columns that its files have, for jobs that check whatever is there."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only when the session names none (a
    local session) is a folder under the warehouse used instead, and set on the
    context so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name under the checkpoint root, for one run's state."""
    return _join(checkpoint_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


class TableStore:
    """Tables written by the package, kept as Parquet folders under ``root``.

    Tables are registered in ``database``, by default the session's current one. A name
    leads to the store that wrote it last; the files of every store stay its own.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")

    def path(self, name: str) -> str:
        return _join(self.root, name.lower())

    def exists(self, name: str) -> bool:
        """True when the table has been written: it has its commit marker, or a partition.

        Overwriting partitions leaves no marker, and moves them to their place only when all are written.
        """
        if not self.folder_exists(self.path(name)):
            return False
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        return any(f.getPath().getName() == "_SUCCESS" or "=" in f.getPath().getName() for f in files)

    def full_name(self, name: str) -> str:
        """The table's name in the session catalog, with its database."""
        return f"`{self.database or self.spark.catalog.currentDatabase()}`.`{name}`"

    def save(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> None:
        """Write ``df`` as table ``name``.

        With ``partition_by`` the overwrite is dynamic: only the partitions present
        in ``df`` are replaced, so replaying one step of a job replaces that step's
        rows and keeps the others.
        """
        if partition_by:
            (
                df.write.mode(mode)
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_by)
                .parquet(self.path(name))
            )
            return
        df.write.mode(mode).parquet(self.path(name))
        self.register(name, self.path(name), df.schema)

    def register(self, name: str, location: str, schema: T.StructType) -> None:
        """Register an existing Parquet folder (such as one partition) as table ``name``.

        An earlier entry of that name is replaced, unless the catalog manages its files.
        """
        table = self.full_name(name)
        if self.spark.catalog.tableExists(table):
            if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(f"{table} is a table of the catalog's own; choose another name or database")
            self.spark.sql(f"DROP TABLE {table}")
        text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" + (f" COMMENT {text(f.metadata['comment'])}" if "comment" in f.metadata else "")
            for f in schema.fields
        )
        self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION {text(location)}")

    def partition_path(self, name: str, column: str, value: str) -> str:
        return f"{self.path(name)}/{column}={value}"

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table's rows, or no rows of ``schema`` when it was never written."""
        if self.exists(name):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    def folder_exists(self, path: str) -> bool:
        """True when the path exists in its own filesystem, or the session's default one."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return bool(jpath.getFileSystem(conf).exists(jpath))


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """Where a job keeps what it has done with a source folder, the same in every session."""
    mark = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark).path(f"_jobs/{job}-{mark}")
