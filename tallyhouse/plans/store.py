"""A writable warehouse folder whose tables are versioned Parquet datasets.

Each table is ``<root>/<table>.parquet/version=<n>/``; readers see only the
highest version.  Appends add part files to the current version, and emptying
a table starts a new, empty version, so no load, reset or rebuild ever deletes
a file.  A version can also be laid over an earlier one: it then replaces whole
months, which its notes name, and leaves the others where they are.  The fact is partitioned by ``sale_month`` inside a version, so a date
range reads only the months it touches, and rows are clustered by date within
files so Parquet statistics skip the rest.

A store can also extend tables that lie elsewhere: they are read in place and
never written, and the store's own folder holds only what is added.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.calendar import month_start
from tallyhouse.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from tallyhouse.sources.tables import LineKeys, Warehouse, read_table

VERSION_PREFIX = "version="
# The version that adds to the tables a store extends; later ones stand for themselves.
EXTENDING_VERSION = 1


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running writing jobs")
    return d.rstrip("/")


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint folder."""
    return f"{scratch_root(spark)}/tallyhouse-{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path for it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _version_folders(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers under a versioned dataset folder, and whether their first write finished."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return {}
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                version = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            out[version] = fs.exists(done(status.getPath(), "_SUCCESS"))
    return out


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a dataset that readers may see: those whose write finished."""
    return sorted(v for v, finished in _version_folders(spark, path).items() if finished)


def next_version(spark: SparkSession, path: str) -> int:
    """A number no write has used, so what a stopped write left behind never joins new rows."""
    return max(_version_folders(spark, path), default=0) + 1


def open_version(spark: SparkSession, path: str) -> int:
    """The version to append to: the last finished one, else a new one."""
    versions = list_versions(spark, path)
    return versions[-1] if versions else next_version(spark, path)


def _storage_schema(name: str) -> T.StructType:
    schema = TABLE_SCHEMAS[name]
    fields = list(schema.fields)
    if name == "fact_sales_line":
        fields.append(T.StructField("sale_month", T.DateType()))
    return T.StructType(fields + [T.StructField("version", T.IntegerType())])


def write_version(df: DataFrame, path: str, version: int, partition_by: list[str] | None = None):
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{VERSION_PREFIX}{version}")


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest version of a versioned dataset."""
    versions = list_versions(spark, path)
    current = versions[-1] if versions else 0
    full = T.StructType(list(schema.fields) + [T.StructField("version", T.IntegerType())])
    df = spark.read.schema(full).parquet(path)
    return df.where(F.col("version") == F.lit(current)).drop("version")


KEY_BUCKETS = 64
KEY_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row_number", T.IntegerType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def name_bucket(source_file: Column) -> Column:
    """The partition of the key table that holds a workbook's lines."""
    return F.pmod(F.xxhash64(source_file), F.lit(KEY_BUCKETS)).cast("int")


def notes(spark: SparkSession, version_folder: str, kind: str) -> list[str]:
    """What the empty files ``_<kind>-...`` in a version's folder say; readers of the data skip them."""
    fs, folder = file_system(spark, version_folder)
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    return [n.removeprefix(f"_{kind}-") for n in names if n.startswith(f"_{kind}-")]


def add_note(spark: SparkSession, version_folder: str, note: str):
    fs, path = file_system(spark, f"{version_folder}/_{note}")
    fs.create(path, True).close()
    return fs, path


class KeyTable:
    """The source keys of all lines of the fact, partitioned by a hash of the workbook name.

    With it, a load looks for its lines in the partitions of its workbooks, not
    in the whole fact.  Empty files beside the keys note which version of the
    fact they cover (``_fact-N``), the largest line id (``_last-N``) and appends
    under way (``_open-...``).  An append that was cut short leaves its note
    behind, so that keys and fact can't be told to agree; the next load then
    reads all keys from the fact once more.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/loaded_keys.parquet"

    def _folder(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version}"

    def _notes(self, kind: str) -> list[str]:
        versions = list_versions(self.spark, self.path)
        return notes(self.spark, self._folder(versions[-1]), kind) if versions else []

    def exists(self) -> bool:
        return bool(list_versions(self.spark, self.path))

    def covers(self, fact_version: int) -> bool:
        """Whether the keys are those of a version of the fact, with no append cut short."""
        return self._notes("fact") == [str(fact_version)] and not self._notes("open")

    def _append(self, lines: DataFrame, version: int) -> None:
        last = lines.agg(F.max("line_id")).first()[0] or 0
        keys = lines.select(
            *(F.col(f.name).cast(f.dataType) for f in KEY_SCHEMA.fields[:-1]),
            name_bucket(F.col("source_file")).alias("bucket"))
        write_version(keys.repartition("bucket"), self.path, version, ["bucket"])
        add_note(self.spark, self._folder(version), f"last-{last}")

    def rebuild(self, fact: DataFrame, fact_version: int) -> None:
        """Store the keys of all given lines anew."""
        version = next_version(self.spark, self.path)
        self._append(fact, version)
        add_note(self.spark, self._folder(version), f"fact-{fact_version}")

    @contextmanager
    def appending(self, lines: DataFrame) -> Iterator[None]:
        """Add the keys of lines that the enclosed block writes to the fact."""
        version = open_version(self.spark, self.path)
        fs, note = add_note(self.spark, self._folder(version), f"open-{uuid.uuid4().hex}")
        self._append(lines, version)
        yield
        fs.delete(note, False)

    def read(self) -> LineKeys:
        return LineKeys(read_latest(self.spark, self.path, KEY_SCHEMA), name_bucket,
                        max(int(n) for n in self._notes("last")))


class WarehouseStore:
    """The fact and dimension tables of one warehouse folder, readable and appendable.

    ``extends`` names a folder of given tables.  Until a table is emptied or
    replaced, its rows are those of the given table and those appended here.
    """

    def __init__(self, spark: SparkSession, root: str, extends: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.extends = extends
        self.keys = KeyTable(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def layers(self, name: str) -> list[tuple[int, set[str]]]:
        """The versions that hold a table's rows, newest first, each with the months it no longer counts for."""
        versions = list_versions(self.spark, self.path(name))
        out, replaced, version = [], set(), versions[-1] if versions else None
        while version is not None:
            out.append((version, set(replaced)))
            folder = f"{self.path(name)}/{VERSION_PREFIX}{version}"
            replaced |= {n.partition("_")[0] for n in notes(self.spark, folder, "month")}
            version = next(map(int, notes(self.spark, folder, "over")), None)
        return out

    def current_version(self, name: str) -> int:
        """Changes when a table is emptied or replaced, not when its rows are only stored anew."""
        return self.layers(name)[-1][0] if list_versions(self.spark, self.path(name)) else 0

    def exists(self) -> bool:
        return all(self.current_version(t) > 0 for t in WAREHOUSE_TABLES)

    def create(self) -> "WarehouseStore":
        """Create every table that is absent, empty and typed; existing tables are untouched."""
        for name in WAREHOUSE_TABLES:
            if self.current_version(name) == 0:
                self._start_version(name, EXTENDING_VERSION if self.extends
                                    else next_version(self.spark, self.path(name)))
        return self

    def _start_version(self, name: str, version: int) -> None:
        schema = _storage_schema(name)
        data = [f for f in schema.fields if f.name not in ("version", "sale_month")]
        empty = self.spark.createDataFrame([], T.StructType(data))
        if name == "fact_sales_line":
            empty = empty.withColumn("sale_month", F.lit(None).cast("date"))
        write_version(empty, self.path(name), version,
                      ["sale_month"] if name == "fact_sales_line" else None)

    def appended(self, name: str) -> DataFrame:
        """A table's rows that lie in the store's own folder, without those it extends."""
        df = self.spark.read.schema(_storage_schema(name)).parquet(self.path(name))
        counted = F.lit(False)
        for version, replaced in self.layers(name):
            own = F.col("version") == version
            if replaced:
                own &= ~F.coalesce(F.col("sale_month").cast("string").isin(sorted(replaced)), F.lit(False))
            counted |= own
        return df.where(counted).drop("version")

    def read(self, name: str) -> DataFrame:
        df = self.appended(name)
        if self.extends and self.current_version(name) == EXTENDING_VERSION:
            given = read_table(self.spark, self.extends, name)
            if name == "fact_sales_line" and "sale_month" not in given.columns:
                given = given.withColumn("sale_month", month_start("sale_date"))
            df = given.unionByName(df)
        return df

    def snapshot(self) -> Warehouse:
        return Warehouse(
            fact=self.read("fact_sales_line"),
            dim_product=self.read("dim_product"),
            dim_seller=self.read("dim_seller"),
            dim_shipping_company=self.read("dim_shipping_company"),
        )

    def index_keys(self) -> "WarehouseStore":
        """Keep a table of loaded keys from now on, so that loads no longer read the whole fact.

        Worth its one pass over the fact where more than one load follows.
        """
        version = self.current_version("fact_sales_line")
        if not self.keys.covers(version):
            self.keys.rebuild(self.read("fact_sales_line"), version)
        return self

    def load_snapshot(self) -> Warehouse:
        """The tables as a load needs them: with the loaded keys, where the store keeps them."""
        if not self.keys.exists():
            return self.snapshot()
        self.index_keys()
        return replace(self.snapshot(), keys=self.keys.read())

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows (with the table's columns) to the current version."""
        version = open_version(self.spark, self.path(name))
        if name == "fact_sales_line" and self.keys.covers(self.current_version(name)):
            with self.keys.appending(df):
                self._write(name, df, version)
        else:
            self._write(name, df, version)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make rows the table's whole content; readers see the old one until they are written."""
        self._write(name, df, next_version(self.spark, self.path(name)))

    def _write(self, name: str, df: DataFrame, version: int) -> None:
        cols = [F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields]
        if name == "fact_sales_line":
            out = (
                df.select(*cols)
                .withColumn("sale_month", month_start("sale_date"))
                .repartitionByRange("sale_date", "line_id")
                .sortWithinPartitions("sale_date", "line_id")
            )
            write_version(out, self.path(name), version, ["sale_month"])
        else:
            write_version(df.select(*cols), self.path(name), version)

    def truncate(self, name: str) -> None:
        """Empty a table by starting a new empty version; its schema is unchanged."""
        self._start_version(name, next_version(self.spark, self.path(name)))

    def row_count(self, name: str) -> int:
        return self.read(name).count()

    @classmethod
    def copy_of(cls, spark: SparkSession, source_folder: str, root: str) -> "WarehouseStore":
        """A new warehouse at ``root`` holding the rows of the tables under ``source_folder``."""
        store = cls(spark, root).create()
        for name in WAREHOUSE_TABLES:
            store.append(name, read_table(spark, source_folder, name))
        return store


def materialize(df: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a frame as a Parquet table under the checkpoint folder and read it back.

    This cuts the frame's lineage (later writes to the warehouse cannot change
    it, and a lost executor re-reads the table instead of re-running the plan)
    and is much cheaper than an RDD checkpoint: columnar, compressed, and
    readable with column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, label)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
