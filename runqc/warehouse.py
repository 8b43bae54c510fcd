"""The warehouse: named tables stored as Parquet datasets under one folder.

A table ``name`` lives at ``<path>/<name>.parquet`` (a file or a folder of
part files).  A warehouse may sit on top of a read-only *base* folder laid out
the same way: reads see the base rows followed by the rows appended here, and
appends only ever add part files to this warehouse's own folder.  This is how
a load runs against a published snapshot without copying its fact tables.

A table can also be replaced as a whole, as quarantines and saved reports are.
Each replacement is a new folder ``<name>.v<number>.parquet``; readers take the
highest one that is complete, so an interrupted replacement changes nothing, and
no files are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runqc.schema import TABLES
from runqc.session import PARQUET_CODEC

# Largest dimension, in rows, that a join may broadcast.  Dimensions above it
# fall back to a shuffle join chosen by the optimizer.
BROADCAST_MAX_ROWS = 200_000

# Largest stored size, in bytes, of a dimension table broadcast without
# counting its rows (read from file metadata, no Spark job).
BROADCAST_MAX_FILE_BYTES = 32 * 1024 * 1024


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from file-system metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(conf).getContentSummary(p).getLength())


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap on the small
    dimensions it is meant for; a larger side is left to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


class Warehouse:
    """Named tables under ``path``, optionally layered over a read-only ``base``."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base.rstrip("/") if base else None
        # Small lookups of a fixed snapshot; a warehouse that sees appends keeps none.
        self.lookups: dict | None = None
        self._small: dict[str, DataFrame] = {}
        self._fits: dict[str, bool] = {}

    # -- locations -----------------------------------------------------------
    def _version(self, name: str, complete: bool = True) -> int:
        """Number of the table's last replacement, 0 if it has none."""
        done = "/_SUCCESS" if complete else ""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}.v*.parquet{done}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        folders = [str(status.getPath()).removesuffix(done) for status in found]
        return max((int(folder.removesuffix(".parquet").rpartition(".v")[2]) for folder in folders), default=0)

    def own_location(self, name: str) -> str:
        version = self._version(name)
        return f"{self.path}/{name}.v{version}.parquet" if version else f"{self.path}/{name}.parquet"

    def locations(self, name: str) -> list[str]:
        if self._version(name):
            return [self.own_location(name)]
        found = []
        if self.base and path_exists(self.spark, f"{self.base}/{name}.parquet"):
            found.append(f"{self.base}/{name}.parquet")
        if self.base != self.path and path_exists(self.spark, self.own_location(name)):
            found.append(self.own_location(name))
        return found

    def exists(self, name: str) -> bool:
        return bool(self.locations(name))

    # -- reads ---------------------------------------------------------------
    def stored(self, name: str) -> DataFrame:
        """All rows of a table with every stored column, also those that its spec lacks."""
        locs = self.locations(name)
        if not locs:
            raise FileNotFoundError(f"table {name!r} is not in the warehouse at {self.path}")
        return self.spark.read.parquet(*locs)

    def table(self, name: str) -> DataFrame:
        """All rows of a table, base rows first; an unknown or absent table raises."""
        df = self.stored(name)
        spec = TABLES.get(name)
        if spec is not None and set(spec.columns) <= set(df.columns):
            df = df.select(*spec.columns)
        return df

    def dim(self, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """A dimension table, marked for broadcast once its size is checked.

        Small stored files are broadcast on their metadata alone; larger ones
        have their rows counted, and beyond ``max_rows`` the join is left to
        the optimizer.
        """
        if name not in self._small:
            size = sum(stored_bytes(self.spark, loc) for loc in self.locations(name))
            table = self.table(name)
            if size <= BROADCAST_MAX_FILE_BYTES:
                self._small[name] = F.broadcast(table)
                self._fits[name] = True
            else:
                self._small[name] = broadcast_if_small(table, max_rows)
                self._fits[name] = self._small[name] is not table
        return self._small[name]

    def dim_distinct(self, name: str, *cols) -> DataFrame:
        """Distinct values of some columns of a dimension, broadcast when the dimension is."""
        keys = self.dim(name).select(*cols).distinct()
        return F.broadcast(keys) if self._fits.get(name) else keys

    def pinned(self) -> "Warehouse":
        """A view of this warehouse whose tables are listed once and then reused.

        Spark fixes a Parquet table's file list when the DataFrame is created,
        so every report built from a pinned warehouse reads the same snapshot,
        even while loads append to the tables.
        """
        return _PinnedWarehouse(self.spark, self.path, self.base)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    # -- writes --------------------------------------------------------------
    def append(self, name: str, df: DataFrame, keep_more: bool = False) -> None:
        """Add rows to a table; existing part files are never touched.

        Columns that the table's spec lacks are dropped unless ``keep_more``.
        """
        spec = TABLES.get(name)
        if spec is not None:
            more = [c for c in df.columns if c not in spec.columns] if keep_more else []
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], *more)
        df.write.mode("append").parquet(self.own_location(name), compression=PARQUET_CODEC)
        self._small.pop(name, None)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the table's only rows; it may be computed from the rows that it replaces."""
        df.write.parquet(f"{self.path}/{name}.v{self._version(name, complete=False) + 1}.parquet", compression=PARQUET_CODEC)
        self._small.pop(name, None)

    def create(self, name: str, df: DataFrame, keep_more: bool = False) -> None:
        """Create a table that does not exist yet (refuses to overwrite)."""
        if self.exists(name):
            raise FileExistsError(f"table {name!r} already exists")
        self.append(name, df, keep_more)

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], TABLES[name].schema)


class _PinnedWarehouse(Warehouse):
    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        super().__init__(spark, path, base)
        self._tables: dict[str, DataFrame] = {}
        self.lookups = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = super().table(name)
        return self._tables[name]

    def replace(self, name: str, df: DataFrame) -> None:
        super().replace(name, df)
        self._tables.pop(name, None)
