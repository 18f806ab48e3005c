"""Input catalog: the HR, absence, claim, roster and outbox tables of one data root.

A root is a folder holding one Parquet dataset per table (``<root>/<name>.parquet``).
Every query takes ``(spark, root)`` and reads only the columns it uses; Catalyst prunes
the scan to those columns and pushes the query's filters into the Parquet reader.

``Tables.of`` also accepts an existing :class:`Tables`, so callers can hand in frames they
built themselves (tests, JDBC reads, or the output of an earlier step).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sites",
    "posts",
    "function_groups",
    "periods",
    "people",
    "jobs",
    "assignments",
    "leaves",
    "annulments",
    "absences",
    "monthly_claims",
    "roster",
    "election_options",
    "payroll_outbox",
    "payroll_answers",
    "hr_records",
)


class Tables:
    """Lazily opened DataFrames, one per table name."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    @classmethod
    def of(cls, spark: SparkSession, root: "str | Tables") -> "Tables":
        if isinstance(root, Tables):
            return root
        return cls(spark, str(root).rstrip("/"))

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, frames)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str],
                  names: Mapping[str, str] | None = None,
                  partitioning: Mapping[str, tuple[str, int, int, int]] | None = None
                  ) -> "Tables":
        """Tables read over JDBC (the HR and payroll databases).

        ``names`` maps a table name to the database table or view it reads (default: the
        same name). ``partitioning`` maps large tables to ``(column, lower, upper,
        partitions)`` so Spark reads them with that many parallel range queries; filters
        and column selections of a job are pushed into each query. Callers pass their own
        driver and credentials in ``properties``.
        """
        def load(name: str) -> DataFrame:
            table = (names or {}).get(name, name)
            part = (partitioning or {}).get(name)
            if part:
                column, lower, upper, count = part
                return spark.read.jdbc(url, table, column=column, lowerBound=lower,
                                       upperBound=upper, numPartitions=count,
                                       properties=dict(properties))
            return spark.read.jdbc(url, table, properties=dict(properties))

        return cls(spark, None, loader=load)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy of this catalog with some tables replaced, e.g. by a table's next state."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged, self._loader)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is not None:
                self._frames[name] = self._loader(name)
            elif self.root is None:
                raise KeyError(f"table {name!r} was not supplied")
            else:
                self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path (on any Hadoop file system) is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 schema=None) -> DataFrame:
    """A Parquet table as a file stream: a table folder, or a single Parquet file streamed
    from its folder with a file-name filter. The schema defaults to the table's current one
    (pass it when the folder may still be empty)."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None while nothing has been written to it. Other errors stop the job."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
