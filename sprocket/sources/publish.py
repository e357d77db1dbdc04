"""Publishing stored tables so that readers never see a partial write.

Every publish writes the rows to a fresh version folder and only then
appends one row to the warehouse's version log (``_published``). A reader
resolves a table through the log, so it sees either the previous complete
version or the new one, never a folder that is still being written. A build
that stops part way leaves an unreferenced version folder that no reader
ever resolves; rerunning the build publishes new complete versions.

A table version is a list of segment folders. Most tables have one segment;
the sales fact has one per annual source table, so a newly arrived year is
added by writing only its segment and logging a new version that lists the
old segments plus the new one. Re-adding a segment replaces it, so the same
table added twice does not double its lines.

The log is tiny (one row per publish) and is read with Spark like any other
table; the writer never deletes anything.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

_LOG = "_published"

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("segments", T.ArrayType(T.StringType()), False),
    T.StructField("paths", T.ArrayType(T.StringType()), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("description", T.StringType(), True),
    T.StructField("build_id", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), False),
])


def new_version_id() -> str:
    """Sortable, unique version id: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate and published data.

    This is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local session may go without one; it uses the SQL warehouse folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    base = conf_dir or ctx_dir
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the shared folder."""
    return f"{shared_folder(spark)}/sprocket-{purpose}-{new_version_id()}"


@dataclass(frozen=True)
class TableVersion:
    table_name: str
    version: str
    segments: tuple[str, ...]
    paths: tuple[str, ...]
    row_count: int
    description: str | None


class Warehouse:
    """Published tables under one root folder, resolved through a version log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # reading ---------------------------------------------------------------
    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/{_LOG}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def current(self, table_name: str) -> TableVersion | None:
        latest = (
            self.log().where(F.col("table_name") == table_name)
            .orderBy(F.col("version").desc()).limit(1).collect()
        )
        if not latest:
            return None
        r = latest[0]
        return TableVersion(r.table_name, r.version, tuple(r.segments), tuple(r.paths),
                            r.row_count, r.description)

    def current_versions(self) -> DataFrame:
        """One row per published table: its latest version and row count."""
        log = self.log()
        latest = log.groupBy("table_name").agg(F.max("version").alias("version"))
        return log.join(latest, ["table_name", "version"]).select(
            "table_name", "version", "row_count", "description")

    def read(self, table_name: str) -> DataFrame:
        v = self.current(table_name)
        if v is None:
            raise KeyError(f"table {table_name!r} has not been published under {self.root}")
        return self.spark.read.parquet(*v.paths)

    def description(self, table_name: str) -> str | None:
        v = self.current(table_name)
        return None if v is None else v.description

    # writing ---------------------------------------------------------------
    def _write_segment(self, df: DataFrame, table_name: str, version: str, segment: str) -> str:
        path = f"{self.root}/{table_name}/v={version}/segment={segment}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def _commit(self, table_name: str, version: str, segments, paths, description, build_id) -> TableVersion:
        rows = self.spark.read.parquet(*paths).count()  # answered from Parquet footers
        record = self.spark.createDataFrame(
            [(table_name, version, list(segments), list(paths), rows, description, build_id)],
            "table_name string, version string, segments array<string>, paths array<string>, "
            "row_count bigint, description string, build_id string",
        ).withColumn("published_at", F.current_timestamp())
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/{_LOG}")
        return TableVersion(table_name, version, tuple(segments), tuple(paths), rows, description)

    def publish(self, table_name: str, df: DataFrame, description: str | None = None,
                build_id: str | None = None) -> TableVersion:
        """Replace a table in full with ``df``."""
        return self.publish_segments(table_name, {"all": df}, description, build_id)

    def publish_segments(self, table_name: str, segments: dict[str, DataFrame],
                         description: str | None = None, build_id: str | None = None) -> TableVersion:
        """Replace a table in full with the union of the given segments."""
        version = new_version_id()
        paths = [self._write_segment(df, table_name, version, seg) for seg, df in segments.items()]
        return self._commit(table_name, version, list(segments), paths, description, build_id)

    def publish_by(self, table_name: str, df: DataFrame, segment: Column, description: str | None = None,
                   build_id: str | None = None) -> TableVersion:
        """Replace a table in full, with one segment per value of ``segment``, all written by one job.

        ``segment`` is text of letters, digits and dashes and never NULL. Any
        of the segments can later be replaced alone with ``put_segment``.
        """
        version = new_version_id()
        root = f"{self.root}/{table_name}/v={version}"
        df.withColumn("segment", segment).write.partitionBy("segment").parquet(root)
        found = self.spark.read.schema("segment string").parquet(root).distinct().orderBy("segment").collect()
        if not found:
            return self.publish(table_name, df, description, build_id)
        names = [r.segment for r in found]
        return self._commit(table_name, version, names, [f"{root}/segment={n}" for n in names], description, build_id)

    def put_segment(self, table_name: str, segment: str, df: DataFrame,
                    build_id: str | None = None) -> TableVersion:
        """Add a segment to the current version, replacing one of the same name."""
        current = self.current(table_name)
        version = new_version_id()
        path = self._write_segment(df, table_name, version, segment)
        kept = [] if current is None else [
            (s, p) for s, p in zip(current.segments, current.paths) if s != segment]
        segs = [s for s, _ in kept] + [segment]
        paths = [p for _, p in kept] + [path]
        desc = None if current is None else current.description
        return self._commit(table_name, version, segs, paths, desc, build_id)


def materialize_table(df: DataFrame, name: str, location: str, description: str | None = None) -> TableVersion:
    """Store a relation as a published table under ``location``, replacing it in full."""
    return Warehouse(df.sparkSession, location).publish(name, df, description=description)


def model_scan(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the current version of a published table."""
    return Warehouse(spark, location).read(name)
