"""Partitioned aggregate tables on shared storage.

A :class:`Table` is a path-based file table with one partition column, key
columns and one measure, in any file format Spark can write. Its schema is
declared, never inferred, so partition values such as ``007`` stay strings and
an empty or missing directory reads as zero rows.

Writes replace whole partitions through Spark's dynamic partition overwrite:
only partitions present in the written rows are replaced, others keep their
files, and writing no rows changes nothing. A static overwrite would clear the
whole table first, so :func:`replace_partitions` always sets the dynamic mode
after any user option.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LEAST_TASK_SIZE = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    parsed = T.DataType.fromDDL(schema)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"a table schema must be a struct, got {schema!r}")
    return parsed


@dataclass(frozen=True)
class Table:
    """Where a partitioned aggregate table lives and what its columns mean.

    ``combine`` merges partial values of the measure; it must be associative
    and commutative (``F.sum``, ``F.min``, ``F.max``), since it sees partial
    results. ``count`` or ``avg`` would give wrong answers.
    """

    path: str
    schema: T.StructType | str
    partition: str
    keys: tuple[str, ...]
    measure: str
    format: str = "parquet"
    combine: Callable[[str], Column] = F.sum
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        struct = _as_struct(self.schema)
        object.__setattr__(self, "schema", struct)
        object.__setattr__(self, "keys", tuple(self.keys))
        roles = [self.partition, *self.keys, self.measure]
        names = struct.fieldNames()
        if len(set(roles)) != len(roles):
            raise ValueError(f"a column has two roles: {roles}")
        missing = [c for c in roles if c not in names]
        if missing:
            raise ValueError(f"columns {missing} are not in the schema {names}")
        extra = [c for c in names if c not in roles]
        if extra:
            raise ValueError(f"columns {extra} have no role; a merge would erase them")

    @property
    def columns(self) -> list[str]:
        """Column order of the table: partition, keys, measure."""
        return [self.partition, *self.keys, self.measure]

    @property
    def measure_type(self) -> T.DataType:
        return self.schema[self.measure].dataType

    @property
    def partition_type(self) -> T.DataType:
        return self.schema[self.partition].dataType


def literal_path(path: str) -> str:
    """``path`` for a reader, which would otherwise take some characters as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def is_missing_path(error: AnalysisException) -> bool:
    """True when a read failed only because the path does not exist."""
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    name = condition() if condition else None
    return name == "PATH_NOT_FOUND" or (name is None and "Path does not exist" in str(error))


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    return spark.createDataFrame([], table.schema).select(*table.columns)


def read_table(spark: SparkSession, table: Table) -> DataFrame:
    """The whole table with its declared schema, columns in declared order.

    Only a missing path counts as an empty table; any other read error
    propagates, because swallowing it would let an update overwrite stored
    rows with partial data.
    """
    return _load(spark, table).select(*table.columns)


def _load(spark: SparkSession, table: Table) -> DataFrame:
    """The files of ``table``, listed by a few tasks that share its partition folders.

    By default Spark starts a task for each folder, which takes longer than the
    listing itself.
    """
    reader = spark.read.schema(table.schema).format(table.format).options(**table.read_options)
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, min(int(usual), 4 * spark.sparkContext.defaultParallelism))
    try:
        return reader.load(literal_path(table.path))
    except AnalysisException as error:
        if is_missing_path(error):
            return empty_table(spark, table)
        raise
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def read_partitions(spark: SparkSession, table: Table, values: list, include_null: bool) -> DataFrame:
    """Rows of the given partitions; only their files are opened.

    ``values`` have the partition column's type, so the filter compares typed
    values however Spark spells them in folder names.
    """
    return read_table(spark, table).where(partition_filter(table.partition, values, include_null))


def partition_filter(column: str, values: list, include_null: bool) -> Column:
    """Null-safe membership test that Spark turns into partition pruning."""
    condition = F.col(column).isin(values) if values else F.lit(False)
    if include_null:
        condition = condition | F.col(column).isNull()
    return condition


def normalize_partition(df: DataFrame, table: Table) -> DataFrame:
    """Align columns by name and turn an empty-string partition value into null.

    An empty-string partition is stored in the null partition's directory, so
    it must merge with the null partition rather than replace it.
    """
    aligned = df.select(*table.columns)
    if isinstance(table.partition_type, T.StringType):
        p = F.col(table.partition)
        aligned = aligned.withColumn(table.partition, F.when(p != "", p))
    return aligned


def _writer(df: DataFrame, table: Table):
    return (
        df.select(*table.columns)
        .write.format(table.format)
        .options(**table.write_options)
        .partitionBy(table.partition)
    )


@contextmanager
def _shared_by_all_cores(spark: SparkSession) -> Iterator[None]:
    """Lets small partitions be written by as many tasks as there are cores.

    Each partition is a file of its own, which takes longer to create than to
    fill. By default adaptive execution looks at the size of the rows alone and
    has a single task write thousands of small files in turn.
    """
    usual = spark.conf.get(LEAST_TASK_SIZE)
    spark.conf.set(LEAST_TASK_SIZE, "1KB")
    try:
        yield
    finally:
        spark.conf.set(LEAST_TASK_SIZE, usual)


def replace_partitions(df: DataFrame, table: Table) -> None:
    """Replace every partition present in ``df`` with ``df``'s rows; add new ones.

    Partitions absent from ``df`` keep their files, and an empty ``df``
    changes nothing. ``df`` should not read the partitions it replaces; stage
    it first (see :func:`stage`). The rebalance hint lets adaptive execution
    split a hot partition over several tasks and files while small partitions
    share few files.
    """
    balanced = normalize_partition(df, table).hint("rebalance", table.partition)
    with _shared_by_all_cores(df.sparkSession):
        (
            _writer(balanced, table)
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .save(table.path)
        )


def write_table(df: DataFrame, table: Table) -> None:
    """Create a new table from ``df``; fails if something is already there."""
    balanced = normalize_partition(df, table).hint("rebalance", table.partition)
    with _shared_by_all_cores(df.sparkSession):
        _writer(balanced, table).mode("errorifexists").save(table.path)


def scratch_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, where jobs stage intermediate data.

    On a cluster it must be shared storage, named by ``spark.checkpoint.dir``;
    a job refuses to run without it rather than stage on one machine's disk.
    Only on a local master, where the machine is the whole cluster, does an
    unset folder get a fresh temporary one.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for staged data")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tagtally-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def discard(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created itself in the same run.

    Only for folders made by :func:`scratch_path` or by a job's own
    attempt naming, once nothing reads them any more; never for a path that
    came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under :func:`scratch_root`."""
    return f"{scratch_root(spark)}/tagtally/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str, fmt: str = "parquet", **options: str | int) -> DataFrame:
    """Write ``df`` once to ``path``, with the writer's ``options``, and read it back.

    This cuts the lineage: later steps read the staged files instead of
    recomputing the source, so every step sees one consistent reading, and a
    lost executor recomputes from the files, not from the source.
    """
    df.write.format(fmt).options(**options).mode("errorifexists").save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(literal_path(path))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, table: Table, values: list) -> None:
    """Empty the given (non-null) partitions of ``table``; others are untouched.

    A dynamic overwrite cannot empty a partition, since it only replaces
    partitions that receive rows. The partitions' folders are registered as those
    of a temporary external table, and one static ``INSERT OVERWRITE`` of no rows
    then clears them all, however many there are.
    """
    values = [v for v in values if v is not None]
    if not values:
        return
    found = _load(spark, table).where(partition_filter(table.partition, values, False))
    # Spark clears a table's partitions only if its own folder exists, which the list of them makes.
    scratch = scratch_path(spark, "clear")
    in_use = stage(found.select(F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct(), scratch)
    folders = sorted(unquote(r["folder"]) for r in in_use.collect())
    if not folders:
        discard(spark, scratch)
        return
    name = f"tagtally_clear_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE `{name}` (nothing int, folder int) USING parquet "
        f"OPTIONS ('path' {_sql_text(scratch)}, 'partitionOverwriteMode' 'static') PARTITIONED BY (folder)"
    )
    try:
        for first in range(0, len(folders), 1000):
            places = enumerate(folders[first : first + 1000], first)
            spark.sql(f"ALTER TABLE `{name}` ADD " + " ".join(f"PARTITION (folder = {n}) LOCATION {_sql_text(f)}" for n, f in places))
        spark.sql(f"INSERT OVERWRITE TABLE `{name}` PARTITION (folder) SELECT 0, 0 WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        discard(spark, scratch)
