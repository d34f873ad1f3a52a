"""Publishing tables and reports.

Outputs are written with overwrite semantics so that a rerun, or a retry
after a failure, leaves exactly one copy of each result.  Published tables are
read back, so callers continue from what was stored rather than recomputing
the lineage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.ledgerline.output.dir"

#: Folders that :func:`materialize` made within the current :func:`temporary_tables` block; None outside of one.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    The SparkContext is pointed at it when it is only present in the
    configuration.  Without any, a local session uses a folder under its
    warehouse directory; on a cluster that is an error, as executors would
    not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_ledgerline_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for published tables: ``spark.ledgerline.output.dir``, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/published"



def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a published table.

    Tables published from a landing folder live in a subfolder named after it
    (its last path element and a short digest of the full path), so runs over
    different landing folders never read each other's tables.
    """
    root = output_root(spark)
    if source is not None:
        clean = source.rstrip("/")
        digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
        root = f"{root}/{clean.rsplit('/', 1)[-1]}-{digest}"
    return f"{root}/{name}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that are stored within the block, once it ends.

    Results must be written within the block, as those that are still lazy may
    read the removed tables.  An inner block removes only its own tables.  If the
    block fails, its tables are removed as well.
    """
    made: list[str] = []
    outer = _MADE.set(made)
    try:
        yield
    finally:
        _MADE.reset(outer)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for table in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
            path.getFileSystem(hadoop).delete(path, True)


def materialize(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Store ``df`` once as Parquet under the shared checkpoint folder and return the stored table.

    Used for intermediate tables that several branches of one job read: the
    lineage is computed once, later reads prune columns, and a lost executor
    re-reads files instead of recomputing the lineage.  The table stays until it
    is deleted by hand, unless this runs within :func:`temporary_tables` and
    ``keep`` is not set.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}-{name}"
    made = _MADE.get()
    if made is not None and not keep:
        made.append(path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV text; an empty result keeps its header.

    Values are rendered by Spark's CSV writer: comma separated, double-quote
    quoting with doubled quotes, NULL as an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_csv_report` back as text columns."""
    return spark.read.csv(
        path,
        header=True,
        escape='"',
        inferSchema=False,
        multiLine=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_text_summary(df: DataFrame, column: str, path: str) -> None:
    """Overwrite ``path`` with one line of text per row of ``column``."""
    df.select(column).coalesce(1).write.mode("overwrite").text(path)
