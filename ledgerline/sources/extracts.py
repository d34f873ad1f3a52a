"""Reading raw extracts by column name and typing them.

Each extract is one table in a folder (``<folder>/<table>.parquet`` by
default, or a CSV folder).  Columns are matched by name, never by position; a
missing documented column raises :class:`MissingColumnError`.  Every row gets
``_ord``, its position in storage (file path, then row index inside the
file), taken at the scan before any shuffle.  Stored order decides which copy
of a repeated key survives, so it travels with the row as data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import is_missing, missing_to_null, parse_text_date, to_money
from ledgerline.sources.schemas import DATE_COLUMNS, MONEY_COLUMNS, RAW_COLUMNS

ORD = "_ord"


class MissingColumnError(ValueError):
    """An extract lacks a documented column."""

    def __init__(self, table: str, column: str):
        super().__init__(f"extract '{table}' has no column '{column}'")
        self.table = table
        self.column = column


def extract_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of an extract inside a landing folder."""
    suffix = ".parquet" if fmt == "parquet" else ""
    return f"{folder.rstrip('/')}/{table}{suffix}"


def stored_order(row: Column | None = None, extract: str | None = None) -> Column:
    """Storage position of the current row: (files written together, number of the part file, row).

    Part files are ordered by number, as ``part-100000`` sorts before ``part-99999`` as text.
    Files of one ``extract`` share the path up to its name, which is left out, as every
    row carries its position through shuffles and sorts.
    """
    path = F.col("_metadata.file_path")
    if extract:
        path = F.substr(path, F.instr(path, f"/{extract}") + F.lit(len(extract) + 1))
    part = F.regexp_extract(path, r"/part-([0-9]+)[^/]*$", 1).try_cast("long")
    return F.struct(
        F.regexp_replace(path, r"/part-[0-9]+([^/]*)$", "/part$1").alias("file"),
        F.coalesce(part, F.lit(0).cast("long")).alias("block"),
        (F.col("_metadata.row_index") if row is None else row).alias("row"),
    )


def iso_dates(df: DataFrame, table: str, date_format: str) -> DataFrame:
    """Date texts of ``date_format`` as yyyy-MM-dd; missing ones stay, others become ``invalid``."""
    if date_format == "yyyy-MM-dd":
        return df

    def iso(c: str) -> Column:
        date = F.try_to_date(F.col(c), date_format)
        exact = F.date_format(date, date_format) == F.col(c)
        return F.when(is_missing(c), F.col(c)).when(exact, F.date_format(date, "yyyy-MM-dd")).otherwise(F.lit("invalid"))

    return df.withColumns({c: iso(c) for c in DATE_COLUMNS.get(table, []) if dict(df.dtypes).get(c) == "string"})


def check_columns(df: DataFrame, table: str, required: list[str] | None = None) -> None:
    """Raise :class:`MissingColumnError` for the first documented column absent from ``df``."""
    present = set(df.columns)
    for name in required if required is not None else [c for c, _ in RAW_COLUMNS[table]]:
        if name not in present:
            raise MissingColumnError(table, name)


def _stored_rows(spark: SparkSession, folder: str, table: str, fmt: str) -> DataFrame:
    path = extract_path(folder, table, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return spark.read.csv(path, header=True, escape='"', inferSchema=False, multiLine=True)
    raise ValueError(f"unsupported extract format: {fmt}")


def _position(table: str, fmt: str) -> Column:
    # CSV values may hold line breaks, so each file is read whole, in order.
    return stored_order(F.monotonically_increasing_id() if fmt == "csv" else None, extract_path("", table, fmt)[1:])


def read_extract(
    spark: SparkSession,
    folder: str,
    table: str,
    fmt: str = "parquet",
    require: bool = True,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Raw extract with its columns as stored plus ``_ord``.

    Dates written in another ``date_format`` are rewritten as yyyy-MM-dd; any
    other date text then reads ``invalid``.

    Parquet extracts keep their stored types; CSV extracts are read as text by
    header and their numeric and timestamp columns are cast by name.
    """
    df = _stored_rows(spark, folder, table, fmt)
    if require:
        check_columns(df, table)
    if fmt == "parquet":
        return iso_dates(df, table, date_format).select(*df.columns, _position(table, fmt).alias(ORD))
    if fmt == "csv":
        types = dict(RAW_COLUMNS[table])
        cols = []
        for c in df.columns:
            t = types.get(c, "string")
            cols.append(F.col(c) if t == "string" else F.col(c).try_cast(t).alias(c))
        return iso_dates(df.select(*cols, _position(table, fmt).alias(ORD)), table, date_format)


def extract_files(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """The files of an extract that hold rows: ``file`` and ``block`` as in ``_ord``, the first ``row``, and the name.

    ``source_file`` is the file's name without folder and ending.
    """
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.[^.]*$", "")
    rows = _stored_rows(spark, folder, table, fmt).select(_position(table, fmt).alias(ORD), name.alias("source_file"))
    return rows.groupBy(f"{ORD}.file", f"{ORD}.block", "source_file").agg(F.min(f"{ORD}.row").alias("first_row"))


def typed(df: DataFrame, table: str) -> DataFrame:
    """Typed copy of a raw extract.

    Missing-value texts become NULL, date texts become dates (NULL when not a
    valid yyyy-MM-dd day) and money becomes decimal(18,2) rounded half-up
    (NaN becomes NULL).  The close sheet's month and amounts stay text; the
    targets' month becomes the date it names.  Other columns pass unchanged,
    and columns that are already typed stay as they are, so typing twice is
    harmless.
    """
    present = dict(df.dtypes)
    dates = set(DATE_COLUMNS.get(table, []))
    money = set(MONEY_COLUMNS.get(table, []))
    out = []
    for c in df.columns:
        kind = present[c]
        if c == ORD:
            out.append(F.col(c))
        elif c in dates and kind == "string":
            out.append(parse_text_date(c).alias(c))
        elif c in money and kind in ("double", "float"):
            out.append(to_money(c).alias(c))
        elif kind == "string":
            out.append(missing_to_null(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)
