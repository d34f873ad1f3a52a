"""A landing folder of raw extracts, read lazily and typed once per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import missing_to_null

from ledgerline.sources.extracts import check_columns, read_extract, typed
from ledgerline.sources.sinks import materialize


class Extracts:
    """Raw and typed views of the extracts in one folder.

    ``raw(name)`` keeps every column as delivered (plus ``_ord``);
    ``normalized(name)`` only reads missing-value texts as NULL;
    ``typed(name)`` turns missing-value texts into NULL, dates into dates and
    money into decimal(18,2).  DataFrames are built once per instance so that
    one job plan reuses the same scans.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", require: bool = True, date_format: str = "yyyy-MM-dd"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.require = require
        self.date_format = date_format
        self._raw: dict[str, DataFrame] = {}
        self._typed: dict[str, DataFrame] = {}
        self._normalized: dict[str, DataFrame] = {}

    def unchecked(self, name: str) -> DataFrame:
        """Raw extract, even if it lacks columns.  CSV text is parsed once and then read from a stored table."""
        if name not in self._raw:
            rows = read_extract(self.spark, self.folder, name, self.fmt, False, self.date_format)
            self._raw[name] = materialize(rows, name) if self.fmt == "csv" else rows
        return self._raw[name]

    def raw(self, name: str) -> DataFrame:
        rows = self.unchecked(name)
        if self.require:
            check_columns(rows, name)
        return rows

    def normalized(self, name: str) -> DataFrame:
        """Raw extract with missing-value texts read as NULL; dates stay text, amounts stay doubles."""
        if name not in self._normalized:
            df = self.raw(name)
            text = {c for c, t in df.dtypes if t == "string"}
            self._normalized[name] = df.select(
                *[missing_to_null(c).alias(c) if c in text else F.col(c) for c in df.columns]
            )
        return self._normalized[name]

    def typed(self, name: str) -> DataFrame:
        if name not in self._typed:
            self._typed[name] = typed(self.raw(name), name)
        return self._typed[name]
