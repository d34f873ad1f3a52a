"""Where the amounts of the monthly KPI table come from: the delivered file and row of every clean record.

The stored position that cleaning carries along names the file group, the part
and the row, so no raw table is read again or joined: a table with one row per
file turns positions into file names and row numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_label
from ledgerline.plans.cleaning import clean_invoices, valid_payments
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.extracts import ORD
from ledgerline.sources.sinks import materialize

LINEAGE_COLUMNS = ["table_name", "record_id", "source_file", "source_row", "reporting_month", "amount"]


def _located(rows: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """``record_id``, ``reporting_month`` and ``amount`` of clean rows with their file and the row in it."""
    # Stored first, so that its small size is known when the join is planned.
    files = materialize(files, f"{table}-files").select(
        F.col("file").alias("_file"), F.col("block").alias("_block"), "first_row", "source_file"
    )
    at = F.col(ORD)
    return rows.join(files, (at["file"] == F.col("_file")) & (at["block"] == F.col("_block"))).select(
        F.lit(table).alias("table_name"),
        "record_id",
        "source_file",
        (at["row"] - F.col("first_row") + 1).alias("source_row"),
        "reporting_month",
        "amount",
    )


def monthly_figures_lineage(
    invoices: DataFrame,
    payments: DataFrame,
    invoice_files: DataFrame,
    payment_files: DataFrame,
    customer_keys: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """One row per clean invoice and clean payment with its source and the month that its amount counts in.

    ``invoices`` and ``payments`` are raw extracts, and the ``_files`` tables come
    from :func:`ledgerline.sources.extract_files`.  A payment counts in the month
    of its invoice.  Payments without an invoice id belong to the invoice without
    one; the monthly summary does not count these as collected.
    """
    billed = clean_invoices(invoices, customer_keys, policy).select(
        F.col("invoice_id").alias("record_id"),
        month_label("invoice_date").alias("reporting_month"),
        F.col("invoice_amount").alias("amount"),
        ORD,
    )
    billed = materialize(billed, "lineage-invoices")
    months = billed.select(F.col("record_id").alias("_invoice"), "reporting_month")
    # Joining clean invoices keeps exactly the clean payments.
    paid = valid_payments(payments).join(months, F.col("invoice_id").eqNullSafe(F.col("_invoice")))
    paid = paid.select(F.col("payment_id").alias("record_id"), "reporting_month", F.col("payment_amount").alias("amount"), ORD)
    return _located(billed, invoice_files, "invoices").union(_located(paid, payment_files, "payments"))
