"""Customers' account statements: invoices and payments in date order with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import MONEY
from ledgerline.operators import add_running_totals

STATEMENT_COLUMNS = ["customer_id", "line_no", "customer_name", "entry_date", "entry_type", "entry_id", "invoice_id", "amount", "balance"]


def statement_entries(invoices_clean: DataFrame, payments_clean: DataFrame) -> DataFrame:
    """Clean invoices and payments as entries of one kind; payments come with the ``customer_id`` of their invoice."""
    invoices = invoices_clean.select(
        "customer_id", F.col("invoice_date").alias("entry_date"), F.lit("invoice").alias("entry_type"),
        F.col("invoice_id").alias("entry_id"), "invoice_id", F.col("invoice_amount").alias("amount"),
    )
    payments = payments_clean.select(
        "customer_id", F.col("payment_date").alias("entry_date"), F.lit("payment").alias("entry_type"),
        F.col("payment_id").alias("entry_id"), "invoice_id", (-F.col("payment_amount")).cast(MONEY).alias("amount"),
    )
    return invoices.union(payments)


def customer_statements(entries: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """One line per entry, numbered per customer, with the balance after it.  Entries are read twice.

    Entries follow each other by date, invoices before payments, then by id, a
    missing id last.  Records without a customer form one account.
    """
    order = [F.col("entry_date"), F.col("entry_type"), F.asc_nulls_last("entry_id")]
    lines = add_running_totals(
        entries.withColumn("_month", F.trunc("entry_date", "month")), "customer_id", "_month", order,
        {"line_no": F.lit(1), "balance": F.col("amount")}, customers_clean.select("customer_id", "customer_name"),
    )
    return lines.withColumns({"line_no": F.col("line_no").cast("bigint"), "balance": F.col("balance").cast(MONEY)}).select(*STATEMENT_COLUMNS)
