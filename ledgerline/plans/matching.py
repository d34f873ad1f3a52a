"""Find records that were probably meant to be the same: mistyped invoice ids and repeated customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import missing_to_null
from ledgerline.operators import connected_components, join_one_edit_apart
from ledgerline.plans import cleaning
from ledgerline.sources.extracts import ORD


def propose_payment_matches(payments: DataFrame, invoices: DataFrame, invoices_clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Open invoices that payments with an unknown invoice id may have been meant for.

    An invoice is proposed if its id is one edit away from the payment's and its
    open balance is the paid amount.  Payments without a proposal are listed too.
    """
    valid = cleaning.valid_payments(payments)
    known = invoices.select(missing_to_null("invoice_id").alias("invoice_id")).distinct()
    unmatched = valid.filter("invoice_id IS NOT NULL").join(known, "invoice_id", "left_anti")
    unmatched = unmatched.select("payment_id", F.col("invoice_id").alias("given_invoice_id"), "payment_amount", ORD)
    status = cleaning.reconcile(invoices_clean, cleaning.payment_totals(valid), as_of)
    due = status.filter("outstanding_amount > 0 AND invoice_id IS NOT NULL").select(
        F.col("invoice_id").alias("proposed_invoice_id"), "customer_id", F.col("outstanding_amount").alias("payment_amount")
    )
    asked = unmatched.select("given_invoice_id", "payment_amount", ORD)
    found = join_one_edit_apart(asked, due, "given_invoice_id", "proposed_invoice_id", on=["payment_amount"])
    return unmatched.join(found.select(ORD, "proposed_invoice_id", "customer_id"), ORD, "left").select(
        "payment_id", "proposed_invoice_id", "given_invoice_id", "payment_amount", "customer_id"
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Groups of customers that were probably entered more than once.

    Two entries belong together if they share country and onboarding date and
    their names differ by at most one character, case and spaces aside; groups
    follow such links.  ``customers`` has one row per id; entries without an id
    are left out.
    """
    spelled = F.translate(F.lower("customer_name"), " ", "")
    entries = customers.filter("customer_id IS NOT NULL AND country IS NOT NULL AND onboarding_date IS NOT NULL")
    entries = entries.select("customer_id", "customer_name", "country", "onboarding_date", spelled.alias("name")).filter("name IS NOT NULL")
    # Entries with equal names are one node, however many there are; its smallest id names it.
    same = ["country", "onboarding_date", "name"]
    nodes = entries.groupBy(*same).agg(F.min("customer_id").alias("node"), F.count("*").alias("entries"))
    others = nodes.select("country", "onboarding_date", F.col("name").alias("other_name"), F.col("node").alias("other"))
    near = join_one_edit_apart(nodes, others, "name", "other_name", on=["country", "onboarding_date"])
    groups = connected_components(near.filter("node < other").select("node", "other")).withColumnRenamed("component", "group_id")
    nodes = nodes.join(groups, "node", "left").withColumn("group_id", F.coalesce("group_id", "node"))
    sizes = nodes.groupBy("group_id").agg(F.sum("entries").alias("group_size")).filter("group_size > 1")
    grouped = entries.join(nodes.select(*same, "group_id"), same).join(sizes, "group_id")
    return grouped.select("customer_id", "group_id", "customer_name", "group_size")
