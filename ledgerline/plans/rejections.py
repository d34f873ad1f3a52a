"""Every raw record with the reason why cleaning drops it, or none if it is kept.

Classification and cleaning follow the same rules, so the rows of an extract
without a reason are exactly those of its clean table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import missing_to_null
from ledgerline.policy import DEFAULT_POLICY, Policy
from ledgerline.sources.extracts import ORD, typed

#: Extracts with their id, their parent's id, and the extract the parent is in; parents come first.
RECORDS = {
    "customers": ("customer_id", None, None),
    "invoices": ("invoice_id", "customer_id", "customers"),
    "payments": ("payment_id", "invoice_id", "invoices"),
    "contracts": ("contract_id", "customer_id", "customers"),
    "cases": ("case_id", "customer_id", "customers"),
}
_AMOUNTS = {"invoices": "invoice_amount", "payments": "payment_amount"}
_DATES = {"invoices": ["invoice_date", "due_date"], "payments": ["payment_date"], "cases": ["case_date"]}
REJECTED_COLUMNS = ["table_name", "record_id", "parent_id", "reason"]


def _content_reasons(table: str, policy: Policy) -> list[tuple[str, Column]]:
    """Reasons that follow from the record's own values, in the order in which they are given."""
    reasons = []
    if table in _AMOUNTS:
        amount = F.col(_AMOUNTS[table])
        reasons.append(("invalid_amount", amount.isNull() | (amount < 0)))
    if table in _DATES:
        reasons.append(("invalid_date", reduce(Column.__or__, [F.col(c).isNull() for c in _DATES[table]])))
    if table == "invoices":
        reasons.append(("due_before_invoice", F.col("due_date") < F.col("invoice_date")))
        status = F.col("status")
        reasons.append(("invalid_status", status.isNull() | ~status.isin(*policy.invoice_statuses)))
    return reasons


def classify(raw: DataFrame, table: str, parents: DataFrame | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """``_ord``, ``record_id``, ``parent_id`` and ``reason`` of every raw row; no reason means that it is clean.

    ``parents`` has the ids of the clean parent table in ``parent_id``.
    """
    key, parent, _ = RECORDS[table]
    content = _content_reasons(table, policy)
    needed = dict.fromkeys([key, *filter(None, [parent, _AMOUNTS.get(table)]), *_DATES.get(table, []), *(["status"] if table == "invoices" else []), ORD])
    rows = typed(raw.select(*needed), table)
    # First copies are marked by position, which spreads evenly even where one id has very many copies.
    first = rows.groupBy(key).agg(F.min(ORD).alias(ORD)).select(ORD, F.lit(True).alias("_first"))
    rows = rows.join(first, ORD, "left")
    reason = F.when(F.col("_first").isNull(), "duplicate_id")
    if parents is not None:
        known = parents.select(F.col("parent_id").alias("_known")).distinct().withColumn("_is_known", F.lit(True))
        rows = rows.join(known, F.col(parent).eqNullSafe(F.col("_known")), "left")
        reason = reason.when(F.col("_is_known").isNull(), "unknown_parent")
    for name, holds in content:
        reason = reason.when(holds, name)
    parent_id = F.col(parent) if parent else F.lit(None).cast("string")
    return rows.select(ORD, F.col(key).alias("record_id"), parent_id.alias("parent_id"), reason.alias("reason"))


def rejected_rows(raw: DataFrame, classified: DataFrame) -> DataFrame:
    """Rejected rows with all raw columns and the reason."""
    rejected = classified.filter("reason IS NOT NULL").select(ORD, "reason")
    return raw.join(rejected, ORD).drop(ORD)


def summary(rejected: DataFrame, table: str) -> DataFrame:
    """The id, parent and reason of an extract's rejected rows."""
    key, parent, _ = RECORDS[table]
    parent_id = missing_to_null(parent) if parent else F.lit(None).cast("string")
    return rejected.select(F.lit(table).alias("table_name"), missing_to_null(key).alias("record_id"), parent_id.alias("parent_id"), "reason")
