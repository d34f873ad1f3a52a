"""Receivables and management reporting on Apache Spark.

The library turns raw finance extracts (customers, invoices, payments,
contracts, cases, targets, a monthly close sheet and a sales transaction
extract) into checked, cleaned and reconciled tables, KPIs, an exception log,
a flat BI export, SQL-style reporting marts, a monthly actual-versus-plan close
and transaction summaries.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans it and the work
scales out over a cluster.
"""

from ledgerline.policy import Policy

__all__ = ["Policy"]
