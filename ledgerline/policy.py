"""Business parameters shared by the receivables, close and transaction jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Policy:
    """Parameters of one reporting run.

    ``as_of`` is the reporting cut-off: invoices due strictly before it count
    as overdue, and its month dates the customer-level exceptions.
    """

    as_of: dt.date = dt.date(2025, 12, 31)
    # Customers above this overdue ratio need review.
    overdue_threshold: float = 0.30
    # Caps on the invoice-level exception rules (None disables a cap).
    cap_unpaid: int | None = 80
    cap_overdue: int | None = 100
    cap_late_payment: int | None = 80
    cap_expired_contract: int | None = 80
    # Payment dates outside this window are reported by the quality suite.
    payment_window: tuple[dt.date, dt.date] = (dt.date(2024, 1, 1), dt.date(2026, 12, 31))
    # Transactions dated outside this window are rejected.
    transaction_window: tuple[dt.date, dt.date] = (dt.date(2023, 1, 1), dt.date(2024, 12, 31))
    # Close rows whose absolute variance ratio exceeds this need review.
    variance_threshold: float = 0.1
    # Accepted enumerations, compared exactly (case and spaces matter).
    active_flags: tuple[str, ...] = ("Y", "N")
    invoice_statuses: tuple[str, ...] = ("Open", "Paid", "Cancelled")
    contract_statuses: tuple[str, ...] = ("Active", "Expired", "Pending Renewal")
    case_statuses: tuple[str, ...] = ("Open", "Closed", "In Review")
    open_case_statuses: tuple[str, ...] = ("Open", "In Review")
    severities: tuple[str, ...] = ("Low", "Medium", "High", "Critical")
    # Text stamped on every quality report row and close audit row.
    check_timestamp: str = "2025-12-31 00:00:00"
    run_id: str = "monthly-close"
    # How extracts are stored (parquet, or csv with a header) and how they write dates.
    extract_format: str = "parquet"
    date_format: str = "yyyy-MM-dd"

    @property
    def as_of_month(self) -> str:
        return self.as_of.strftime("%Y-%m")

    def uncapped(self) -> Policy:
        """The same policy with every finding logged."""
        return replace(self, cap_unpaid=None, cap_overdue=None, cap_late_payment=None, cap_expired_contract=None)


DEFAULT_POLICY = Policy()
