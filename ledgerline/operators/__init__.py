"""Generic table operators used by the business jobs."""

from ledgerline.operators.components import connected_components
from ledgerline.operators.ordering import (
    anti_join_null_safe,
    first_per_key,
    key_counts,
    number_rows,
    semi_join_null_safe,
    with_key_count,
)
from ledgerline.operators.running import add_running_totals
from ledgerline.operators.similar import join_one_edit_apart

__all__ = [
    "add_running_totals",
    "anti_join_null_safe",
    "connected_components",
    "first_per_key",
    "join_one_edit_apart",
    "key_counts",
    "number_rows",
    "semi_join_null_safe",
    "with_key_count",
]
