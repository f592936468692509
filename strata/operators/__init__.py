"""Reusable DataFrame operators composed from Spark built-ins."""

from strata.operators.counts import row_counts
from strata.operators.dedup import distinct_versions, latest_per_key, load_order
from strata.operators.numbering import dense_number, number_within_key, rank_desc

__all__ = [
    "row_counts",
    "distinct_versions",
    "latest_per_key",
    "load_order",
    "dense_number",
    "number_within_key",
    "rank_desc",
]
