"""Schema-agnostic DataFrame operators the warehouse is composed of."""

from salesstar.operators.checks import count_matching, count_violations, is_padded, repeated_keys, value_counts
from salesstar.operators.dedup import keep_latest, rank_by_recency
from salesstar.operators.keys import assign_dense_key
from salesstar.operators.profile import column_profile, row_counts
from salesstar.operators.topk import top_n
from salesstar.operators.trends import compare_periods, share_of_total
from salesstar.operators.versioning import with_next_start

__all__ = [
    "assign_dense_key", "column_profile", "compare_periods", "count_matching", "count_violations", "is_padded", "keep_latest",
    "rank_by_recency", "repeated_keys", "row_counts", "share_of_total", "top_n",
    "value_counts", "with_next_start",
]
