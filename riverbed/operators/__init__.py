"""Relational building blocks: counts, ranking, range lookup and sketches."""
from riverbed.operators.ranking import (
    count_by,
    int_avg_by,
    most_frequent_by,
    top_k,
    top_n_per_group,
    top_per_group_with_ties,
)
from riverbed.operators.sessions import sessionize
from riverbed.operators.sketches import approx_distinct, approx_top_k

__all__ = [
    "approx_distinct", "approx_top_k", "count_by", "int_avg_by",
    "most_frequent_by", "sessionize", "top_k", "top_n_per_group",
    "top_per_group_with_ties",
]
