"""Reusable DataFrame operators: steps, lookups, as-of joins, ranking, range joins, pivots, PageRank, components."""

from trailmetrics.operators.asof import latest_before
from trailmetrics.operators.components import connected_components
from trailmetrics.operators.intervals import overlapping_pairs
from trailmetrics.operators.pagerank import pagerank
from trailmetrics.operators.ranking import rank_all, top_k_per_group
from trailmetrics.operators.reshape import pivot_fill
from trailmetrics.operators.steps import number_steps, ordered_values, step_pv_uv, steps_after

__all__ = [
    "connected_components",
    "latest_before",
    "number_steps",
    "ordered_values",
    "overlapping_pairs",
    "pagerank",
    "pivot_fill",
    "rank_all",
    "step_pv_uv",
    "steps_after",
    "top_k_per_group",
]
