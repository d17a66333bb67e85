"""Reusable DataFrame operators."""

from staffline.operators.joins import join_small, join_splitting_hot_keys
from staffline.operators.repair import (
    open_rows,
    repair_entity_dates,
    repair_period_dates,
    repair_tables,
)
from staffline.operators.sequence import ordered_neighbors
from staffline.operators.skew import HotKeys, hot_keys
from staffline.operators.temporal import overlap, period_intersection

__all__ = [
    "HotKeys",
    "hot_keys",
    "join_small",
    "join_splitting_hot_keys",
    "open_rows",
    "ordered_neighbors",
    "overlap",
    "period_intersection",
    "repair_entity_dates",
    "repair_period_dates",
    "repair_tables",
]
