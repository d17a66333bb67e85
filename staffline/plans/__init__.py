"""Analytical datasets and question queries built from the repaired tables."""

from staffline.plans.base import load_repaired

__all__ = ["load_repaired"]
