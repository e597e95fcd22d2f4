"""Column expressions used by the reports and marker tables."""

from cityscope.functions.expressions import (
    fixed_decimals,
    floor_div,
    linear_radius,
    marker_label,
    per_capita,
    spelling_key,
    stepped_radius,
)

__all__ = [
    "fixed_decimals",
    "floor_div",
    "linear_radius",
    "marker_label",
    "per_capita",
    "spelling_key",
    "stepped_radius",
]
