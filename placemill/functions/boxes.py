"""Axis-aligned bounding boxes of positions, represented as ``struct<low, high>`` of vectors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest

from placemill.functions.vectors import AXES, norm_sql, vector_sql


def box_sql(low: Callable[[str], str], high: Callable[[str], str]) -> str:
    """Return SQL for the box that spans ``low(axis)`` to ``high(axis)`` on each axis."""
    return f"named_struct('low', {vector_sql(low)}, 'high', {vector_sql(high)})"


def box_around(position: str, radius: str) -> Column:
    """Return the bounding box of all points within ``radius`` metres of a position."""
    return expr(
        box_sql(
            lambda a: f"{position}.{a} - {radius}",
            lambda a: f"{position}.{a} + {radius}",
        )
    )


def bounding_box_agg(position: str) -> Column:
    """Aggregate a group's positions into their minimum bounding box."""
    return expr(
        box_sql(lambda a: f"min({position}.{a})", lambda a: f"max({position}.{a})")
    )


def longest_side(box: str) -> Column:
    """Return the extent of a box along its longest axis."""
    return greatest(*(expr(f"{box}.high.{a} - {box}.low.{a}") for a in AXES))


def box_contains(box: str, position: str) -> Column:
    """Return whether a box contains a position, boundary included."""
    predicates = (
        f"{position}.{a} >= {box}.low.{a} and {position}.{a} <= {box}.high.{a}"
        for a in AXES
    )
    return expr(" and ".join(predicates))


def intersect(left: str, right: str) -> Column:
    """Return whether two boxes overlap or touch."""
    predicates = (
        f"{left}.low.{a} <= {right}.high.{a} and {right}.low.{a} <= {left}.high.{a}"
        for a in AXES
    )
    return expr(" and ".join(predicates))


def min_chord_to_box_sql(position: str, box: str) -> str:
    """Return SQL for the Euclidean distance from a position to the nearest point of a box."""
    return norm_sql(
        lambda a: f"greatest({box}.low.{a} - {position}.{a}, {position}.{a} - {box}.high.{a}, 0D)"
    )


def max_chord_to_box_sql(position: str, box: str) -> str:
    """Return SQL for the Euclidean distance from a position to the farthest corner of a box."""
    return norm_sql(
        lambda a: f"greatest({position}.{a} - {box}.low.{a}, {box}.high.{a} - {position}.{a})"
    )
