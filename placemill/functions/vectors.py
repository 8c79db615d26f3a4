"""SQL expression builders for 3D vectors, represented as ``struct<x, y, z>``."""

from collections.abc import Callable

from placemill.functions.binding import let_sql

AXES = ("x", "y", "z")


def vector_sql(component: Callable[[str], str]) -> str:
    """Build SQL for the vector with components ``component(axis)``."""
    fields = ", ".join(f"'{axis}', {component(axis)}" for axis in AXES)
    return f"named_struct({fields})"


def dot_sql(a: str, b: str) -> str:
    """Build SQL for the dot product of two vectors."""
    return f"({a}.x * {b}.x + {a}.y * {b}.y + {a}.z * {b}.z)"


def cross_sql(a: str, b: str) -> str:
    """Build SQL for the cross product of two vectors."""
    return f"""named_struct(
        'x', {a}.y * {b}.z - {a}.z * {b}.y,
        'y', {a}.z * {b}.x - {a}.x * {b}.z,
        'z', {a}.x * {b}.y - {a}.y * {b}.x)"""


def norm_sql(component: Callable[[str], str]) -> str:
    """Build SQL for the Euclidean norm of the vector with components ``component(axis)``."""
    squares = " + ".join(f"pow({component(axis)}, 2D)" for axis in AXES)
    return f"sqrt({squares})"


def unit_vector_sql(vector: str) -> str:
    """Build SQL that normalizes ``vector`` to unit length. The zero vector is unchanged."""
    return let_sql(
        unscaled=vector,
        norm=f"greatest(sqrt({dot_sql('unscaled', 'unscaled')}), 1e-300D)",
        result=vector_sql(lambda axis: f"unscaled.{axis} / norm"),
    )


def vector_sum_sql(vectors: str) -> str:
    """Build SQL for the sum of an array of vectors."""
    return f"""aggregate({vectors}, {vector_sql(lambda axis: "0D")},
        (total, v) -> {vector_sql(lambda axis: f"total.{axis} + v.{axis}")})"""
