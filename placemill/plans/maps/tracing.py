"""Executor-side boundary tracing for unions of grid cells.

This module is pickled by value and shipped to executors, so it must not import from the package.
"""

import sys
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inset rings from the boundary by this many grid units so that no two rings touch.
_INSET = 0.01


def trace_regions(regions: pa.Array) -> pa.Array:
    """Convert each list of corners (``x``, ``y``, ``sign``) to polygons, each a list of rings.

    Signs are summed over cells: 1 for a south-west or north-east corner and -1 for the others.
    Shared edges cancel out in the sum, leaving only the boundary corners.
    """
    point_type = pa.struct({"x": pa.float64(), "y": pa.float64()})
    multipolygons = [
        [
            [[(z.real, z.imag) for z in ring] for ring in rings]
            for rings in _assemble_polygons(corners)
        ]
        for corners in regions.to_pylist()
    ]
    return pa.array(multipolygons, pa.list_(pa.list_(pa.list_(point_type))))


def _assemble_polygons(corners: list[dict]) -> list[list[np.ndarray]]:
    """Group rings into polygons, each an exterior ring followed by its holes.

    A hole is assigned by ray casting to the polygon that owns the nearest edge to its west.
    """
    rings = sorted(_trace_rings(corners), key=lambda ring: ring.real.min())
    starts, ends = (
        np.concatenate([ring[part] for ring in rings]) for part in np.s_[:-1, 1:]
    )
    edge_to_ring = np.repeat(np.arange(len(rings)), [len(ring) - 1 for ring in rings])
    polygons, ring_to_polygon = [], []
    for ring in rings:
        if ((ring[:-1] - ring[0]).conj() * (ring[1:] - ring[0])).imag.sum() > 0:
            polygons.append([])
            ring_to_polygon.append(polygons[-1])
        else:
            ray_origin = ring.min() + 0.5j
            spans_y = (starts.imag < ray_origin.imag) != (ends.imag < ray_origin.imag)
            crosses_ray = spans_y & (starts.real < ray_origin.real)
            ring_to_polygon.append(
                ring_to_polygon[
                    edge_to_ring[np.where(crosses_ray, starts.real, -np.inf).argmax()]
                ]
            )
        ring_to_polygon[-1].append(ring)
    return polygons


def _trace_rings(corners: list[dict]) -> Iterator[np.ndarray]:
    """Yield closed rings of complex-valued points, oriented with the interior on the left."""
    edges = {}
    for fixed_axis, scan_axis, heading, forward_sign in (
        ("y", "x", 1, 1),
        ("x", "y", 1j, -1),
    ):
        ordered = sorted(
            corners, key=lambda corner: (corner[fixed_axis], corner[scan_axis])
        )
        points = (complex(corner["x"], corner["y"]) for corner in ordered)
        for (low, high), sign_sum in zip(
            pairwise(points), accumulate(c["sign"] for c in ordered)
        ):
            if sign_sum == forward_sign:
                edges[low, heading] = high
            elif sign_sum:
                edges[high, -heading] = low
    for point, heading in list(edges):
        ring = []
        while (end := edges[point, heading]) is not None:
            edges[point, heading] = None
            # Prefer a left turn so that cells touching only at a corner stay disconnected.
            next_heading = heading * (1j if (end, heading * 1j) in edges else -1j)
            ring.append(end + _INSET * 1j * (heading + next_heading))
            point, heading = end, next_heading
        if ring:
            yield np.array([*ring, ring[0]])
