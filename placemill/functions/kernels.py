"""Executor-side NumPy and Arrow kernels for loops that are slow or impossible in Spark SQL.

This module is pickled by value with the tasks that use it, so executors do not need the package
installed. It must therefore not import anything from the package.
"""

import sys
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of Arrow edge batches a task merges at once, to bound its memory usage.
_MAX_EDGE_BATCHES = 200
_EARTH_RADIUS_M = 6_371_000
# Edges that overshoot each other by less than this angle (about 0.05 mm) touch rather than cross.
_TOUCH_TOLERANCE = 1e-11
# Every vertex must lie at least this angle (1 cm) inside the boundary of its polygon's hemisphere.
_CLEARANCE = 0.01 / _EARTH_RADIUS_M
_PAIR_BATCH_SIZE = 2**16


def merge_locally(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Find the connected components of each chunk of (``one``, ``other``) edges.

    Yields each node with its root, the lowest-priority node in its component.
    """
    while chunk := list(islice(batches, _MAX_EDGE_BATCHES)):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["one"].to_numpy(), edges["other"].to_numpy()])
        priorities, first_indices, ranks = np.unique(
            _permute_int64(endpoints, seed), return_index=True, return_inverse=True
        )
        root = label_components(*np.split(ranks, 2), len(priorities))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priorities[root]}
        )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node, numbered from 0, with the lowest node id in its connected component."""
    root = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return root


def _permute_int64(values: np.ndarray, seed: int) -> np.ndarray:
    """Apply a seeded pseudo-random bijection to 64-bit integers."""
    mixed = values.view(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**64, size=2, dtype=np.uint64):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * (factor | np.uint64(1))
    return mixed.view(np.int64)


def parse_wkt(texts: pa.Array) -> pa.ListArray:
    """Parse a batch of 2D (MULTI)POLYGON WKT into coordinates, with null for any other text."""

    def list_pattern(item: str) -> str:
        return rf"\s*\({item}(?:,{item})*\)\s*"

    number_pattern = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?"
    polygon_pattern = list_pattern(
        list_pattern(rf"\s*{number_pattern}\s+{number_pattern}\s*")
    )
    # Arrow's regex engine does not treat the vertical tab as whitespace.
    texts = pc.replace_substring(pc.ascii_lower(texts), "\v", " ")
    well_formed = pc.match_substring_regex(
        texts,
        rf"\A\s*(?:polygon{polygon_pattern}|multipolygon{list_pattern(polygon_pattern)})\z",
    )
    polygons = pc.split_pattern_regex(
        pc.if_else(well_formed, texts, None), r"\)\s*\)\s*,"
    )
    rings = pc.split_pattern_regex(polygons.flatten(), r"\)\s*,")
    vertices = pc.split_pattern(
        pc.ascii_trim(rings.flatten(), "multipolygon() \t\n\f\r"), ","
    )
    numbers = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(vertices.flatten())
    ).flatten()
    lon_lat = pc.ascii_ltrim(numbers, "+").cast(pa.float64()).to_numpy().reshape(-1, 2)
    layout = pa.ListArray.from_arrays(
        _list_offsets(polygons), rings, mask=polygons.is_null()
    )
    return _unflatten_rings(lon_lat, _list_offsets(vertices), like=layout)


def validate_polygons(parts: pa.ListArray, min_vertices: int) -> pa.StructArray:
    """Return each row's ``parts`` and whether its hemisphere is ``northern``; null if invalid."""
    lon_lat, offsets = _flatten_rings(parts)
    row_ring_offsets = _list_offsets(parts.flatten())[_list_offsets(parts)]
    is_valid_ring = np.diff(offsets) >= min_vertices
    first_vertices = lon_lat[offsets[:-1][is_valid_ring]]
    last_vertices = lon_lat[offsets[1:][is_valid_ring] - 1]
    is_valid_ring[is_valid_ring] = (first_vertices == last_vertices).all(axis=1)
    n_invalid_rings = np.diff(
        np.concatenate([[0], np.cumsum(~is_valid_ring)])[row_ring_offsets]
    )
    offsets = offsets[row_ring_offsets]
    has_vertices = np.diff(offsets) > 0
    extents = np.full((2, len(parts), 2), np.nan)
    for values, reducer in zip(extents, (np.minimum, np.maximum)):
        values[has_vertices] = reducer.reduceat(lon_lat, offsets[:-1][has_vertices])
    is_valid = (n_invalid_rings == 0) & (np.abs(extents) <= (180, 90)).all(axis=(0, 2))
    (west, south), (east, north) = np.where(is_valid, extents.transpose(0, 2, 1), 0)
    is_northern = south + north >= 0
    for row in np.flatnonzero((east - west >= 180) | (np.maximum(-south, north) == 90)):
        vertices = _to_unit_vectors(lon_lat[offsets[row] : offsets[row + 1]])
        centre = vertices.mean(axis=0)
        if (vertices @ centre).min() < _CLEARANCE:
            centre, _ = _min_enclosing_cap(
                np.random.default_rng(0).permutation(vertices), []
            )
        is_valid[row], is_northern[row] = (
            vertices @ centre
        ).min() >= _CLEARANCE, centre[2] >= 0
    null_mask = pa.array(~is_valid)
    return pa.StructArray.from_arrays(
        [parts, is_northern], ["parts", "northern"], mask=null_mask
    )


def _min_enclosing_cap(
    points: np.ndarray, boundary: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Find the smallest spherical cap that encloses unit vectors and passes through ``boundary``.

    Returns the cap's centre and the height of its base plane, which is not positive if no
    hemisphere contains the points. Uses Welzl's algorithm (1991): a point outside the cap of the
    preceding points lies on the boundary of the next cap. Runs in expected linear time when the
    points are in random order.
    """
    first, *others = boundary or points[:1]
    centre = np.cross(*(others - first)) if len(boundary) == 3 else sum(others, first)
    centre = centre * np.sign(centre @ first) / max(np.linalg.norm(centre), 1e-300)
    height, n_enclosed = centre @ first, 0
    while height > 0 and len(
        outside := np.flatnonzero(points @ centre < height - _CLEARANCE / 10)
    ):
        if len(boundary) == 3 or outside[0] < n_enclosed:
            return centre, 0.0
        n_enclosed = outside[0] + 1
        centre, height = _min_enclosing_cap(
            points[: n_enclosed - 1], [*boundary, points[n_enclosed - 1]]
        )
    return centre, height


def simplify(
    parts: pa.ListArray, tolerance_m: float, min_vertices: int
) -> pa.ListArray:
    """Simplify all rings in a batch of polygons with vectorized spherical Douglas-Peucker.

    In each iteration, every segment between two retained vertices retains its farthest vertex if
    that exceeds the tolerance. Finally, a ring with fewer than ``min_vertices`` retains its
    farthest vertices regardless of the tolerance.
    """
    lon_lat, offsets = _flatten_rings(parts)
    vectors = _to_unit_vectors(lon_lat)
    ring_starts = offsets[:-1]
    keep_mask = np.zeros(len(vectors), dtype=bool)
    keep_mask[ring_starts] = keep_mask[offsets[1:] - 1] = True
    distances = np.full(len(vectors), -1.0)
    pending = np.flatnonzero(~keep_mask)
    distance_to_start = np.linalg.norm(
        vectors - vectors[np.repeat(ring_starts, np.diff(offsets))], axis=1
    )
    # A vertex within tolerance of its ring's start stays within tolerance of the simplified ring,
    # regardless of which other vertices are retained.
    max_distances = np.where(
        distance_to_start * _EARTH_RADIUS_M <= tolerance_m, tolerance_m, np.inf
    )
    while keep_mask.size:
        retained = np.flatnonzero(keep_mask)
        segment_ids = np.cumsum(keep_mask) - 1
        endpoints = (
            vectors[retained[segment_ids[pending]]],
            vectors[retained[segment_ids[pending] + 1]],
        )
        distances[pending] = (
            _distance_to_arc(vectors[pending], *endpoints) * _EARTH_RADIUS_M
        )
        distances = np.minimum(distances, max_distances)
        farthest = _segmented_argmax(distances, retained)
        split_indices = farthest[distances[farthest] > tolerance_m]
        if not split_indices.size:
            split_indices = _segmented_argmax(distances, ring_starts)[
                np.add.reduceat(keep_mask, ring_starts) < min_vertices
            ]
        if not split_indices.size:
            break
        keep_mask[split_indices], distances[split_indices] = True, -1.0
        pending = np.flatnonzero(
            np.isin(segment_ids, segment_ids[split_indices]) & ~keep_mask
        )
    return _unflatten_rings(
        lon_lat[keep_mask],
        np.searchsorted(np.flatnonzero(keep_mask), offsets),
        like=parts,
    )


def _distance_to_arc(
    points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    normal = _unit_normals(start, end)
    from_start = points - start
    from_end = points - end
    past_start = (np.cross(normal, start) * from_start).sum(axis=1) > 0
    before_end = (np.cross(normal, end) * from_end).sum(axis=1) < 0
    endpoint_distance = np.linalg.norm([from_start, from_end], axis=2).min(axis=0)
    return np.where(
        past_start & before_end,
        np.abs((normal * from_start).sum(axis=1)),
        endpoint_distance,
    )


def _segmented_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment that begins at one of ``starts``."""
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, starts)]


def resolve_self_intersections(parts: pa.ListArray) -> pa.ListArray:
    """Rewrite self-intersecting rings in a batch of polygons so they touch instead of crossing.

    Each intersection is inserted as a vertex and the loop it closes is reversed. The ring traces
    the same lines as before, but all its loops now have the same winding order.
    """
    lon_lat, offsets = _flatten_rings(parts)
    left, right, intersections = _find_self_intersections(
        _to_unit_vectors(lon_lat), offsets
    )
    # Insert each intersection into both of its edges, ordered by distance along the edge.
    edges = np.concatenate([left, right])
    labels = np.tile(np.arange(len(intersections)), 2)
    distance_along_edge = np.linalg.norm(
        _to_unit_vectors(intersections)[labels] - _to_unit_vectors(lon_lat[edges]),
        axis=1,
    )
    order = np.lexsort((distance_along_edge, edges))
    edges, labels = edges[order], labels[order]
    vertices = np.insert(lon_lat, edges + 1, intersections[labels], axis=0)
    inserted_indices = edges + 1 + np.arange(len(edges))
    n_inserted_before = np.searchsorted(edges, offsets)
    for low, high in pairwise(np.unique(n_inserted_before)):
        _reverse_loops(vertices, inserted_indices[low:high], labels[low:high])
    return _unflatten_rings(vertices, offsets + n_inserted_before, like=parts)


def _reverse_loops(
    vertices: np.ndarray, indices: np.ndarray, labels: np.ndarray
) -> None:
    """Reverse one ring's vertices in place between the two occurrences of each intersection."""
    for label in dict.fromkeys(labels.tolist()):
        first, second = np.sort(indices[labels == label])
        vertices[first + 1 : second] = vertices[second - 1 : first : -1]
        in_loop = (indices > first) & (indices < second)
        indices[in_loop] = first + second - indices[in_loop]


def _find_self_intersections(
    vertices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each ring's crossing edge pairs, as start vertex indices, and their intersections."""
    next_indices = np.arange(1, len(vertices) + 1)
    next_indices[offsets[1:] - 1] -= 1
    start, end = vertices, vertices[next_indices]
    normals = _unit_normals(start, end)
    results = [(next_indices[:0], next_indices[:0], np.zeros((0, 2)))]
    for left, right in _candidate_edge_pairs(start, end, offsets):
        # Two arcs cross when these four signed endpoint-to-plane distances all have the same sign.
        endpoints = [start[right], -end[right], -start[left], end[left]]
        signed_distances = (normals[[left, left, right, right]] * endpoints).sum(axis=2)
        is_crossing = (signed_distances.min(axis=0) > _TOUCH_TOLERANCE) | (
            signed_distances.max(axis=0) < -_TOUCH_TOLERANCE
        )
        left = left[is_crossing]
        right = right[is_crossing]
        weights = np.abs(signed_distances[:2, is_crossing, None])
        x, y, z = (weights[1] * start[right] + weights[0] * end[right]).T
        results.append(
            (
                left,
                right,
                np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))]).T,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _candidate_edge_pairs(
    start: np.ndarray, end: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of non-adjacent edge pairs in the same ring whose bounding boxes intersect.

    Builds a bounding volume hierarchy over runs of 1, 2, 4, ... edges and descends only into runs
    whose boxes intersect. The ring id is a fourth box axis, so different rings never match.
    """
    ring_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:, None]
    arc_padding = ((end - start) ** 2).sum(axis=1, keepdims=True) / 4
    lows = [np.hstack([np.minimum(start, end) - arc_padding, ring_ids])]
    highs = [np.hstack([np.maximum(start, end) + arc_padding, ring_ids])]
    while (n_boxes := len(lows[-1])) > 1:
        lows.append(np.minimum.reduceat(lows[-1], np.arange(0, n_boxes, 2)))
        highs.append(np.maximum.reduceat(highs[-1], np.arange(0, n_boxes, 2)))
    stack = [(len(lows), np.zeros((2, 1), dtype=np.int64))]
    while stack:
        level, pairs = stack.pop()
        low, high = lows[level - 1], highs[level - 1]
        pairs = (
            2 * pairs[:, None] + [[[0], [0], [1], [1]], [[0], [1], [0], [1]]]
        ).reshape(2, -1)
        left, right = pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < len(low))]
        pairs = pairs[
            :, ((low[left] <= high[right]) & (low[right] <= high[left])).all(axis=1)
        ]
        if level == 1:
            yield pairs[:, pairs[1] - pairs[0] > 1]
        else:
            split_indices = range(_PAIR_BATCH_SIZE, pairs.shape[1], _PAIR_BATCH_SIZE)
            stack.extend(
                (level - 1, batch) for batch in np.split(pairs, split_indices, axis=1)
            )


def _to_unit_vectors(lon_lat: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(lon_lat).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _unit_normals(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    normals = np.cross(start, end - start)
    return normals / np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), 1e-300)


def _flatten_rings(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten all rings in a batch into (lon, lat) rows and the offsets of each ring."""
    axes = parts.flatten().flatten().flatten()
    return np.column_stack([axis.flatten() for axis in axes]), _list_offsets(axes[0])


def _unflatten_rings(
    lon_lat: np.ndarray, offsets: np.ndarray, like: pa.ListArray
) -> pa.ListArray:
    """Invert ``_flatten_rings``, taking the polygon nesting and null mask from ``like``."""
    axes = [pa.ListArray.from_arrays(offsets, axis) for axis in lon_lat.T]
    rings = pa.StructArray.from_arrays(axes, ["lons", "lats"])
    polygons = pa.ListArray.from_arrays(_list_offsets(like.flatten()), rings)
    return pa.ListArray.from_arrays(_list_offsets(like), polygons, mask=like.is_null())


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))])
