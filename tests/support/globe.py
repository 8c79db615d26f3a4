"""Reference geometry, independent of the library: iteration, winding numbers and integration."""

import json
import re
from functools import cache
from itertools import combinations

import numpy as np

A, F = 6378137.0, 1 / 298.257223563
B, E2 = A * (1 - F), F * (2 - F)
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def point_of(row) -> tuple[float, float] | None:
    """Return the row's (lat, lon), or None if either is null or out of range."""
    if (
        None in (row.latitude, row.longitude)
        or abs(row.latitude) > 90
        or abs(row.longitude) > 180
    ):
        return None
    return float(row.latitude), float(row.longitude)


def vincenty(start, ends) -> np.ndarray:
    """Return geodesic distances in metres from one or many (lat, lon) points to many.

    Results are only approximate for nearly antipodal points.
    """
    (lat1, lon1), (lat2, lon2) = (
        np.radians(np.reshape(p, (-1, 2))).T for p in (start, ends)
    )
    u1, u2 = (np.arctan((1 - F) * np.tan(lat)) for lat in (lat1, lat2))
    s1 = np.sin(u1)
    c1 = np.cos(u1)
    s2 = np.sin(u2)
    c2 = np.cos(u2)
    lam = delta_lon = lon2 - lon1
    for _ in range(8):
        sin_sigma = np.hypot(c2 * np.sin(lam), c1 * s2 - s1 * c2 * np.cos(lam))
        cos_sigma = s1 * s2 + c1 * c2 * np.cos(lam)
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = c1 * c2 * np.sin(lam) / np.maximum(sin_sigma, 1e-300)
        cos_sq_alpha = np.maximum(1 - sin_alpha**2, 1e-16)
        cos_2sm = cos_sigma - 2 * s1 * s2 / cos_sq_alpha
        c = F / 16 * cos_sq_alpha * (4 + F * (4 - 3 * cos_sq_alpha))
        series = sigma + c * sin_sigma * (
            cos_2sm + c * cos_sigma * (2 * cos_2sm**2 - 1)
        )
        lam = delta_lon + (1 - c) * F * sin_alpha * series
    u_sq = cos_sq_alpha * (A**2 - B**2) / B**2
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    term3 = b / 6 * cos_2sm * (4 * sin_sigma**2 - 3) * (4 * cos_2sm**2 - 3)
    return (
        B
        * a
        * (
            sigma
            - b
            * sin_sigma
            * (cos_2sm + b / 4 * (cos_sigma * (2 * cos_2sm**2 - 1) - term3))
        )
    )


def unit(lon_lat) -> np.ndarray:
    lon, lat = np.radians(np.reshape(lon_lat, (-1, 2))).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


class BruteForcePlaces:
    """Brute-force spatial search over the rows that have valid coordinates."""

    def __init__(self, rows):
        self.rows = [row for row in rows if point_of(row)]
        self.points = np.reshape([point_of(row) for row in self.rows], (-1, 2))
        self.vectors = unit(self.points[:, ::-1])

    def within(self, point, radius_m: float) -> list[tuple]:
        """Return (row, distance in metres) for each row within the radius."""
        prefilter = (
            np.linalg.norm(self.vectors - unit(point[::-1]), axis=1) * 6.3e6 <= radius_m
        )
        candidates = np.flatnonzero(prefilter)
        distances = vincenty(point, self.points[candidates])
        return [
            (self.rows[i], float(d))
            for i, d in zip(candidates, distances)
            if d <= radius_m
        ]

    def inside(self, wkt: str | None) -> list:
        return [
            self.rows[i]
            for i in np.flatnonzero(polygon_contains(polygon(wkt), self.vectors))
        ]


@cache
def polygon(wkt: str | None) -> list | None:
    """Parse WKT into nested lists of parts, rings and [lon, lat], or return None if unusable."""
    match = re.fullmatch(
        r"\s*(multi)?polygon\s*(\(.*\))\s*", wkt or "", re.I | re.S | re.A
    )
    if not match:
        return None
    coords_text = re.sub(
        rf"({NUMBER_PATTERN})\s+({NUMBER_PATTERN})",
        lambda m: f"({float(m[1])},{float(m[2])})",
        match[2],
    )
    try:
        parts = json.loads(coords_text.replace("(", "[").replace(")", "]"))
        parts = parts if match[1] else [parts]
        rings = [np.array(ring, dtype=float) for part in parts for ring in part]
    except (ValueError, TypeError):
        return None
    is_valid = all(parts) and all(
        ring.shape[1:] == (2,)
        and len(ring) >= 4
        and (ring[0] == ring[-1]).all()
        and (np.abs(ring) <= (180, 90)).all()
        for ring in rings
    )
    return (
        parts
        if is_valid and rings and _find_hemisphere_centre(parts) is not None
        else None
    )


def _find_hemisphere_centre(parts) -> np.ndarray | None:
    """Return the centre of a hemisphere that contains every vertex, or None if there is none.

    Tries the mean vertex first, then the centres of spherical caps through two or three vertices.
    """
    vertices = unit([position for part in parts for ring in part for position in ring])
    candidates = [vertices.sum(axis=0)]
    if (vertices @ candidates[0]).min() <= 1e-9:
        candidates += [a + b for a, b in combinations(vertices, 2)]
        normals = [np.cross(b - a, c - a) for a, b, c in combinations(vertices, 3)]
        candidates += normals + [-normal for normal in normals]
    return next((c for c in candidates if (vertices @ c).min() > 1e-9), None)


def polygon_contains(parts, vectors: np.ndarray) -> np.ndarray:
    """Return a mask of the unit vectors inside the polygon, using each ring's winding number."""
    inside = np.zeros(len(vectors), dtype=bool)
    if parts is None:
        return inside
    centre = _find_hemisphere_centre(parts)
    min_dot = (
        unit([p for part in parts for ring in part for p in ring]) @ centre
    ).min()
    for i in np.flatnonzero(vectors @ centre >= min_dot * (1 - 1e-12)):
        if (
            min(
                distances_to_line_m(ring, vectors[i]) for part in parts for ring in part
            )
            > 1e-5
        ):
            in_rings = [
                [_ring_contains(ring, vectors[i]) for ring in part] for part in parts
            ]
            inside[i] = any(
                in_shell and not any(in_holes) for in_shell, *in_holes in in_rings
            )
    return inside


def _ring_contains(ring, vector: np.ndarray) -> bool:
    rays = unit(ring) - vector
    rays -= np.outer(rays @ vector, vector)
    angles = np.arctan2(
        np.cross(rays[:-1], rays[1:]) @ vector, (rays[:-1] * rays[1:]).sum(axis=1)
    )
    return round(angles.sum() / (2 * np.pi)) % 2 == 1


def distances_to_line_m(line, vectors: np.ndarray) -> np.ndarray:
    """Return distances in metres from nearby unit vectors to a polyline of [lon, lat]."""
    vertices = unit(line)
    normals = np.cross(vertices[:-1], np.diff(vertices, axis=0))
    normals /= np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), 1e-300)
    offsets = np.reshape(vectors, (-1, 1, 3)) - vertices
    past_start = (np.cross(normals, vertices[:-1]) * offsets[:, :-1]).sum(axis=2) > 0
    before_end = (np.cross(normals, vertices[1:]) * offsets[:, 1:]).sum(axis=2) < 0
    cross_track = np.abs((normals * offsets[:, :-1]).sum(axis=2))
    edge_distances = np.where(past_start & before_end, cross_track, np.inf)
    return np.hstack([np.linalg.norm(offsets, axis=2), edge_distances]).min(axis=1) * A


def _project_to_tangent_plane(parts, vectors: np.ndarray) -> np.ndarray:
    normal = _find_hemisphere_centre(parts) / np.linalg.norm(
        _find_hemisphere_centre(parts)
    )
    return vectors @ np.linalg.svd([normal])[2][1:].T / (vectors @ normal)[:, None]


def area_m2(parts) -> float:
    """Integrate the ellipsoid's area element over a fine triangular mesh of the polygon."""
    steps = 24
    mesh = [(i, j) for i in range(steps) for j in range(steps - i)]
    mesh = [(i + 1 / 3, j + 1 / 3) for i, j in mesh] + [
        (i + 2 / 3, j + 2 / 3) for i, j in mesh if i + j < steps - 1
    ]
    barycentric = np.array(mesh) / steps

    def ring_area(ring) -> float:
        vertices = unit(ring)
        edges = np.stack([vertices[1:-1], vertices[2:]], axis=1) - vertices[0]
        samples = vertices[0] + barycentric @ edges
        norms = np.linalg.norm(samples, axis=2)
        element = B**2 / (1 - E2 * (samples[..., 2] / norms) ** 2) ** 2 / norms**3
        return abs(
            np.cross(edges[:, 0], edges[:, 1]) @ vertices[0] @ element.mean(axis=1) / 2
        )

    total = sum(
        ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in parts
    )
    return float(total) if total > 1e-4 else 0.0


def perimeter_m(parts) -> float:
    rings = [np.array(ring)[:, ::-1] for part in parts for ring in part]
    return float(sum(vincenty(ring[:-1], ring[1:]).sum() for ring in rings))


def polygons_overlap(left, right) -> bool:
    """Return whether the interiors of two polygons overlap.

    Runs a scanline between all vertices and edge intersections, looking for a span inside both.
    """

    def project_edges(parts) -> np.ndarray:
        rings = [
            _project_to_tangent_plane(left + right, unit(ring)) * A
            for part in parts
            for ring in part
        ]
        return np.concatenate(
            [np.stack([ring[:-1], ring[1:]], axis=1) for ring in rings]
        )

    def get_interior_spans(edges: np.ndarray, y: float) -> np.ndarray:
        (x1, x2), (y1, y2) = edges[(edges[:, 0, 1] > y) != (edges[:, 1, 1] > y)].T
        return np.sort(x1 + (y - y1) / (y2 - y1) * (x2 - x1)).reshape(-1, 2)

    left_edges = project_edges(left)
    right_edges = project_edges(right)
    (p, p_end), (q, q_end) = (left_edges @ (1, 1j)).T[:, :, None], (
        right_edges @ (1, 1j)
    ).T
    with np.errstate(all="ignore"):
        t = (np.conj(q - p) * (q_end - q)).imag / (
            np.conj(p_end - p) * (q_end - q)
        ).imag
        intersection_ys = (p + t * (p_end - p)).imag[(t > 0) & (t < 1)]
    event_ys = np.unique(
        [*left_edges[:, 0, 1], *right_edges[:, 0, 1], *intersection_ys]
    )
    return any(
        min(a[1], b[1]) - max(a[0], b[0]) > 1e-4
        for y in ((event_ys[:-1] + event_ys[1:]) / 2)[np.diff(event_ys) > 1e-4]
        for a in get_interior_spans(left_edges, y)
        for b in get_interior_spans(right_edges, y)
    )
