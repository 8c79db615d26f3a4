"""Pure-Python reference implementations of the text parsers and search rules."""

import csv
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from types import SimpleNamespace

from placemill.schema import PLACE_COLUMNS
from tests.support import globe
from tests.support.tables import trim_spaces, fold

DEFAULT_POINT = (33.450225360548245, -111.94701703275423)
ATTRIBUTES = {
    "Country": "country_code",
    "Region": "region",
    "City": "city",
    "POICategory": "top_category",
    "POIName": "location_name",
}
DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


@cache
def edits(one: str, other: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(other) + 1))
    for i, a in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, b in enumerate(other):
            costs.append(
                min(prev_costs[j] + (a != b), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def parse_strict_json(text: str | None):
    try:
        return json.loads(text or "", parse_constant=int)
    except ValueError:
        return None


def number(text: str | None) -> float | None:
    return (
        float(text) if re.fullmatch(globe.NUMBER_PATTERN, trim_spaces(text)) else None
    )


def coordinate(text: str | None) -> Decimal | None:
    if number(text) is None or abs(number(text)) > 1e7:
        return None
    rounded = Decimal(trim_spaces(text)).quantize(Decimal("1e-15"), ROUND_HALF_UP) + 0
    return rounded if abs(rounded) < 10**6 else None


def parse_csv_record(line: str) -> tuple | None:
    """Parse a CSV line into its 17 typed values, or return None if it is malformed."""
    if '"' in re.sub(r'(?:^|(?<=,))"(?:[^"]|"")*+"(?=,|\Z)', "", line):
        return None
    fields = [field or None for field in next(csv.reader([line]))]
    if len(fields) != len(PLACE_COLUMNS):
        return None
    values = list(fields)
    is_integer = re.fullmatch("[+-]?[0-9]+", trim_spaces(fields[7]))
    values[7] = (
        int(fields[7]) if is_integer and -(2**31) <= int(fields[7]) < 2**31 else None
    )
    values[9], values[10] = coordinate(fields[9]), coordinate(fields[10])
    return tuple(values) if values.count(None) == fields.count(None) else None


def parse_delivered_lines(tables) -> list[SimpleNamespace]:
    """Return every physical line with its file name, parse outcome and parsed record."""
    lines = []
    for row in tables.rows("poi_file_lines"):
        for text in re.split("\r\n|\r|\n", row.line_text):
            skipped = text in ("", ",".join(PLACE_COLUMNS))
            record = None if skipped else parse_csv_record(text)
            outcome = "skipped" if skipped else "accepted" if record else "rejected"
            lines.append(
                SimpleNamespace(
                    file=row.file_name, text=text, outcome=outcome, record=record
                )
            )
    return lines


@cache
def open_minutes(hours: str | None) -> set[int]:
    """Return the minutes of the week a place is open, or an empty set if its hours are invalid."""
    schedule = parse_strict_json(hours)
    minutes = set()
    for day, intervals in schedule.items() if isinstance(schedule, dict) else ():
        if day not in DAYS or not isinstance(intervals, str):
            return set()
        for interval in intervals.split(","):
            match = re.fullmatch(
                "([0-9]{2}):([0-5][0-9])-([0-9]{2}):([0-5][0-9])", interval
            )
            if not match:
                return set()
            start, end = (int(match[i]) * 60 + int(match[i + 1]) for i in (1, 3))
            if start >= 1440 or end > 1440:
                return set()
            offset = DAYS.index(day) * 1440 + start
            minutes.update(
                (offset + n) % 10080 for n in range((end - start - 1) % 1440 + 1)
            )
    return minutes


def given(criteria: dict, key: str) -> str | None:
    value = criteria.get(key)
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=",:")
    )


def parse_area_tokens(criteria: dict) -> list[str]:
    return [
        token for token in trim_spaces(given(criteria, "Area")).split(" ") if token
    ][:2]


def requests(tables) -> list:
    return list(
        {row.request_id: row for row in tables.rows("search_requests")}.values()
    )


def is_empty_request(text: str | None) -> bool:
    return not trim_spaces(text) or parse_strict_json(text) == []


def route_request(text: str | None) -> tuple[str, str | None]:
    """Return a request's search mode and its validation error, if any."""
    criteria = parse_strict_json(text)
    if is_empty_request(text):
        return "default", None
    if not isinstance(criteria, dict):
        return "error", "not_object"
    point = [number(token) for token in parse_area_tokens(criteria)]
    radius = number(trim_spaces(given(criteria, "LocationRadius")) or "0")
    wkt = trim_spaces(given(criteria, "WktPolygon"))
    if None in (*point, radius) or not 0 <= radius < math.inf:
        return "error", "bad_number"
    if any(abs(value) > limit for value, limit in zip(point, (90, 180))):
        return "error", "bad_number"
    if len(point) == 1:
        return "error", "Exact location has to contain Latitude and Longitude"
    if bool(point) != bool(radius):
        return "error", "Please complet Exact location with given radius"
    if point:
        return "radius", None
    if wkt:
        return ("polygon", None) if globe.polygon(wkt) else ("error", "bad_polygon")
    return "attributes", None


def filter_by_attributes(rows: list, criteria: dict) -> list:
    for key, column in ATTRIBUTES.items():
        if (value := given(criteria, key)) is not None:
            filter_value = fold(value) or (None if key == "POICategory" else "")
            rows = [row for row in rows if fold(getattr(row, column)) == filter_value]
    return rows


def find_matching_rows(
    text: str | None, rows: list, places: globe.BruteForcePlaces
) -> list:
    """Return the staging rows that match a search request."""
    mode = route_request(text)[0]
    criteria = parse_strict_json(text)
    if mode == "default":
        return [row for row, _ in places.within(DEFAULT_POINT, 200)]
    if mode == "radius":
        point = [number(token) for token in parse_area_tokens(criteria)]
        return [
            row
            for row, _ in places.within(
                point, number(given(criteria, "LocationRadius"))
            )
        ]
    if mode == "polygon":
        return places.inside(criteria["WktPolygon"])
    return filter_by_attributes(rows, criteria) if mode == "attributes" else []


def get_valid_probes(tables) -> list:
    probes = tables.rows("point_probes")
    return [p for p in probes if globe.point_of(p) and 0 < (p.radius_m or 0) < math.inf]


def compute_catchments(tables, rows: list | None = None) -> list[tuple]:
    """Return each valid probe with the (row, distance) pairs within its radius.

    Searches the staging table unless ``rows`` is given.
    """
    places = globe.BruteForcePlaces(tables.rows("poi_stage") if rows is None else rows)
    return [
        (p, places.within(globe.point_of(p), p.radius_m))
        for p in get_valid_probes(tables)
    ]


def sort_by_distance(matches: Iterable[tuple]) -> list[tuple]:
    return sorted(matches, key=lambda pair: (round(pair[1], 6), pair[0].row_id))


def changes(tables) -> list:
    deduplicated = {row.change_id: row for row in tables.rows("poi_changes")}.values()
    return sorted(deduplicated, key=lambda row: (row.changed_at, row.change_id))


def build_timelines(tables) -> dict[str, list]:
    """Map each place ID to its staged row, if any, followed by its changes in time order."""
    staged = {
        fold(r.id): r for r in sorted(tables.rows("poi_stage"), key=lambda r: r.row_id)
    }
    defaults = {"change_id": None, "changed_at": datetime.min, "is_delete": False}
    events = [
        SimpleNamespace(**vars(row), **defaults) for row in staged.values()
    ] + changes(tables)
    return group_by(
        (event for event in events if fold(event.id)), lambda event: fold(event.id)
    )


def feature(row) -> dict:
    category = trim_spaces(row.top_category) or None
    point = {"type": "Point", "coordinates": [row.longitude, row.latitude]}
    return {
        "type": "Feature",
        "geometry": point if globe.point_of(row) else None,
        "properties": {
            "id": str(row.row_id),
            "ParentId": trim_spaces(row.parent_id),
            "CountryCode": trim_spaces(row.country_code),
            "City": trim_spaces(row.city),
            "Region": trim_spaces(row.region),
            "TopCategory": category,
            "SubCategory": category and trim_spaces(row.sub_category) or None,
            "PolygonWkt": trim_spaces(row.polygon_wkt),
            "LocationName": trim_spaces(row.location_name),
            "PostalCode": str(row.postal_code or 0),
            "OperationHours": trim_spaces(row.operation_hours),
        },
    }
