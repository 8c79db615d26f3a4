"""Small tables of edge-case rows. All data is synthetic, including the malformed text.

The data is skewed: a third of the places, changes and searches share one location, id or caller.
The rest are located near the pole, the antimeridian, the equator and the default position.
"""

import json
import math
import random
from datetime import datetime, timedelta

from placemill.schema import PLACE_COLUMNS

TOWNS = {
    "Velmora Springs": (33.450225, -111.947017),
    "Datum": (0.0, 0.0),
    "Morrow": (-36.5, 179.9995),
    "Ñorth Ènd": (89.9985, 40.0),
    "Кестадба": (58.04, 72.3),
}
HOT_SPOT = (33.4509, -111.9462)
NAMES = [
    "Café Ola",
    "CAFÉ OLA ",
    "Cafe Olaf",
    "Kafe Ol",
    "a",
    "ab",
    "😀 Bar",
    "😀😀 Bar",
    'Say "hi"\\\n',
]
CATEGORIES = ["Food Markets", " food markets", "Eating Places", "Ferries", "\tFerries"]

HOURS = [
    '{"Mon":"08:00-12:30,12:30-18:00","Tue":"09:00-17:00,10:00-11:00"}',
    '{"Sun":"22:00-02:00","Mon":"01:00-03:00","Sat":"10:00-10:00"}',
    ' {"Sun":"18:00-00:00"} ',
    json.dumps(
        dict.fromkeys(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"], "00:00-24:00")
    ),
    '{"Mon":"never","Mon":"06:00-22:00"}',
    '{"Mon":"06:00-22:00","Mon":"never"}',
    '{"Mon":"06:00-22:00","Tue":null}',
    '{"Mon":"06:00-22:00","tue":"06:00-22:00"}',
    '{"Mon":"24:00-02:00"}',
    '{"Mon":"06:00-24:01"}',
    '{"Mon":"06:00-22:00\\n"}',
    '{"Mon":"06:00-22:00,"}',
    '{"Mon":"06:00-22:00"} open',
    "{'Mon':'06:00-22:00'}",
    '[{"Mon":"06:00-22:00"}]',
    "{}",
]

UNUSABLE_POLYGONS = [
    "POLYGON EMPTY",
    "POINT (1 2)",
    "POLYGON ((0 0, 1 0, 1 1))",
    "POLYGON ((0 0, 1 0, 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 0, 1 1, 0 1, 0",
    "POLYGON ((0 0, 1 0, 1 91, 0 0))",
    "POLYGON ((0 0, 181 0, 1 1, 0 0))",
    "POLYGON ((0 0, 1e999 0, 1 1, 0 0))",
    "POLYGON ((0 0, NaN 0, 1 1, 0 0))",
    "POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))",
    "POLYGON ((0 0, 1 0, 1 1, 0 0)) and more",
    "POLYGON (((0 0, 1 0, 1 1, 0 0)))",
    "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    "MULTIPOLYGON (EMPTY, ((0 0, 1 0, 1 1, 0 0)))",
    "POLYGON ((0 30, 90 -30, 180 30, -90 -30, 0 30))",
]
SMALL_POLYGONS = [
    "POLYGON ((0 0, 0.001 0, 0.001 0.001, 0 0.001, 0 0))",
    "\tpolygon((0 0,0 .001,1E-3 +0.001,0.001 0,0.0 -0.)) \n",
    "POLYGON ((0.001 0, 0.002 0, 0.002 0.001, 0.001 0.001, 0.001 0))",
    "POLYGON ((-0.001 -0.001, 0 -0.001, 0 0, -0.001 0, -0.001 -0.001))",
    "POLYGON ((-0.002 -0.002, 0.003 -0.002, 0.003 0.003, -0.002 0.003, -0.002 -0.002),"
    " (0 0, 0.001 0, 0.001 0.001, 0 0.001, 0 0))",
    "POLYGON ((0 0, 0 0.001, 0 0.002, 0 0))",
    "POLYGON ((0 89.998, 120 89.998, -120 89.998, 0 89.998))",
    "MULTIPOLYGON (((179.999 -36.501, -179.999 -36.501, -179.999 -36.499, 179.999 -36.499,"
    " 179.999 -36.501)), ((179.99 -36.5, 179.998 -36.5, 179.998 -36.49, 179.99 -36.5)))",
]
LARGE_POLYGONS = [
    "POLYGON ((-120 20, -60 -10, 80 50, -120 20))",
    # The vertices cluster at one end, so the other end is outside the hemisphere around their mean.
    "POLYGON ((-80 0, " + ", ".join(f"80 {lat}" for lat in range(-8, 9)) + ", -80 0))",
]

CRITERIA = [
    None,
    "  ",
    "[ ]",
    "{}",
    "\t",
    "null",
    "7",
    '"City"',
    '{"City":"Datum"',
    '{"City":"Datum"}}',
    '{"City":"Datum"}] x',
    '{"City":"Datum"},{"City":"Morrow"}',
    '{"City":"Datum",}',
    "{'City':'Datum'}",
    '{"City":"Da\ttum"}',
    '{"LocationRadius":NaN}',
    '[{"City":"Datum","LocationRadius":"5"},7,"{\\"City\\":\\"x\\"}",null,[{}],{},{}]',
    '[{"City":"Datum"},]',
    '{"city":"Datum","View":{"City":"Morrow"}}',
    '{"City":"Morrow","City":" DATUM ","POIName":null}',
    '{"City":"\\u00f1orth \\u00e8nd","POICategory":"FERRIES"}',
    '{"City":"","Region":"zv"}',
    '{"POICategory":" "}',
    '{"Country":"XA","Region":"ZV","City":"Datum","POICategory":"Ferries","POIName":"ab"}',
    '{"City":7,"POIName":[1,{"a":true}],"Region":false}',
    '{"City":"Datun","POICategory":"Ferries"}',
    '{"City":"Velmora Sprigns","POICategory":"Ferries"}',
    '{"City":"Atlantis","POICategory":"Ferries"}',
    '{"City":"Datum","POICategory":"Zoos"}',
    '{"City":"Datum","Area":" ","LocationRadius":0,"WktPolygon":""}',
    '{"Area":"0 0","LocationRadius":150}',
    '{"Area":"  33.4509   -111.9462 9 ","LocationRadius":" 1e2 ","City":"Morrow"}',
    '{"Area":"90 0","LocationRadius":200.5,"WktPolygon":"x"}',
    '{"Area":"-36.5 -180","LocationRadius":120}',
    '{"Area":"10 10","LocationRadius":9000000}',
    '{"Area":"0 10","LocationRadius":50}',
    '{"Area":"1e-999999999 0.0000000000000005","LocationRadius":1}',
    '{"Area":33.5,"LocationRadius":50}',
    '{"Area":"33.4509 -111.9462"}',
    '{"LocationRadius":50}',
    '{"Area":"91 0","LocationRadius":50}',
    '{"Area":"1e7 0","LocationRadius":50}',
    '{"Area":"1, 2","LocationRadius":50}',
    '{"Area":"1 2","LocationRadius":-5}',
    '{"Area":"1 2","LocationRadius":"5d"}',
    '{"Area":"1 2","LocationRadius":"1e999"}',
    *(
        json.dumps({"WktPolygon": wkt})
        for wkt in SMALL_POLYGONS + UNUSABLE_POLYGONS[:3]
    ),
]

_LINE_TEMPLATE = 'p1,,"A, ""B""",b1,Food,"",t,{},Ola ,{},2,XA,Datum,ZV," ",POLYGON,"POLYGON ((0 0, 1 1))"'
LINES = [
    ",".join(PLACE_COLUMNS),
    "",
    " ",
    "," * 16,
    "," * 15,
    "," * 17,
    *(
        _LINE_TEMPLATE.format(postal_code, "1")
        for postal_code in ["007", " -7 ", '"+7"', "", " ", "7.0", "2147483648", "7\t"]
    ),
    *(
        _LINE_TEMPLATE.format("7", latitude)
        for latitude in [
            "-0.0000000000000005",
            " 1e2 ",
            ".5",
            "1." + "3" * 60,
            "999999.9999999999999999",
        ]
        + ['"1,5"', "NaN", "1d", "1e999999999999", '""']
    ),
    _LINE_TEMPLATE.format("7", "1")[:-1],
    _LINE_TEMPLATE.format("7", "1").replace("Ola", 'O"la'),
    _LINE_TEMPLATE.format("7", "1").replace('"",t', '"" ,t'),
    _LINE_TEMPLATE.format("1", "1")
    + "\n\n"
    + _LINE_TEMPLATE.format("2", "2")
    + "\r\nrest",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the eight place-related tables and two synthetic text tables as lists of rows."""
    generator = _TestDataGenerator()
    stage_rows = generator.stage()
    polygons = [None, *UNUSABLE_POLYGONS, *SMALL_POLYGONS * 2, *LARGE_POLYGONS]
    polygons += [
        generator.star(generator.near(centre), 150)
        for centre in [*TOWNS.values(), HOT_SPOT] * 2
    ]
    file_names = ["a.csv", "_b c+d%41/é=.csv", ""]
    lines = [
        (name, line)
        for name in file_names
        for line in LINES
        if name == "a.csv" or generator.chance(0.5)
    ]
    words = [f"word{n}" for n in range(60)]
    texts = [None, "", "Two words", "two\tWORDS", " ".join(words), " ".join(words[1:])]
    texts.append(" ".join([*words[:5], "aside", *words[5:10]]))
    return {
        "documents": [{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        "benchmark": [
            {"item_id": 1, "text": " ".join(words[:12])},
            {"item_id": 2, "text": "two"},
        ],
        "poi_stage": stage_rows,
        "poi_file_lines": [
            {"line_id": n, "file_name": name, "line_text": line}
            for n, (name, line) in enumerate(lines)
        ],
        "poi_changes": generator.redelivered(
            [generator.change(n, stage_rows) for n in range(1, 240)]
        ),
        "search_requests": generator.redelivered(
            [generator.request(n, criteria) for n, criteria in enumerate(CRITERIA * 3)]
        ),
        "point_probes": [generator.probe(n, stage_rows) for n in range(120)],
        "polygon_probes": [
            {"area_id": n, "polygon_wkt": wkt} for n, wkt in enumerate(polygons)
        ],
        "audit_log": [generator.log_entry(n) for n in range(5, 400, 2)],
        "match_labels": [generator.label(n, stage_rows) for n in range(80)],
    }


class _TestDataGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def text(self, choices: list[str]) -> str | None:
        return (
            self.choice([None, "", "  "]) if self.chance(0.12) else self.choice(choices)
        )

    def time(self, hours: int) -> datetime:
        """Return a random 10-minute-aligned timestamp, starting the evening before US DST begins."""
        return datetime(2025, 3, 8, 20) + timedelta(
            minutes=10 * self.randrange(hours * 6)
        )

    def near(
        self, centre: tuple, distance_m: float = 250, bearing: float | None = None
    ) -> tuple:
        arc = (
            distance_m if bearing is not None else distance_m * self.random()
        ) / 6.37e6
        bearing = self.uniform(0, math.tau) if bearing is None else bearing
        lat = math.radians(centre[0])
        north = math.sin(arc) * math.cos(bearing)
        east = math.sin(arc) * math.sin(bearing)
        x = math.cos(lat) * math.cos(arc) - math.sin(lat) * north
        z = math.sin(lat) * math.cos(arc) + math.cos(lat) * north
        lon = (centre[1] + math.degrees(math.atan2(east, x)) + 180) % 360 - 180
        return round(math.degrees(math.atan2(z, math.hypot(x, east))), 9), round(lon, 9)

    def star(self, centre: tuple, radius_m: float) -> str:
        n_vertices = self.choice([3, 4, 7, 70])
        bearings = [
            math.tau * (n + self.uniform(0, 0.4)) / n_vertices
            for n in range(n_vertices)
        ]
        ring = [
            self.near(centre, radius_m * self.uniform(0.5, 1), bearing)
            for bearing in bearings
        ]
        ring = [*ring, ring[0]][:: self.choice([1, -1])]
        return "POLYGON ((" + ", ".join(f"{lon} {lat}" for lat, lon in ring) + "))"

    def record(self) -> dict:
        city = self.choice(list(TOWNS))
        point = self.near(TOWNS[city])
        if self.chance(1 / 3):
            city = "Velmora Springs"
            point = self.choice([HOT_SPOT, self.near(HOT_SPOT, 20)])
        footprint_wkt = self.star(self.near(point, 12), 15)
        if self.chance(0.12):
            point = self.choice(
                [
                    point[::-1],
                    (-point[0], point[1]),
                    (None, 1),
                    (1, None),
                    (95, 0),
                    (0, 0),
                ]
                + [(90, 0), (90, 77), (-36.5, 180), (-36.5, -180), (0.0005, 0.001)]
            )
        return {
            "brand": self.text(["Acme", "ACME ", "Bolt", "b1", "Indie", "Zed", None]),
            "brand_id": self.text(
                [f"b{n}" for n in range(1, 400)] + ["B1", "acme", None] * 40
            ),
            "top_category": self.text(CATEGORIES),
            "sub_category": self.text(["Kiosk", "kiosk", "Hall", "1:x"]),
            "category_tags": self.text(["a, B ,,b,A", " , ", "x\t,é,É", "t," * 600]),
            "postal_code": self.choice([None, 0, -4, 11, 11, 12, 13]),
            "location_name": self.text(
                NAMES + [f"Market Stall {self.randrange(999)}"] * 9
            ),
            "latitude": point[0],
            "longitude": point[1],
            "country_code": self.text(["XA", "xa", "XA", "XA", "XA", "0/7", "x" * 300]),
            "city": self.text([city, city.upper(), f" {city}"]),
            "region": self.text(["ZV", "zv ", "ZV", "Upper ZV"]),
            "operation_hours": self.text(HOURS[:4] * 3 + HOURS),
            "geometry_type": self.text(["POLYGON", "Point"]),
            "polygon_wkt": self.text(
                [footprint_wkt] * 60 + SMALL_POLYGONS + UNUSABLE_POLYGONS
            ),
        }

    def stage(self) -> list[dict]:
        """Generate staging rows with edge cases in the parent hierarchy.

        Ids 0-39 form one chain, 40-42 form a cycle with a chain of descendants, and a third of
        the rest are children of 0.
        """
        parents = {n: n - 1 for n in range(1, 46)} | {
            0: None,
            40: 42,
            46: 46,
            47: 999,
            48: 47,
        }
        rows = []
        for n in range(330):
            parent = parents.get(n, self.choice([0, None, self.randrange(60)]))
            place_id = f"p{n}" if n < 300 else self.text(["P60 ", "p61"])
            parent_id = None if parent is None else f" P{parent}"
            rows.append(self.record() | {"id": place_id, "parent_id": parent_id})
        rows += self.choices(rows[50:], k=15)
        return [row | {"row_id": 3 * n - 20} for n, row in enumerate(rows)]

    def change(self, change_id: int, stage_rows: list[dict]) -> dict:
        place_id = (
            "p5"
            if self.chance(1 / 3)
            else self.text([f"P{n}" for n in range(280, 320)])
        )
        is_delete = self.chance(0.2)
        record = (
            {}
            if is_delete
            else self.choice([self.record(), stage_rows[5], stage_rows[290]])
        )
        changed_at = self.time(self.choice([6, 400]))
        return record | {
            "change_id": change_id,
            "id": place_id,
            "is_delete": is_delete,
            "changed_at": changed_at,
            "received_at": changed_at + timedelta(hours=self.choice([0, 0, 5, 500])),
        }

    def request(self, request_id: int, criteria: str | None) -> dict:
        requested_at = self.time(30)
        return {
            "request_id": request_id,
            "caller_id": self.choice([7, 7, 7, 1, 2, None]),
            "requested_at": requested_at,
            "received_at": requested_at
            + timedelta(minutes=self.choice([0, 60, 61, 3000])),
            "criteria": criteria,
        }

    def probe(self, probe_id: int, stage_rows: list[dict]) -> dict:
        edge_case_radii = [None, 0.0, -5.0, math.nan, math.inf, 0.001, 8e6, 1e300]
        return self.choice([self.record(), self.choice(stage_rows)]) | {
            "probe_id": probe_id,
            "caller_id": self.choice([7, 7, None, self.randrange(30)]),
            "asked_at": None if self.chance(0.1) else self.time(self.choice([6, 400])),
            "radius_m": (
                edge_case_radii[probe_id]
                if probe_id < 8
                else self.choice([25.0, 90.0, 400.0])
            ),
        }

    def log_entry(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "log_type": self.choice([2] * 9 + [1, 3, 9, None]),
            "log_event_desc": self.text(
                ["No code: Datum", "no code : a:b", "Empty field", ":"]
            ),
            "data_id": self.text(["p5", " P5", "gone"]),
            "logged_at": None if self.chance(0.05) else self.time(500),
        }

    def label(self, label_id: int, stage_rows: list[dict]) -> dict:
        row_id_a = self.choice(stage_rows)["row_id"]
        row_id_b = self.choice(
            [row_id_a, row_id_a, self.choice(stage_rows)["row_id"]] * 4 + [None, 10**9]
        )
        same_place = self.choice([int(row_id_a == row_id_b)] * 8 + [None, 5])
        return {
            "label_id": label_id,
            "row_id_a": row_id_a,
            "row_id_b": row_id_b,
            "same_place": same_place,
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)
