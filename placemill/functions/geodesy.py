"""Points and distances on the WGS84 ellipsoid.

A *position* is an Earth-centred, Earth-fixed (ECEF) vector in metres. ECEF coordinates are
continuous at the poles and the antimeridian, so spatial jobs need no special case for either.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from placemill.functions.binding import let_sql, with_computed_columns
from placemill.functions.vectors import norm_sql

# WGS84 ellipsoid parameters.
EQUATORIAL_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_M = EQUATORIAL_RADIUS_M * (1 - FLATTENING)
MEAN_RADIUS_M = (2 * EQUATORIAL_RADIUS_M + POLAR_RADIUS_M) / 3
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)

# Upper bound on the distance between any two points.
HALF_CIRCUMFERENCE_M = math.pi * EQUATORIAL_RADIUS_M
# Up to this distance, converting a chord to an arc on the mean radius has relative error < 3e-7.
SHORT_RANGE_M = 150_000.0

_BISECTION_ITERATIONS = 44
_Z_ORDER_BITS = 24


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return expr(f"""{latitude} is not null and {latitude} >= -90 and {latitude} <= 90
        and {longitude} is not null and {longitude} >= -180 and {longitude} <= 180""")


def z_order() -> Column:
    """Return the Z-order (Morton) index of ``latitude`` and ``longitude``, or null if invalid.

    Most nearby points get nearby indices.
    """

    def spread_bits(degrees: str) -> str:
        # Parsing a number's binary digits as base 4 inserts a zero between adjacent bits.
        quantized = f"bigint((double({degrees}) + 180D) / 361D * {2**_Z_ORDER_BITS})"
        return f"bigint(conv(bin({quantized}), 4, 10))"

    return when(
        is_valid_point(),
        expr(f"{spread_bits('latitude')} * 2 + {spread_bits('longitude')}"),
    )


def position_sql(latitude: str, longitude: str) -> str:
    """Return SQL for the ECEF position of a valid point, given in degrees as doubles.

    Equivalent coordinates at a pole or on the antimeridian are normalized to an identical vector.
    """
    longitude = f"if(abs({latitude}) = 90D or {longitude} = -180D, 180D, {longitude})"
    return _ellipsoid_position_sql(
        _reduced_latitude_sql(latitude), f"radians({longitude})"
    )


def positions_sql(latitudes: str, longitudes: str) -> str:
    """Return SQL for the ECEF positions of two equal-length coordinate arrays."""
    return f"""zip_with(transform({latitudes}, lat -> {_reduced_latitude_sql("lat")}), {longitudes},
        (beta, lon) -> {_ellipsoid_position_sql("beta", "radians(lon)")})"""


def _reduced_latitude_sql(latitude: str) -> str:
    return f"atan({1 - FLATTENING}D * tan(radians({latitude})))"


def _ellipsoid_position_sql(reduced_latitude: str, longitude: str) -> str:
    return f"""named_struct(
        'x', {EQUATORIAL_RADIUS_M}D * cos({reduced_latitude}) * cos({longitude}),
        'y', {EQUATORIAL_RADIUS_M}D * cos({reduced_latitude}) * sin({longitude}),
        'z', {POLAR_RADIUS_M}D * sin({reduced_latitude}))"""


def coordinates_sql(vector: str) -> str:
    """Return SQL for the ``struct<lon, lat>`` in the direction of a vector of any magnitude."""
    scaled_xy_norm = f"{1 - ECCENTRICITY_SQUARED}D * hypot({vector}.x, {vector}.y)"
    return f"""named_struct(
        'lon', degrees(atan2({vector}.y, {vector}.x)),
        'lat', degrees(atan2({vector}.z, {scaled_xy_norm})))"""


def to_position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert coordinates to an ECEF position, or null if they are invalid."""
    position = let_sql(
        lat=f"double({latitude})",
        lon=f"double({longitude})",
        result=position_sql("lat", "lon"),
    )
    return when(is_valid_point(latitude, longitude), expr(position))


def located(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Filter to rows with a valid ``latitude`` and ``longitude``, and add their ECEF position."""
    valid_df = df.filter(is_valid_point()).selectExpr(
        "*", "double(latitude) as _latitude", "double(longitude) as _longitude"
    )
    position = expr(position_sql("_latitude", "_longitude"))
    return with_computed_columns(valid_df, **{output_col: position}).drop(
        "_latitude", "_longitude"
    )


def chord_sql(a: str, b: str) -> str:
    """Return SQL for the chord length in metres, a lower bound on the geodesic distance."""
    return norm_sql(lambda axis: f"{a}.{axis} - {b}.{axis}")


def arc_sql(chord: str) -> str:
    """Return SQL for the arc length spanned by a chord of at most ``SHORT_RANGE_M``."""
    diameter = f"{2 * MEAN_RADIUS_M}D"
    return f"({diameter} * asin(least({chord} / {diameter}, 1D)))"


def distance_sql(a: str, b: str) -> str:
    """Return SQL for the geodesic distance between any two positions, in metres."""
    return let_sql(
        chord=chord_sql(a, b),
        result=f"if(chord > {SHORT_RANGE_M}D, {_geodesic_sql(a, b)}, {arc_sql('chord')})",
    )


def distance(a: str, b: str, up_to_m: float = HALF_CIRCUMFERENCE_M) -> Column:
    """Return the geodesic distance in metres, with relative error within 1e-6 up to ``up_to_m``.

    A limit of at most ``SHORT_RANGE_M`` selects a formula that compiles to a few instructions.
    Longer distances are then approximate, but still exceed the limit.
    """
    if up_to_m <= SHORT_RANGE_M:
        return expr(arc_sql(chord_sql(a, b)))
    return expr(distance_sql(a, b))


def _geodesic_sql(a: str, b: str) -> str:
    """Return SQL for the length of a long geodesic, using Vincenty's series (1975).

    The longitude on the auxiliary sphere is found by bisection, because the usual fixed-point
    iteration fails to converge near antipodes. Exact antipodes have no unique geodesic, so one
    endpoint is perturbed by a few centimetres.
    """
    endpoints = f"""named_struct(
        'sin1', {a}.z / {POLAR_RADIUS_M}D,
        'cos1', hypot({a}.x, {a}.y) / {EQUATORIAL_RADIUS_M}D,
        'sin2', if(abs({a}.z + {b}.z) < 0.05D, 0.05D - {a}.z, {b}.z) / {POLAR_RADIUS_M}D,
        'cos2', hypot({b}.x, {b}.y) / {EQUATORIAL_RADIUS_M}D,
        'apart', abs(atan2({a}.x * {b}.y - {a}.y * {b}.x, {a}.x * {b}.x + {a}.y * {b}.y)))"""

    def bind_arc_terms(omega: str, coefficient: str, result: str) -> str:
        return let_sql(
            omega=omega,
            sigma="""atan2(
                hypot(ends.cos2 * sin(omega),
                      ends.cos1 * ends.sin2 - ends.sin1 * ends.cos2 * cos(omega)),
                ends.sin1 * ends.sin2 + ends.cos1 * ends.cos2 * cos(omega))""",
            cos2_alpha="greatest(1D - pow(ends.cos1 * ends.cos2 * sin(omega) / sin(sigma), 2D), "
            "1e-15D)",
            k=coefficient,
            result=result,
        )

    f = f"{FLATTENING}D"
    cos_2sigma_m = "(cos(sigma) - 2D * ends.sin1 * ends.sin2 / cos2_alpha)"
    longitude_delta = f"""omega - (1D - k) * {f} * sqrt(1D - cos2_alpha)
        * (sigma + k * sin(sigma) * {cos_2sigma_m})"""
    bisection_step = bind_arc_terms(
        omega=f"below + least(pi() - ends.apart, pi() * {f}) * pow(0.5D, halving)",
        coefficient=f"{f} / 16D * cos2_alpha * (4D + {f} * (4D - 3D * cos2_alpha))",
        result=f"if({longitude_delta} <= ends.apart, omega, below)",
    )
    second_eccentricity_squared = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)
    length = bind_arc_terms(
        omega="below",
        coefficient=f"1D - 2D / (1D + sqrt(1D + {second_eccentricity_squared}D * cos2_alpha))",
        result=f"""{POLAR_RADIUS_M}D * (1D + k * k / 4D) / (1D - k) * (sigma - k * sin(sigma)
            * ({cos_2sigma_m} + k / 4D * cos(sigma) * (2D * pow({cos_2sigma_m}, 2D) - 1D)))""",
    )
    return let_sql(
        ends=endpoints,
        result=f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), ends.apart,
            (below, halving) -> {bisection_step}, below -> {length})""",
    )
