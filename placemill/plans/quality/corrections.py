"""Detect misplaced points and backfill missing points, localities, postal codes and brand ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from placemill.functions.binding import with_computed_columns
from placemill.functions.boxes import min_chord_to_box_sql
from placemill.functions.geodesy import distance, is_valid_point, located, to_position
from placemill.functions.polygons import bounding_box, interior_point, prepare_shape
from placemill.functions.text import normalize_columns, has_text
from placemill.operators.containment import filter_valid_polygons
from placemill.operators.joins import lookup_join
from placemill.operators.ordering import OrderedGroups
from placemill.operators.proximity import knn_join
from placemill.operators.ranking import top_n_per_group, most_frequent
from placemill.schema import COORDINATE
from placemill.sources.scratch import materialize

_CITY_KEY = ["country_code", "region", "city"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def compute_city_centres(places: DataFrame, min_points: int) -> DataFrame:
    """Compute the exact lower medians of each city's valid coordinates, for cities of any size."""
    axis_key = [*_CITY_KEY, "axis"]
    coordinates = places.filter(is_valid_point()).unpivot(
        _CITY_KEY, _COORDINATE_COLUMNS, "axis", "value"
    )
    ordered = OrderedGroups.of(
        coordinates.groupBy(*axis_key, "value").count(), axis_key, ["value"]
    )
    point_counts = ordered.rows.groupBy(*axis_key).agg(F.sum("count").alias("points"))
    return (
        lookup_join(
            ordered.with_running_total("so_far", col("count")).rows,
            point_counts,
            axis_key,
        )
        .filter((col("points") >= min_points) & (col("so_far") * 2 >= col("points")))
        .groupBy(*_CITY_KEY)
        .agg(
            *(
                expr(f"min(value) filter (where axis = '{axis}') as centre_{axis}")
                for axis in _COORDINATE_COLUMNS
            )
        )
    )


def find_misplaced_points(
    stage: DataFrame, max_distance_m: float = 100_000.0, min_points: int = 5
) -> DataFrame:
    """Find rows far from their city's centre and classify the likely coordinate error."""

    def is_near_centre(position_col: str) -> Column:
        return coalesce(
            distance("centre", position_col, max_distance_m) <= max_distance_m,
            lit(False),
        )

    places = stage.filter(has_text("city")).dropna(subset=_COORDINATE_COLUMNS)
    places = places.select(
        "row_id", *normalize_columns(*_CITY_KEY), *_COORDINATE_COLUMNS
    )
    centres = compute_city_centres(places, min_points)
    centres = materialize(
        centres.withColumn("centre", to_position("centre_latitude", "centre_longitude"))
    )
    outliers = with_computed_columns(
        places.join(centres, _CITY_KEY), own=to_position()
    ).filter(~is_near_centre("own"))
    candidates = with_computed_columns(
        outliers,
        swapped=to_position("longitude", "latitude"),
        other_latitude=to_position("-latitude", "longitude"),
        other_longitude=to_position("latitude", "-longitude"),
    )
    fault = (
        when(is_near_centre("swapped"), "swapped")
        .when(
            is_near_centre("other_latitude") | is_near_centre("other_longitude"),
            "mirrored",
        )
        .otherwise("unknown")
    )
    return candidates.select(
        "row_id",
        *_COORDINATE_COLUMNS,
        "centre_latitude",
        "centre_longitude",
        fault.alias("fault"),
    )


def propose_points(stage: DataFrame, max_distance_m: float = 1_000.0) -> DataFrame:
    """Propose an interior point for each row whose point is invalid or far from its footprint.

    Rows without a valid footprint are excluded. Zero-area footprints yield null coordinates.
    """
    footprints = with_computed_columns(
        filter_valid_polygons(stage), own=to_position(), box=bounding_box("polygon")
    )
    is_far = expr(min_chord_to_box_sql("own", "box")) > max_distance_m
    fault = when(isnull("own"), "no_valid_point").when(is_far, "far_from_footprint")
    invalid_df = footprints.withColumn("fault", fault).filter(col("fault").isNotNull())
    proposals = with_computed_columns(
        invalid_df,
        shape=prepare_shape("polygon"),
        point=interior_point("polygon", "shape"),
    )
    return proposals.select(
        "row_id",
        "fault",
        col("point.lat").cast(COORDINATE).alias("latitude"),
        col("point.lon").cast(COORDINATE).alias("longitude"),
    )


def propose_localities(
    stage: DataFrame, radius_m: float = 5_000.0, num_neighbours: int = 5
) -> DataFrame:
    """Propose a country, region and city for rows missing any of them, by nearest-neighbour vote.

    The nearest rows with all three values vote, unless they conflict with the row's existing
    values. Ties are broken by distance. Rows at (0, 0) are excluded from the search because
    suppliers use it as a placeholder for unknown locations.
    """
    places = stage.select(
        "row_id", *normalize_columns(*_CITY_KEY), *_COORDINATE_COLUMNS
    )
    has_locality = expr(" and ".join(f"{name} != ''" for name in _CITY_KEY))
    located_df = located(places.filter("latitude != 0 or longitude != 0"))
    centres = located_df.filter(~has_locality).select(
        "row_id", col("position").alias("centre"), struct(*_CITY_KEY).alias("given")
    )
    complete_df = located_df.filter(has_locality).selectExpr(
        "row_id as voter", *_CITY_KEY, "position"
    )
    vote_counts = (
        knn_join(
            centres,
            complete_df,
            radius_m,
            per=["row_id"],
            tie="voter",
            count=num_neighbours,
        )
        .filter(" and ".join(f"given.{name} in ('', {name})" for name in _CITY_KEY))
        .groupBy("row_id", *_CITY_KEY)
        .agg(count("*").alias("votes"), F.min("nearness").alias("nearness"))
    )
    top_localities = top_n_per_group(
        vote_counts, ["row_id"], [desc("votes"), "nearness"], 1
    )
    proposals = (
        places.filter(~has_locality)
        .select("row_id")
        .join(top_localities, "row_id", "left")
    )
    return proposals.select("row_id", *_CITY_KEY, "votes").fillna({"votes": 0})


def propose_postal_codes(stage: DataFrame, radius_m: float = 2_000.0) -> DataFrame:
    """Propose missing postal codes from the nearest neighbour in the same city that has one."""
    places = stage.filter(has_text("city")).select(
        "row_id", *normalize_columns("city"), "postal_code", *_COORDINATE_COLUMNS
    )
    missing_df = places.filter(isnull("postal_code"))
    donors = located(places.filter("postal_code > 0")).selectExpr(
        "row_id as donor_row_id", "city", "postal_code", "position"
    )
    centres = located(missing_df, "centre").select("row_id", "city", "centre")
    nearest = knn_join(
        centres, donors, radius_m, per=["row_id"], tie="donor_row_id", keys=["city"]
    )
    proposals = nearest.select("row_id", "postal_code", "donor_row_id", "distance_m")
    return missing_df.select("row_id").join(proposals, "row_id", "left")


def propose_brand_ids(stage: DataFrame) -> DataFrame:
    """Propose the brand's most frequent id for each branded row without a brand id."""
    branded_df = stage.filter(has_text("brand")).select(
        "row_id", *normalize_columns("brand", "brand_id")
    )
    brand_id_lookup = (
        branded_df.filter("brand_id != ''")
        .groupBy("brand", "brand_id")
        .count()
        .groupBy("brand")
        .agg(
            most_frequent("brand_id", "count").alias("brand_id"),
            F.max("count").alias("support"),
            (F.max("count") / F.sum("count")).alias("confidence"),
        )
    )
    missing_df = branded_df.filter("brand_id = ''").drop("brand_id")
    proposals = lookup_join(missing_df, brand_id_lookup, "brand").fillna({"support": 0})
    return proposals.select("row_id", "brand", "brand_id", "support", "confidence")
