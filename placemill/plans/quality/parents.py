"""Place hierarchy: parent link validation, root resolution and descendant aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from placemill.functions.binding import with_computed_columns
from placemill.functions.geodesy import distance, located, to_position
from placemill.functions.polygons import contains, prepare_shape
from placemill.functions.text import normalize_text, has_text, null_if_empty
from placemill.operators.containment import (
    point_in_polygon_join,
    prepare_areas,
    with_polygon,
)
from placemill.operators.forest import Forest
from placemill.operators.joins import semi_join
from placemill.operators.ranking import top_n_per_group
from placemill.plans.changes.current import get_latest_staged_places
from placemill.plans.footprints.measures import with_area
from placemill.sources.scratch import materialize


def audit_parent_links(stage: DataFrame, max_distance_m: float = 1_000.0) -> DataFrame:
    """Check that each parent id resolves to exactly one place and matches the child's location."""
    parent_key = normalize_text("parent_id").alias("parent_key")
    children = with_computed_columns(
        stage.filter(has_text("parent_id")), position=to_position()
    ).select(
        "row_id",
        parent_key,
        (normalize_text("parent_id") == normalize_text("id")).alias("is_self"),
        "position",
    )
    all_keys = stage.select(normalize_text("id").alias("parent_key"), "row_id")
    referenced_parents = (
        semi_join(all_keys, stage.filter(has_text("parent_id")).select(parent_key))
        .groupBy("parent_key")
        .agg(count("*").alias("namesakes"), F.max("row_id").alias("row_id"))
    )
    parents = materialize(
        with_polygon(referenced_parents.join(stage, "row_id")).select(
            col("parent_key").alias("key"),
            "namesakes",
            col("row_id").alias("parent_row_id"),
            to_position().alias("parent_position"),
            when(col("polygon").isNotNull(), prepare_shape("polygon")).alias("shape"),
        )
    )
    status = (
        when(col("is_self"), "self")
        .when(isnull("namesakes"), "orphan")
        .when(col("namesakes") == 1, "linked")
        .otherwise("ambiguous")
    )
    has_point = col("position").isNotNull()
    is_far = distance("position", "parent_position", max_distance_m) > max_distance_m
    return children.join(
        parents, expr("parent_key = key and not is_self"), "left"
    ).select(
        "row_id",
        status.alias("status"),
        "parent_row_id",
        when(has_point & col("parent_position").isNotNull(), is_far).alias("is_far"),
        when(has_point & col("shape").isNotNull(), contains("shape", "position")).alias(
            "inside_parent"
        ),
    )


def propose_parents(stage: DataFrame) -> DataFrame:
    """For each place without a parent, propose the smallest known parent that contains it.

    Places that are already parents are excluded, so accepting every proposal cannot create a cycle.
    """
    places = get_latest_staged_places(stage).withColumn(
        "parent", normalize_text("parent_id")
    )
    places = materialize(
        places.select("place_key", "parent", "latitude", "longitude", "polygon_wkt")
    )
    parent_keys = (
        places.filter("parent != ''").selectExpr("parent as place_key").distinct()
    )
    parent_footprints = with_area(semi_join(places, parent_keys)).filter(
        col("polygon").isNotNull()
    )
    parent_footprints = parent_footprints.selectExpr(
        "place_key as parent_key", "area_m2 as parent_area_m2", "polygon"
    )
    standalone_places = places.filter("parent = ''").join(
        parent_keys, "place_key", "left_anti"
    )
    candidates = point_in_polygon_join(
        prepare_areas(parent_footprints),
        located(standalone_places).select("place_key", "position"),
    )
    smallest_parents = top_n_per_group(
        candidates, ["place_key"], ["parent_area_m2", "parent_key"], 1
    )
    return smallest_parents.select("place_key", "parent_key", "parent_area_m2")


def find_root_places(stage: DataFrame) -> DataFrame:
    """Return each place's ``root_key``, ``depth`` and ``status`` (rooted, orphaned or cyclic)."""
    places = materialize(_places(stage).select("node", "parent"))
    forest = _build_forest(places)
    roots = places.join(forest.links, "node", "left_anti").selectExpr(
        "node as root", "if(parent = '', 'rooted', 'orphaned') as status"
    )
    descendant_nodes = forest.roots().join(roots, "root")
    root_nodes = roots.selectExpr("*", "root as node", "0L as depth")
    cyclic_nodes = forest.looping.withColumn("status", lit("cyclic"))
    return (
        descendant_nodes.unionByName(root_nodes)
        .unionByName(cyclic_nodes, allowMissingColumns=True)
        .selectExpr(
            "node as place_key", "root as root_key", "int(depth) as depth", "status"
        )
    )


def aggregate_descendants(stage: DataFrame) -> DataFrame:
    """Count each parent's descendants and their distinct brands and categories."""
    places = materialize(_places(stage))
    forest = _build_forest(places)
    child_counts = forest.sound_links().groupBy(col("parent").alias("node")).count()
    subtree_sizes = forest.descendants()
    distinct_counts = forest.distinct_below(
        places, ["brand", "category"], subtree_sizes
    )
    return (
        child_counts.join(subtree_sizes, "node")
        .join(distinct_counts, "node", "left")
        .selectExpr(
            "node as place_key",
            "count as children",
            "descendants",
            "int(height) as height",
            "coalesce(brand, 0) as brands",
            "coalesce(category, 0) as categories",
        )
    )


def _places(stage: DataFrame) -> DataFrame:
    return get_latest_staged_places(stage).select(
        col("place_key").alias("node"),
        normalize_text("parent_id").alias("parent"),
        null_if_empty(normalize_text("brand")).alias("brand"),
        null_if_empty(normalize_text("top_category")).alias("category"),
    )


def _build_forest(places: DataFrame) -> Forest:
    existing_keys = places.selectExpr("node as parent")
    return Forest.of(
        places.filter("parent != ''").join(existing_keys, "parent", "left_semi")
    )
