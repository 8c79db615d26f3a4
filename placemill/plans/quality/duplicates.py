"""Deduplication of place records and fuzzy matching of place names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, max_by, struct, when

from placemill.functions.binding import with_computed_columns
from placemill.functions.geodesy import is_valid_point, located
from placemill.functions.text import normalize_text, has_text, null_if_empty
from placemill.operators import clumps, grid, similarity
from placemill.operators.components import connected_components
from placemill.operators.joins import (
    balanced_join,
    broadcast_if_small,
    lookup_join,
    union_all,
)
from placemill.operators.proximity import index_disks, filter_within_radius
from placemill.plans.staging.cleaning import trim_text_columns
from placemill.schema import PLACE_COLUMNS
from placemill.sources.scratch import materialize

DUPLICATE_RADIUS_M = 50.0
# Above this many names per cell, blocking on edit keys is cheaper than comparing all pairs.
CROWDED_NAMES = 1000

# MinHash LSH: names share a band with probability 99% at similarity 0.7, and under 1% at 0.2.
_BANDS, _HASHES_PER_BAND = 25, 5

# Groups of columns whose values must stay consistent with each other.
_RELATED_COLUMN_GROUPS = (
    ("brand", "brand_id"),
    ("top_category", "sub_category"),
    ("country_code", "region", "city", "postal_code"),
)


def find_duplicate_pairs(stage: DataFrame) -> DataFrame:
    """Find pairs of rows within 50 m of each other whose names are at most two edits apart.

    Rows with the same point and name are collapsed into one listing and compared only once.
    """
    points = materialize(_select_named_points(stage))
    listings = materialize(
        points.groupBy("position", "name").agg(F.min("row_id").alias("listing"))
    )
    matches = _find_nearby_name_matches(
        listings.selectExpr("listing as a", "name as own_name", "position as centre"),
        listings.selectExpr("listing as b", "name", "position"),
        DUPLICATE_RADIUS_M,
        expr("a <= b"),
    )
    pairs = materialize(matches.select("a", "b", "name_edits", "distance_m"))
    members = materialize(
        points.join(listings, ["position", "name"]).drop("position", "name")
    )
    for side in "ab":
        side_members = members.selectExpr(
            f"listing as {side}", f"row_id as row_{side}", f"id as id_{side}"
        )
        pairs = balanced_join(pairs, side_members, [side])
    return pairs.filter("a != b or row_a < row_b").selectExpr(
        "least(row_a, row_b) as row_id_a",
        "greatest(row_a, row_b) as row_id_b",
        "name_edits",
        "distance_m",
        "id_a = id_b and id_a != '' as same_id",
    )


def find_duplicate_groups(stage: DataFrame) -> DataFrame:
    """Assign each row to a duplicate group and select the most complete row as the survivor.

    Groups are the connected components of rows that share an id or match as in
    ``find_duplicate_pairs``. Each row is linked only to the first row of its id and of its
    micro-cluster, so the edge count is linear rather than quadratic in group size.
    """
    points = materialize(
        _select_named_points(stage).withColumn(
            "clump", clumps.micro_cluster_id(DUPLICATE_RADIUS_M, ["name"])
        )
    )
    summaries = clumps.summarize_micro_clusters(points)
    candidate_pairs = _find_candidate_cluster_pairs(summaries)
    ids = stage.select(
        col("row_id").alias("one"), null_if_empty(normalize_text("id")).alias("id")
    ).dropna()
    edge_dfs = [
        clumps.find_linked_micro_clusters(candidate_pairs, points, DUPLICATE_RADIUS_M),
        points.selectExpr("row_id as one", "clump").join(
            summaries.selectExpr("row_id as other", "clump"), "clump"
        ),
        lookup_join(ids, ids.groupBy("id").agg(F.min("one").alias("other")), "id"),
    ]
    components = connected_components(
        union_all([df.select("one", "other") for df in edge_dfs])
    )
    non_null_count_sql = " + ".join(
        f"int({name} is not null)" for name in PLACE_COLUMNS
    )
    members = materialize(
        stage.selectExpr("row_id", f"{non_null_count_sql} as filled_columns")
        .join(components, expr("row_id = node"), "left")
        .selectExpr(
            "row_id", "coalesce(component, row_id) as group_id", "filled_columns"
        )
    )
    group_stats = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.max(struct("filled_columns", "row_id"))["row_id"].alias("survivor_row_id"),
    )
    grouped = lookup_join(members, group_stats, "group_id")
    return grouped.select("row_id", "group_id", "group_size", "survivor_row_id")


def _find_candidate_cluster_pairs(summaries: DataFrame) -> DataFrame:
    """Find nearby micro-clusters ``one`` and ``other`` with similar names, with ``distance_m``.

    The grid index replicates a micro-cluster up to eight times, so extents are joined afterwards,
    and only for micro-clusters that have a match.
    """
    matches = _find_nearby_name_matches(
        summaries.selectExpr(
            "row_id as a", "clump.name as own_name", "position as centre"
        ),
        summaries.selectExpr("row_id as b", "clump.name as name", "position"),
        clumps.REACH_MULTIPLIER * DUPLICATE_RADIUS_M,
        expr("a < b"),
    )
    pairs = materialize(matches.select("a", "b", "distance_m"))
    matched_ids = broadcast_if_small(
        pairs.selectExpr("explode(array(a, b)) as row_id").distinct()
    )
    left_df, right_df = clumps.to_join_sides(
        materialize(summaries.join(matched_ids, "row_id", "left_semi"))
    )
    return (
        pairs.join(left_df, expr("a = one.row_id"))
        .join(right_df, expr("b = other.row_id"))
        .filter(clumps.extents_within_reach(DUPLICATE_RADIUS_M))
    )


def merge_duplicate_records(stage: DataFrame, groups: DataFrame) -> DataFrame:
    """Merge each group from ``find_duplicate_groups`` into its survivor, filling missing values.

    A missing value comes from the group's latest row that has it. Latitude and longitude come from
    a single row, as do a footprint and its type. Within each of ``_RELATED_COLUMN_GROUPS``, a row
    contributes only if it does not conflict with the values already selected, so a brand never
    gets another brand's id.
    """
    related_columns = [name for names in _RELATED_COLUMN_GROUPS for name in names]
    validity_checks = {
        ("latitude", "longitude"): is_valid_point(),
        ("polygon_wkt", "geometry_type"): has_text("polygon_wkt"),
    }
    independent_columns = set(PLACE_COLUMNS).difference(
        related_columns, *validity_checks
    )
    validity_checks |= {(name,): has_text(name) for name in sorted(independent_columns)}
    cleaned_columns = {
        name: when(has_text(name), col(name)) for name in related_columns
    }
    cleaned_columns["postal_code"] = when(col("postal_code") > 0, col("postal_code"))
    priority = struct(
        (col("row_id") == col("survivor_row_id")).alias("survives"), "row_id"
    )
    members = (
        trim_text_columns(stage)
        .join(groups, "row_id")
        .withColumns({**cleaned_columns, "standing": priority})
    )
    members = materialize(members)

    def pick_by_priority(value: Column | str, is_usable: Column) -> Column:
        return max_by(value, when(is_usable, col("standing")))

    group_columns = ["group_id", "group_size", "survivor_row_id"]
    # Most groups have a single row, so handle those separately to avoid a shuffle.
    singletons = members.filter("group_size = 1").withColumns(
        {
            name: when(is_valid, col(name))
            for names, is_valid in validity_checks.items()
            for name in names
        }
    )
    members = members.filter("group_size > 1")
    merged = members.groupBy(*group_columns).agg(
        *(
            pick_by_priority(name, is_valid).alias(name)
            for names, is_valid in validity_checks.items()
            for name in names
        )
    )
    donors = members.select(
        "group_id", "standing", struct(*related_columns).alias("offer")
    )
    resolved = members.filter("row_id = survivor_row_id").select(
        "group_id", "group_size", *related_columns
    )
    for _ in range(max(map(len, _RELATED_COLUMN_GROUPS))):
        fill_exprs = (
            coalesce(
                F.max(name), pick_by_priority(f"offer.{name}", _can_fill_gaps(names))
            ).alias(name)
            for names in _RELATED_COLUMN_GROUPS
            for name in names
        )
        resolved = (
            lookup_join(donors, resolved, "group_id")
            .groupBy("group_id", "group_size")
            .agg(*fill_exprs)
        )
    merged = merged.join(resolved.drop("group_size"), "group_id")
    return union_all(
        [df.select(*group_columns, *PLACE_COLUMNS) for df in (singletons, merged)]
    )


def _can_fill_gaps(names: tuple[str, ...]) -> Column:
    """Check whether a row's ``offer`` fills a null in these columns and conflicts with none."""
    fills_null = " or ".join(
        f"{name} is null and offer.{name} is not null" for name in names
    )
    consistency_checks = (
        f"coalesce(lower(string({n})) = lower(string(offer.{n})), true)" for n in names
    )
    return expr(f"({fills_null}) and {' and '.join(consistency_checks)}")


def find_similar_names(stage: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of names in the same city with trigram Jaccard similarity of at least ``threshold``.

    MinHash LSH generates the candidates and may miss about 1% of pairs at the threshold of 0.7.
    Every candidate pair is verified exactly.
    """
    names = (
        stage.select(
            normalize_text("city").alias("city"),
            normalize_text("location_name").alias("name"),
        )
        .filter("city != '' and length(name) >= 3")
        .distinct()
    )
    trigrams = similarity.trigrams("name")
    banded_names = materialize(
        similarity.explode_minhash_bands(names, trigrams, _BANDS, _HASHES_PER_BAND)
    )
    join_sides = (
        banded_names.withColumnRenamed("name", side) for side in ("name_a", "name_b")
    )
    candidates = (
        balanced_join(*join_sides, ["city", "band"])
        .filter("name_a < name_b")
        .drop("band")
    )
    jaccard = similarity.jaccard_similarity(
        similarity.trigrams("name_a"), similarity.trigrams("name_b")
    )
    return with_computed_columns(candidates.distinct(), similarity=jaccard).filter(
        col("similarity") >= threshold
    )


def _select_named_points(stage: DataFrame) -> DataFrame:
    return located(stage.filter(has_text("location_name"))).select(
        "row_id",
        normalize_text("id").alias("id"),
        normalize_text("location_name").alias("name"),
        "position",
    )


def _find_nearby_name_matches(
    centres: DataFrame, points: DataFrame, radius_m: float, pair_filter: Column
) -> DataFrame:
    """Find pairs within ``radius_m`` whose ``own_name`` and ``name`` are at most two edits apart.

    Only pairs that satisfy ``pair_filter`` are returned. Most cells hold few names, which are
    compared pairwise. In dense cells, names must also share an edit key, which avoids a quadratic
    join at locations with many distinct names.
    """
    disks, cell_sizes = index_disks(centres, radius_m)
    indexed_points = grid.index_points(points, cell_sizes)
    dense_cells = (
        indexed_points.groupBy("cell").count().filter(col("count") > CROWDED_NAMES)
    )
    if dense_cells.isEmpty():
        return _verify_candidate_pairs(
            balanced_join(disks, indexed_points, ["cell"]), cell_sizes, pair_filter
        )
    dense_cells = materialize(dense_cells)

    def add_blocking_keys(
        df: DataFrame, name_col: str, explode_edit_keys: Callable
    ) -> DataFrame:
        sparse_df = df.join(dense_cells, "cell", "left_anti").withColumn("key", lit(0))
        return sparse_df.unionByName(
            explode_edit_keys(df.join(dense_cells, "cell", "left_semi"), name_col)
        )

    candidates = balanced_join(
        add_blocking_keys(disks, "own_name", similarity.under_nearby_edit_keys),
        add_blocking_keys(indexed_points, "name", similarity.under_own_edit_keys),
        ["cell", "key"],
    )
    return _verify_candidate_pairs(
        candidates.drop("key"), cell_sizes, pair_filter
    ).distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, sizes: list[float], pair_filter: Column
) -> DataFrame:
    edit_distance = similarity.bounded_levenshtein("own_name", "name")
    nearby_pairs = filter_within_radius(candidates, sizes).filter(pair_filter)
    return with_computed_columns(nearby_pairs, name_edits=edit_distance).filter(
        "name_edits >= 0"
    )
