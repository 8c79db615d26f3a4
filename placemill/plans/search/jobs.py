"""Search jobs that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from placemill.functions.geodesy import located
from placemill.functions.geojson import parse_feature
from placemill.functions.text import has_text
from placemill.plans.search import answers, criteria, literal, matching, probes, unmet
from placemill.plans.search.legacy_answers import answer_legacy_requests
from placemill.plans.warehouse.store import Refresh
from placemill.plans.warehouse.view import RESULT_COLUMNS, lower_cased, staged_view
from placemill.sources.geojson_files import read_collections
from placemill.sources.scratch import resolve_output_folder
from placemill.sources.tables import read_table, read_tables

EXAMPLE_CRITERIA = '{"Region":"ZV","POICategory":"Food Markets"}'


def poi_search_batch(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse, then validate and route each request and build its GeoJSON response."""
    stage, requests = read_tables(spark, tables_dir, "poi_stage", "search_requests")
    folder = resolve_output_folder(spark, output)
    Refresh(stage, f"{folder}/warehouse").run()
    return answers.answer_requests(requests, f"{folder}/warehouse", folder)


def poi_search_single(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    request: str = EXAMPLE_CRITERIA,
) -> DataFrame:
    """Load the warehouse, run one search, write the results as GeoJSON and return them as rows."""
    folder = resolve_output_folder(spark, output)
    Refresh(read_table(spark, tables_dir, "poi_stage"), f"{folder}/warehouse").run()
    results = answers.search(
        spark, f"{folder}/warehouse", request, f"{folder}/answer.geojson"
    )
    return lower_cased(results.select(*RESULT_COLUMNS))


def search_geojson_documents(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Export one GeoJSON file per country and one for all places, and return per-file stats."""
    folder = resolve_output_folder(spark, output)
    tables = Refresh(
        read_table(spark, tables_dir, "poi_stage"), f"{folder}/warehouse"
    ).run()
    country_requests = tables["country"].selectExpr(
        "id as request_id",
        "'country:' || lower(country_code) as search_name",
        "to_json(named_struct('Country', country_code)) as criteria",
    )
    requests = country_requests.union(spark.sql("values (0L, 'all', '{}')"))
    files = answers.answer_as_files(
        requests, f"{folder}/warehouse", f"{folder}/documents"
    )
    bbox_aggs = (
        expr(f"{agg_func}(point[{index}]) as {agg_func}_{axis}")
        for index, axis in enumerate(["longitude", "latitude"])
        for agg_func in ("min", "max")
    )
    file_stats = (
        read_collections(spark, f"{folder}/documents")
        .withColumn("point", parse_feature("feature")["geometry"]["coordinates"])
        .groupBy("file_name")
        .agg(
            count("*").alias("feature_count"),
            count("point").alias("point_count"),
            *bbox_aggs,
        )
    )
    request_stats = requests.join(files, "request_id").join(
        file_stats, "file_name", "left"
    )
    summary = request_stats.fillna(0, ["feature_count", "point_count"])
    return summary.select("search_name", *file_stats.columns)


def legacy_search_answers(
    spark: SparkSession, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Load the warehouse and build the legacy response (message and GeoJSON) for each request."""
    stage, requests = read_tables(spark, tables_dir, "poi_stage", "search_requests")
    folder = resolve_output_folder(spark, output)
    Refresh(stage, f"{folder}/warehouse").run()
    return answer_legacy_requests(requests, f"{folder}/warehouse", folder)


def poi_search_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matches per request under the legacy rules, which ignore radius and polygon."""
    places = staged_view(read_table(spark, tables_dir, "poi_stage", spread=True))
    return literal.literal_counts(places, _read_distinct_requests(spark, tables_dir))


def criteria_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each request's JSON criteria into typed columns."""
    return criteria.with_criteria(_read_distinct_requests(spark, tables_dir)).select(
        "request_id",
        *criteria.ATTRIBUTES,
        "area",
        "wkt_polygon",
        "radius_m",
        "area_latitude",
        "area_longitude",
    )


def criteria_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode criteria (a JSON object or an array of objects) into one row per object."""
    items = criteria.criteria_items(_read_distinct_requests(spark, tables_dir))
    return items.select(
        "request_id", "item_no", *criteria.ATTRIBUTES, "area", "radius_m"
    )


def request_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each request and assign its search mode."""
    requests = criteria.routed(_read_distinct_requests(spark, tables_dir))
    return requests.select("request_id", "search_mode", "error_text")


def search_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-run searches that filter on any mix of country, region, city, category and name."""
    no_radius = ~has_text("radius_text") | (col("radius_m") == 0)
    requests = criteria.with_criteria(_read_distinct_requests(spark, tables_dir))
    requests = requests.filter((criteria.request_kind() == "attributes") & no_radius)
    places = staged_view(read_table(spark, tables_dir, "poi_stage"))
    return matching.attribute_matches(places, requests).selectExpr(
        "request_id", "poi_id as row_id"
    )


def search_default_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the places near the default position, the fallback for a search without criteria."""
    places = matching.near(located(read_table(spark, tables_dir, "poi_stage")))
    return places.select("row_id", "id", "location_name", "distance_m")


def search_exact_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the places whose coordinates exactly match each query point."""
    return probes.search_exact_matches(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def search_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all places within each query's radius."""
    return probes.search_within_radius(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def search_polygon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all places inside each query polygon."""
    return probes.search_within_areas(
        *read_tables(spark, tables_dir, "poi_stage", "polygon_probes")
    )


def search_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest places in the requested category within 100 km of each query point."""
    return probes.search_nearest_places(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def search_open_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find nearby places in the requested category that are open at each query's timestamp."""
    return probes.open_nearby(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def unmet_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report zero-result city and category searches, with the reason and a suggested city."""
    return unmet.find_unmet_demand(
        *read_tables(spark, tables_dir, "poi_stage", "search_requests")
    )


def underserved_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report zero-result radius searches by tile and category, with the mean nearest distance."""
    return unmet.find_underserved_tiles(
        *read_tables(spark, tables_dir, "poi_stage", "point_probes")
    )


def _read_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return criteria.distinct_requests(read_table(spark, tables_dir, "search_requests"))
