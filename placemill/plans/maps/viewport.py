"""A spatially partitioned Parquet store of places, optimized for map viewport queries."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from placemill.functions.geodesy import is_valid_point, z_order
from placemill.schema import COORDINATE, TABLE_SCHEMAS

# Side length, in degrees, of the block covered by each partition directory.
BLOCK_DEGREES = 30

_UNLOCATED_BLOCK = 99

Degrees = Decimal | str | float


def write_store(stage: DataFrame, path: str) -> None:
    """Write staging rows partitioned by block and Z-ordered within each partition.

    Nearby places share files and row groups, so Parquet statistics let readers skip most of a
    block. Range partitioning along the curve evens out file sizes, so a dense city gets many
    files rather than one huge file. Rows without valid coordinates go to a separate partition.
    """
    is_valid = is_valid_point()
    partition_cols = {
        f"{axis}_block": when(is_valid, _block(col(axis))).otherwise(_UNLOCATED_BLOCK)
        for axis in ("latitude", "longitude")
    }
    sort_cols = [*partition_cols, "_z_order", "row_id"]
    (
        stage.withColumns({**partition_cols, "_z_order": z_order()})
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select(*stage.columns, *partition_cols)
        .write.partitionBy(*partition_cols)
        .parquet(path)
    )


def read_bounding_box(
    spark: SparkSession,
    path: str,
    south: Degrees,
    north: Degrees,
    west: Degrees,
    east: Degrees,
) -> DataFrame:
    """Read the rows in an inclusive bounding box. ``west > east`` spans the antimeridian."""

    def in_range(axis: str, low: Degrees, high: Degrees) -> Column:
        low, high = (lit(str(bound)).cast(COORDINATE) for bound in (low, high))
        partition_filter = col(f"{axis}_block").between(_block(low), _block(high))
        return partition_filter & col(axis).between(low, high)

    if Decimal(str(west)) <= Decimal(str(east)):
        longitude_filter = in_range("longitude", west, east)
    else:
        longitude_filter = in_range("longitude", west, 180) | in_range(
            "longitude", -180, east
        )
    schema = f"{TABLE_SCHEMAS['poi_stage']}, latitude_block int, longitude_block int"
    store = spark.read.schema(schema).parquet(path)
    filtered = store.filter(in_range("latitude", south, north) & longitude_filter)
    return filtered.drop("latitude_block", "longitude_block")


def _block(degrees: Column) -> Column:
    return floor(degrees.cast("double") / BLOCK_DEGREES).cast("int")
