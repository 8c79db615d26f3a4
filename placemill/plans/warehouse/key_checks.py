"""Checks for primary and foreign key constraints, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode

from placemill.operators.joins import union_all
from placemill.plans.staging.audit import AuditLog
from placemill.plans.warehouse.model import Tables

# (child table, foreign key column, parent table). The fact table's optional dimensions are
# excluded because they use 0 as a sentinel for "no member".
FOREIGN_KEYS = (
    ("sub_category", "category_id", "category"),
    ("postal_code", "city_id", "city"),
    ("location", "location_name_id", "location_name"),
    ("poi", "country_id", "country"),
    ("poi", "region_id", "region"),
    ("poi", "city_id", "city"),
    ("poi", "postal_code_id", "postal_code"),
    ("poi", "location_name_id", "location_name"),
    ("poi", "location_id", "location"),
    ("poi", "geometry_type_id", "geometry_type"),
    ("log_event", "log_type", "log_type"),
)


def build_log_tables(audit_log: AuditLog) -> Tables:
    """Return the two audit log tables, keyed by ``id`` like the warehouse tables."""
    return {
        "log_type": audit_log.severities(),
        "log_event": audit_log.events().withColumnRenamed("log_id", "id"),
    }


def count_key_violations(tables: Tables) -> DataFrame:
    """Count ``violations`` per ``constraint_name`` across the warehouse and audit log tables.

    ``pk:TABLE`` counts rows with a null id and duplicates after an id's first row.
    ``fk:CHILD:PARENT`` counts orphaned rows. All keys are counted per value in one aggregation,
    which avoids joins that hot keys could skew or duplicate parent keys could fan out.
    """
    child_tables = sorted({child for child, _, _ in FOREIGN_KEYS})

    def select_keys(table: str, column: str, parent_table: str, role: str) -> DataFrame:
        return tables[table].selectExpr(
            f"'{parent_table}' as owner", f"bigint({column}) as id", f"'{role}' as role"
        )

    key_counts = (
        union_all(
            [select_keys(name, "id", name, "own") for name in tables]
            + [
                select_keys(child, column, parent, child)
                for child, column, parent in FOREIGN_KEYS
            ]
        )
        .groupBy("owner", "id")
        .agg(
            *(
                count_if(col("role") == role).alias(role)
                for role in ["own", *child_tables]
            )
        )
    )
    constraints = {
        f"pk:{name}": (name, "if(id is null, own, greatest(own - 1, 0))")
        for name in tables
    }
    for child, _, parent in FOREIGN_KEYS:
        constraints[f"fk:{child}:{parent}"] = (
            parent,
            f"if(id is not null and own = 0, {child}, 0)",
        )
    totals_sql = ", ".join(
        f"'{name}', coalesce(sum({violation_expr}) filter (where owner = '{parent_table}'), 0)"
        for name, (parent_table, violation_expr) in constraints.items()
    )
    return key_counts.selectExpr(f"map({totals_sql}) as totals").select(
        explode("totals").alias("constraint_name", "violations")
    )
