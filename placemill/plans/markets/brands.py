"""Brand analysis: market leaders, brand families and co-tenancy association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    expr,
    monotonically_increasing_id,
)

from placemill.functions.text import normalize_columns
from placemill.operators.components import connected_components
from placemill.operators.joins import balanced_join, lookup_join, union_all
from placemill.operators.ranking import top_n_per_group, most_frequent
from placemill.sources.scratch import materialize


def rank_market_leaders(stage: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the top brands per region and category, with market share and concentration (HHI)."""
    market_key = ["country_code", "region", "top_category"]
    outlet_counts = (
        _select_non_blank(stage, *market_key, "brand", "id")
        .groupBy(*market_key, "brand")
        .agg(count_distinct("id").alias("outlets"))
    )
    totals = outlet_counts.groupBy(*market_key).agg(
        F.sum("outlets").alias("total"),
        expr("sum(double(outlets) * outlets) as squares"),
    )
    leaders = top_n_per_group(
        outlet_counts, market_key, [desc("outlets"), "brand"], top_n, rank="brand_rank"
    )
    return leaders.join(totals, market_key).selectExpr(
        *market_key,
        "brand_rank",
        "brand",
        "outlets",
        "outlets / total as share",
        "squares / total / total as concentration",
    )


def group_brand_families(stage: DataFrame) -> DataFrame:
    """Group (brand, brand id) pairs into families: components connected by a shared name or id."""
    pairs = (
        _select_non_blank(stage, "brand", "brand_id")
        .groupBy("brand", "brand_id")
        .count()
    )
    pairs = materialize(pairs.withColumn("node", monotonically_increasing_id()))
    edge_dfs = (
        lookup_join(
            pairs, pairs.groupBy(join_key).agg(F.min("node").alias("other")), join_key
        )
        for join_key in ("brand", "brand_id")
    )
    edges = union_all([df.selectExpr("node as one", "other") for df in edge_dfs])
    members = materialize(
        pairs.join(connected_components(edges), "node", "left").selectExpr(
            "brand", "brand_id", "count", "coalesce(component, node) as family"
        )
    )
    summaries = (
        members.groupBy("family", "brand")
        .agg(F.min("brand_id").alias("brand_id"), F.sum("count").alias("count"))
        .groupBy("family")
        .agg(
            F.min("brand_id").alias("family_id"),
            most_frequent("brand", "count").alias("family_name"),
            F.sum("count").alias("family_rows"),
        )
    )
    return lookup_join(members, summaries, "family").drop("family", "count")


def mine_tenant_association_rules(
    stage: DataFrame, inverse_min_support: int = 200
) -> DataFrame:
    """Mine association rules with one or two antecedent brands using Apriori.

    Each parent is a basket of tenant brands. An itemset is frequent if it occurs in at least two
    baskets and has a support of at least ``1 / inverse_min_support``. Only frequent brands are
    paired and only frequent pairs are extended, so the work per basket is bounded by the number
    of frequent brands regardless of its tenant count.
    """
    tenants = _select_non_blank(stage, "parent_id", "brand").withColumnRenamed(
        "parent_id", "basket"
    )
    tenants = materialize(tenants.distinct())
    num_baskets = tenants.select("basket").distinct().count()

    def find_frequent_itemsets(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*item_cols).agg(count("*").alias("baskets"))
        return materialize(
            counts.filter(
                f"baskets >= 2 and baskets * {inverse_min_support} >= {num_baskets}"
            )
        )

    brands = find_frequent_itemsets(tenants, "brand")
    basket_brands = materialize(tenants.join(brands, "brand", "left_semi"))
    join_sides = (basket_brands.withColumnRenamed("brand", side) for side in "ab")
    candidate_pairs = balanced_join(*join_sides, ["basket"]).filter("a < b")
    pairs = find_frequent_itemsets(candidate_pairs, "a", "b")
    basket_pairs = materialize(candidate_pairs.join(pairs, ["a", "b"], "left_semi"))
    candidate_triples = balanced_join(
        basket_pairs, basket_pairs.withColumnRenamed("b", "c"), ["basket", "a"]
    )
    bc_pairs = pairs.selectExpr("a as b", "b as c")
    triples = find_frequent_itemsets(
        candidate_triples.join(bc_pairs, ["b", "c"], "left_semi"), "a", "b", "c"
    )

    rule_cols = "(if_brand_a, if_brand_b, then_brand)"
    rules = pairs.selectExpr(
        f"stack(2, a, '', b, b, '', a) as {rule_cols}", "baskets"
    ).union(
        triples.selectExpr(
            f"stack(3, a, b, c, a, c, b, b, c, a) as {rule_cols}", "baskets"
        )
    )
    antecedents = brands.selectExpr(
        "brand as if_brand_a", "'' as if_brand_b", "baskets as if_baskets"
    )
    return (
        rules.join(antecedents.union(pairs), ["if_brand_a", "if_brand_b"])
        .join(
            brands.selectExpr("brand as then_brand", "baskets as then_baskets"),
            "then_brand",
        )
        .selectExpr(
            "if_brand_a",
            "if_brand_b",
            "then_brand",
            "baskets",
            "baskets / if_baskets as confidence",
            f"baskets / if_baskets * {num_baskets} / then_baskets as lift",
        )
    )


def _select_non_blank(stage: DataFrame, *columns: str) -> DataFrame:
    """Select and normalize ``columns``, dropping rows where any of them is blank."""
    all_non_blank = " and ".join(f"{name} != ''" for name in columns)
    return stage.select(*normalize_columns(*columns)).filter(all_non_blank)
