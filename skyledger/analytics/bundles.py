"""Market basket analysis of ancillary services purchased on the same ticket."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.model import Tables
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_empty_df

_RULE_SCHEMA = "antecedent string, consequent string, baskets bigint, confidence double, lift double"


def service_bundles(
    tables: Tables, min_baskets: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Mine association rules from frequent service itemsets, treating each ticket's services as a basket.

    An itemset must appear in at least ``min_baskets`` baskets and have support of at least ``1 / support_denominator``.
    Infrequent services are filtered out before baskets are built. This does not affect the result, and it bounds
    basket size even for a ticket with many invalid codes. FP-growth then mines itemsets of any size without
    enumerating each basket's subsets.
    """
    purchases = tables["ticket_service"]
    total_basket_count = purchases.select("ticket_number").distinct().count()
    min_support_count = max(min_baskets, -(-total_basket_count // support_denominator))
    frequent_services = materialize(
        purchases.groupBy("service_code")
        .count()
        .filter(F.col("count") >= min_support_count)
    )
    baskets = purchases.join(frequent_services, "service_code", "left_semi").groupBy(
        "ticket_number"
    )
    baskets = materialize(
        baskets.agg(F.collect_set("service_code").alias("items")).select("items")
    )
    filtered_basket_count = baskets.count()
    if not filtered_basket_count:
        return create_empty_df(purchases.sparkSession, _RULE_SCHEMA)

    # FPGrowth uses ceil(minSupport * count) as its threshold. Subtract 0.5 so it rounds to exactly min_support_count.
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / filtered_basket_count)
        .fit(baskets)
        .freqItemsets
    )
    sorted_itemsets = materialize(
        itemsets.select(F.sort_array("items").alias("items"), "freq")
    )
    rules = (
        sorted_itemsets.filter("size(items) > 1")
        .select(
            "items",
            F.explode("items").alias("consequent"),
            sorted_itemsets.freq.alias("baskets"),
        )
        .withColumn("others", F.array_remove("items", F.col("consequent")))
        .join(sorted_itemsets.toDF("others", "with_others"), "others")
        .join(frequent_services.toDF("consequent", "with_consequent"), "consequent")
    )
    return rules.selectExpr(
        "array_join(others, '+') AS antecedent",
        "consequent",
        "baskets",
        "baskets / with_others AS confidence",
        f"baskets / with_others / (with_consequent / {total_basket_count}) AS lift",
    )
