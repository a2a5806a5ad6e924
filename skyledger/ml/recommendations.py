"""Recommendations for add-on services that a passenger has not purchased yet.

A naive Bayes model is trained to predict each purchased service from the passenger's other purchases. The model is a
co-occurrence table and baskets are scored by joining against it, so it scales to any catalogue size.
Identical baskets are deduplicated so that each is counted and scored in one go for all of its passengers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.ml.training import HoldoutPeriod
from skyledger.model import Tables
from skyledger.model.table import unconstrained_table
from skyledger.operators.ordered import build_ordered_groups
from skyledger.operators.sales import get_active_tickets
from skyledger.sources.scratch import materialize

RECOMMENDATIONS = unconstrained_table(
    "service_recommendations",
    passenger_passport="string",
    rec_rank="int",
    service_code="string",
    score="double",
)


def build_training_baskets(tables: Tables, period: HoldoutPeriod) -> DataFrame:
    """Return the catalogue services each passenger purchased on active tickets for flights before ``period.start``."""
    purchases = tables["ticket_service"].join(
        tables["service"], "service_code", "left_semi"
    )
    train_df = purchases.join(
        get_active_tickets(tables).filter(period.is_training), "ticket_number"
    )
    baskets = train_df.groupBy("passenger_passport").agg(
        F.sort_array(F.collect_set("service_code")).alias("basket")
    )
    return baskets.withColumn("basket_id", F.unhex(F.sha2(F.to_json("basket"), 224)))


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per service in each distinct basket, with the basket's ``size`` and number of ``buyers``."""
    distinct_baskets = baskets.groupBy("basket_id", "basket").count()
    return distinct_baskets.selectExpr(
        "basket_id",
        "size(basket) AS size",
        "count AS buyers",
        "explode(basket) AS service_code",
    )


def _compute_affinities(items: DataFrame) -> DataFrame:
    """Compute how much a purchase of ``given`` adds to the score of ``service_code``. Unseen pairs add nothing."""
    cooccurrences = items.join(
        items.selectExpr("basket_id", "service_code AS given"), "basket_id"
    )
    pairs = cooccurrences.filter("given != service_code").groupBy(
        "given", "service_code"
    )
    return pairs.agg(F.log1p(F.sum("buyers")).alias("affinity"))


def _build_service_catalogue(services: DataFrame, items: DataFrame) -> DataFrame:
    """Return every service with its log ``prior``, per-item normalizer (``cost``) and popularity rank (``place``)."""
    cooccurrence_count = F.sum(items.buyers * (items["size"] - 1)).alias("others")
    sales = items.groupBy("service_code").agg(
        F.sum("buyers").alias("buyers"), cooccurrence_count
    )
    scored = services.join(sales, "service_code", "left").selectExpr(
        "service_code",
        "log1p(zeroifnull(buyers)) AS prior",
        f"ln(zeroifnull(others) + {services.count()}) AS cost",
        "-zeroifnull(buyers) AS unpopularity",
        "0 AS everything",
    )
    by_popularity = build_ordered_groups(
        scored, ["everything"], ["unpopularity", "service_code"]
    )
    return by_popularity.with_rank_and_size("place", "services").rows.select(
        "service_code", "prior", "cost", "place"
    )


def recommend_services(
    tables: Tables, period: HoldoutPeriod = HoldoutPeriod(), top_k: int = 3
) -> DataFrame:
    """Rank the ``top_k`` most probable next services for each passenger with a purchase in the training period.

    Candidates are all services that co-occur with one in the passenger's basket, plus enough best sellers to fill
    the list. ``score`` is a log-probability up to a per-basket constant. Services with no purchases rank last.
    """
    baskets = materialize(build_training_baskets(tables, period))
    items = materialize(_explode_baskets(baskets))
    catalogue = materialize(_build_service_catalogue(tables["service"], items))

    related = items.withColumnRenamed("service_code", "given").join(
        materialize(_compute_affinities(items)), "given"
    )
    popularity_ranks = F.explode(F.sequence(F.lit(1), F.col("size") + top_k)).alias(
        "place"
    )
    best_sellers = (
        items.select("basket_id", "size")
        .distinct()
        .select("*", popularity_ranks)
        .join(catalogue, "place")
    )
    candidate_key = ["basket_id", "size", "service_code"]
    candidates = related.select(*candidate_key, "affinity").union(
        best_sellers.select(*candidate_key, F.lit(0.0))
    )
    unpurchased = (
        candidates.groupBy(candidate_key)
        .agg(F.sum("affinity").alias("affinity"))
        .join(items, candidate_key, "left_anti")
    )
    # -size * max_cost is a lower bound on the score of any service with at least one buyer.
    max_cost = catalogue.agg(F.max("cost")).first()[0] or 0.0
    score = F.expr(
        f"round(IF(prior > 0, prior + affinity - size * cost, -size * {max_cost}D), 9)"
    )
    rank = F.row_number().over(
        Window.partitionBy("basket_id").orderBy(F.desc("score"), "service_code")
    )
    ranked = (
        unpurchased.join(catalogue, "service_code")
        .withColumn("score", score)
        .withColumn("rec_rank", rank)
    )
    top_services = materialize(ranked.filter(ranked.rec_rank <= top_k))
    return baskets.join(top_services, "basket_id").select(RECOMMENDATIONS.columns)
