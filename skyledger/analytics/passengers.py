"""Passenger analytics: cohort retention, spend and identity resolution.

Agency accounts can heavily skew the data, so these jobs avoid shuffling all of a passport's bookings to one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import DAY_MICROS, month_number, month_start, utc_date
from skyledger.functions.measures import cast_to_total, ratio, sum_amount
from skyledger.model import Tables
from skyledger.operators.graph import connected_components
from skyledger.operators.ordered import build_ordered_groups, sum_covering_intervals
from skyledger.sources.scratch import materialize


def passenger_cohorts(tables: Tables) -> DataFrame:
    """Compute monthly passenger retention, with cohorts defined by each passport's first booking month."""
    month = month_start(utc_date("booked_at")).alias("month")
    monthly_activity = tables["booking"].groupBy("passenger_passport", month).count()
    cohorts = monthly_activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("passenger_passport"))
    )
    return (
        cohorts.groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(F.sum("count").alias("bookings"), F.count("*").alias("active_passengers"))
        .withColumn(
            "cohort_size",
            F.max("active_passengers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", ratio("active_passengers", "cohort_size"))
    )


def passenger_rolling_spend(tables: Tables) -> DataFrame:
    """Compute the rolling 365-day paid booking count and spend by passport and currency, as of each paid booking."""
    group_keys = ["passenger_passport", "currency"]
    paid_bookings = (
        tables["booking"]
        .filter("payment_status = 'PAID'")
        .withColumn("at", F.unix_micros("booked_at"))
    )
    intervals = paid_bookings.selectExpr(
        *group_keys,
        "booking_ref",
        "at AS start",
        f"at + {365 * DAY_MICROS} AS end",
        "1 AS bookings_365d",
        "total_amount AS spend",
    )
    totals = sum_covering_intervals(
        paid_bookings.select(*group_keys, "booking_ref", "at"),
        intervals,
        group_keys,
        ["bookings_365d", "spend"],
    )
    return totals.select(
        "booking_ref",
        *group_keys,
        "bookings_365d",
        cast_to_total("spend").alias("spend_365d"),
    )


def passenger_value_deciles(tables: Tables) -> DataFrame:
    """Measure spend concentration per currency by grouping passports into deciles of total paid booking amount.

    Decile 1 has the highest spend. Ranks are exact, with ties broken by passport number.
    """
    paid_bookings = tables["booking"].filter("payment_status = 'PAID'")
    passenger_spend = paid_bookings.groupBy("currency", "passenger_passport").agg(
        F.count("*").alias("bookings"), sum_amount("total_amount").alias("spend")
    )
    ranked = build_ordered_groups(
        passenger_spend, ["currency"], ["spend", "passenger_passport"]
    ).with_rank_and_size("rank", "size")
    return (
        ranked.rows.groupBy(
            "currency", F.expr("int((size - rank) * 10 div size + 1) AS decile")
        )
        .agg(
            F.count("*").alias("passengers"),
            F.sum("bookings").alias("bookings"),
            F.min("spend").alias("min_spend"),
            sum_amount("spend").alias("total_spend"),
        )
        .withColumn(
            "spend_share",
            ratio(
                "total_spend", F.sum("total_spend").over(Window.partitionBy("currency"))
            ),
        )
    )


def passenger_identity_clusters(tables: Tables) -> DataFrame:
    """Assign every passenger to a cluster of likely duplicates, identified by its smallest passport number.

    Records match on phone, on email, or on birth date and full name. Emails and names are compared case-insensitively.
    Each record is linked only to the smallest passport number with the same match key, so a phone number shared by
    n records produces n edges instead of n^2.
    """
    passengers = tables["passenger"]
    match_keys = passengers.selectExpr(
        "passport_number",
        """explode(array(
            IF(phone != '', array('phone', phone), NULL),
            array('email', lower(email)),
            array('name', string(date_of_birth), lower(trim(first_name)), lower(trim(last_name)))
        )) AS trait""",
    ).filter("trait IS NOT NULL")
    key_stats = match_keys.groupBy("trait").agg(
        F.min("passport_number").alias("b"), F.count("*").alias("records")
    )
    edges = match_keys.join(
        materialize(key_stats.filter("records > 1")), "trait"
    ).selectExpr("passport_number AS a", "b")

    members = connected_components(edges).toDF("passport_number", "cluster_id")
    sizes = materialize(
        members.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    )
    clusters = members.join(sizes, "cluster_id").unionByName(
        sizes.withColumn("passport_number", sizes.cluster_id)
    )
    return passengers.join(clusters, "passport_number", "left").selectExpr(
        "passport_number",
        "coalesce(cluster_id, passport_number) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
