"""Tests for model accuracy on the holdout period and for target leakage."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.ml import predictions, queries
from skyledger.ml.anomalies import score_bookings
from skyledger.ml.recommendations import recommend_services
from skyledger.ml.segments import SEGMENT_FEATURES, segment_passengers
from skyledger.ml.training import HoldoutPeriod
from skyledger.sources.sql import ACTIVE_TICKETS_CTE
from skyledger.sources.tables import read_stored_tables
from tests.building import DAY, parse_utc, make_table_dfs, make_single_sale, make_row
from tests.comparing import (
    assert_tables_equal,
    arrow_to_tuples,
    collect_sorted_rows,
    run_sql,
)

TRAINING_FILTER = "scheduled_date < DATE '2026-01-01'"
EVALUATION_FILTER = "scheduled_date BETWEEN DATE '2026-01-01' AND DATE '2026-05-31'"


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_features_match_sql(sql: str, data_dir: str, result_df) -> pd.DataFrame:
    """Assert that all columns but the last (the prediction) match the SQL, and return the full result in pandas."""
    table = result_df.toArrow()
    assert_tables_equal(
        table.drop_columns(table.column_names[-1]), run_sql(sql, data_dir)
    )
    return table.to_pandas()


def test_fare_model_beats_training_median_baseline(spark, data_dir):
    priced_tickets_sql = """FROM ticket JOIN booking USING (booking_ref) JOIN flight USING (flight_number, scheduled_date)
        JOIN route USING (route_code) WHERE price > 0"""
    holdout_sql = (
        f"SELECT ticket_number, price {priced_tickets_sql} AND NOT {TRAINING_FILTER}"
    )
    result = assert_features_match_sql(
        holdout_sql, data_dir, queries.fare_model(spark, data_dir)
    )
    ((median,),) = arrow_to_tuples(
        run_sql(
            f"SELECT median(price::DOUBLE) {priced_tickets_sql} AND {TRAINING_FILTER}",
            data_dir,
        )
    )
    prices = result.price.astype(float)
    assert (result.predicted_price > 0).all()
    assert (prices - result.predicted_price).abs().mean() < 0.6 * (
        prices - median
    ).abs().mean()


def test_cancellation_model_exceeds_auc_threshold(spark, data_dir):
    sql = f"""SELECT ticket_number, ticket_status = 'CANCELLED' AS cancelled
        FROM ticket JOIN booking USING (booking_ref) WHERE {EVALUATION_FILTER}"""
    result = assert_features_match_sql(
        sql, data_dir, queries.cancellation_model(spark, data_dir)
    )
    assert area_under_curve(result.cancelled, result.probability) > 0.64


def test_delay_model_exceeds_auc_threshold(spark, data_dir):
    sql = f"""SELECT flight_number, scheduled_date, delay_minutes > 0 AS delayed
        FROM flight WHERE status <> 'CANCELLED' AND {EVALUATION_FILTER}"""
    result = assert_features_match_sql(
        sql, data_dir, queries.delay_model(spark, data_dir)
    )
    assert area_under_curve(result.delayed, result.probability) > 0.66


def test_demand_forecast_beats_mean_late_sales_baseline(spark, data_dir):
    sales_sql = f"""WITH {ACTIVE_TICKETS_CTE}
        SELECT flight_number, scheduled_date, count(*) FILTER (scheduled_date - booked_on >= 21) AS early_tickets,
            count(price) AS final_tickets
        FROM flight JOIN aircraft USING (tail_number) LEFT JOIN live USING (flight_number, scheduled_date)
        WHERE status <> 'CANCELLED' GROUP BY ALL"""
    result = assert_features_match_sql(
        f"FROM ({sales_sql}) WHERE {EVALUATION_FILTER}",
        data_dir,
        queries.demand_forecast(spark, data_dir),
    )
    ((mean_late_sales,),) = arrow_to_tuples(
        run_sql(
            f"SELECT avg(final_tickets - early_tickets) FROM ({sales_sql}) WHERE {TRAINING_FILTER}",
            data_dir,
        )
    )
    baseline_mae = (
        (result.final_tickets - result.early_tickets - mean_late_sales).abs().mean()
    )
    assert (result.predicted_tickets >= result.early_tickets).all()
    assert (
        result.final_tickets - result.predicted_tickets
    ).abs().mean() < 0.7 * baseline_mae


@pytest.mark.parametrize(
    ("predict", "table", "column", "other_outcome"),
    [
        (predictions.predict_fares, "ticket", "price", "IF(price > 0, 7, 0)"),
        (predictions.predict_cancellations, "ticket", "ticket_status", "'CANCELLED'"),
        (predictions.predict_delays, "flight", "delay_minutes", "99"),
        (
            predictions.forecast_demand,
            "ticket",
            "ticket_status",
            "IF(is_late, 'CANCELLED', ticket_status)",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, predict, table, column, other_outcome
):
    tables = dict(read_stored_tables(spark, awkward_dir))
    df = tables["flight"]
    if table == "ticket":
        df = tables["ticket"].join(tables["booking"], "booking_ref", "left")
        df = df.withColumn("is_late", F.datediff("scheduled_date", "booked_at") < 21)
    relabelled_df = df.withColumn(
        column, F.expr(f"IF({TRAINING_FILTER}, {column}, {other_outcome})")
    ).select(tables[table].columns)
    before = collect_sorted_rows(predict(tables, str(tmp_path / "before")))
    after = collect_sorted_rows(
        predict(tables | {table: relabelled_df}, str(tmp_path / "after"))
    )
    assert before != after and all(math.isfinite(row[-1]) for row in before)
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], rel=1e-6
    )


def test_segmentation_finds_compact_clusters_and_writes_centroids(
    spark, data_dir, store
):
    sql = f"""WITH {ACTIVE_TICKETS_CTE}
        SELECT passport_number, count(*) AS tickets, avg(price) AS mean_price,
            avg(greatest(scheduled_date - booked_on, 0)) AS mean_lead_days
        FROM live JOIN passenger ON passport_number = passenger_passport GROUP BY 1"""
    result = assert_features_match_sql(
        sql, data_dir, segment_passengers(read_stored_tables(spark, data_dir), store)
    )
    features = np.log1p(result[list(SEGMENT_FEATURES)].to_numpy())
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert ((features - centroids[result.segment]) ** 2).sum() < 0.5 * (
        features**2
    ).sum()
    stored_centroids = collect_sorted_rows(
        store.latest()["segment_centres"], "segment", "passengers", "centre"
    )
    assert [size for _, size, _ in stored_centroids] == np.bincount(
        result.segment
    ).tolist()
    assert np.allclose([centroid for _, _, centroid in stored_centroids], centroids)


def test_segmentation_handles_single_passenger(spark, store):
    assert collect_sorted_rows(
        segment_passengers(make_table_dfs(spark, make_single_sale()), store)
    ) == [("P1", 1, 100.0, 50.0, 0)]


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    sql = f"""WITH {ACTIVE_TICKETS_CTE} SELECT DISTINCT {TRAINING_FILTER}, passenger_passport, service_code
        FROM ticket_service JOIN service USING (service_code) JOIN live USING (ticket_number)"""
    training_baskets = defaultdict(set)
    holdout_baskets = defaultdict(set)
    recs_by_passport = defaultdict(list)
    for in_training, passport, service in arrow_to_tuples(run_sql(sql, data_dir)):
        (training_baskets if in_training else holdout_baskets)[passport].add(service)
    for passport, *rec in collect_sorted_rows(
        queries.service_recommendations(spark, data_dir)
    ):
        recs_by_passport[passport].append(rec)
    assert recs_by_passport.keys() <= training_baskets.keys()
    ((catalogue,),) = arrow_to_tuples(
        run_sql("SELECT list(service_code) FROM service", data_dir)
    )

    best_sellers = [
        service
        for service, _ in Counter(
            code for basket in training_baskets.values() for code in basket
        ).most_common()
    ]
    model_hits = baseline_hits = 0
    for passport, basket in training_baskets.items():
        candidates = set(catalogue) - basket
        ranks, services, scores = (
            [rec[i] for rec in recs_by_passport[passport]] for i in range(3)
        )
        assert ranks == [1, 2, 3][: len(candidates)] and len(
            candidates.intersection(services)
        ) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        model_hits += bool(holdout_baskets[passport].intersection(services))
        baseline_hits += bool(
            holdout_baskets[passport].intersection(
                [code for code in best_sellers if code not in basket][:3]
            )
        )
    assert model_hits > 1.5 * baseline_hits


def test_recommendations_fall_back_to_never_purchased_services(spark):
    tables = make_table_dfs(
        spark,
        make_single_sale(
            service=[make_row("service"), make_row("service", service_code="BAG")]
        ),
    )
    recs = collect_sorted_rows(
        recommend_services(tables, HoldoutPeriod(start=DAY + timedelta(days=1)))
    )
    assert recs == [("P1", 1, "BAG", pytest.approx(-math.log(2)))]
    assert (
        collect_sorted_rows(recommend_services(tables, HoldoutPeriod(start=DAY))) == []
    )


def test_recommendations_handle_large_catalogue(spark):
    baskets = {"1": ["S7"], "2": ["S7", "S2400"], "3": ["S9"], "4": ["S9"]}
    rows = make_single_sale(
        service=[make_row("service", service_code=f"S{i}") for i in range(2500)],
        booking=[
            make_row("booking", booking_ref=buyer, passenger_passport=buyer)
            for buyer in baskets
        ],
        ticket=[
            make_row("ticket", ticket_number=buyer, booking_ref=buyer)
            for buyer in baskets
        ],
        ticket_service=[
            make_row("ticket_service", ticket_number=buyer, service_code=code)
            for buyer, basket in baskets.items()
            for code in basket
        ],
    )
    recs_df = recommend_services(
        make_table_dfs(spark, rows), HoldoutPeriod(start=DAY + timedelta(days=1))
    )
    first_buyer_recs = collect_sorted_rows(
        recs_df.where("passenger_passport = '1'"), "rec_rank", "service_code"
    )
    assert first_buyer_recs == [(1, "S2400"), (2, "S9"), (3, "S0")]


def test_anomaly_rules_flag_only_expected_bookings(spark):
    def make_bookings(
        passport: str, count: int, interval: timedelta, **overrides
    ) -> list[dict]:
        timestamps = (parse_utc("2025-01-01") + interval * i for i in range(count))
        return [
            make_row("booking", passenger_passport=passport, booked_at=ts, **overrides)
            for ts in timestamps
        ]

    minute = timedelta(minutes=1)
    day = timedelta(days=1)
    expected = {
        "new_and_failing": "live_ticket_not_paid,burst_of_bookings,repeated_payment_failures",
        "no_ticket": "paid_without_ticket",
        "free": "free_of_charge",
        "unborn": "booked_before_birth",
    }
    bookings = [
        *make_bookings("agency", 24 * 20, timedelta(hours=1)),
        *make_bookings("commuter", 200, day),
        *make_bookings("family", 4, minute),
        *make_bookings("new_and_failing", 50, minute, payment_status="FAILED"),
        *make_bookings("no_ticket", 1, day),
        *make_bookings("free", 1, day, total_amount=Decimal(0)),
        *make_bookings("unborn", 1, day),
        *make_bookings("newborn", 1, day),
    ]
    bookings = [booking | {"booking_ref": str(i)} for i, booking in enumerate(bookings)]
    birth_dates = {
        "unborn": parse_utc("2025-01-02").date(),
        "newborn": parse_utc("2025-01-01").date(),
    }
    rows = make_single_sale(
        booking=bookings,
        ticket=[
            make_row(
                "ticket",
                booking_ref=booking["booking_ref"],
                price=booking["total_amount"],
            )
            for booking in bookings
            if booking["passenger_passport"] != "no_ticket"
        ],
        passenger=[
            make_row(
                "passenger",
                passport_number=passport,
                date_of_birth=birth_dates.get(passport, parse_utc("1990-01-01").date()),
            )
            for passport in {booking["passenger_passport"] for booking in bookings}
        ],
    )
    flagged_df = score_bookings(make_table_dfs(spark, rows)).where("anomaly_score > 0")
    assert (
        set(collect_sorted_rows(flagged_df, "passenger_passport", "reasons"))
        == set(expected.items())
        and flagged_df.count() == 53
    )


def test_injected_anomalies_have_expected_reasons_and_outscore_normal_bookings(spark):
    injected_anomalies = {
        "B0": (
            {"total_amount": Decimal(100_000)},
            "amount_differs_from_tickets,fare_unusual_for_route,fare_unusual_for_account",
        ),
        "B1": ({"booked_at": parse_utc("2026-03-02")}, "booked_after_departure"),
        "B2": ({"passenger_passport": "p1"}, "unknown_passenger"),
        "B3": ({"flight_number": "NONE"}, "unknown_flight"),
        **dict.fromkeys(
            ("B4", "B5"),
            (
                {"payment_status": "FAILED", "booked_at": parse_utc("2024-05-05")},
                "live_ticket_not_paid,repeated_payment_failures",
            ),
        ),
    }
    bookings = [
        make_row(
            "booking",
            booking_ref=f"B{day}",
            booked_at=parse_utc("2025-01-01") + timedelta(days=day),
        )
        for day in range(80)
    ]
    bookings = [
        booking | injected_anomalies.get(booking["booking_ref"], [{}])[0]
        for booking in bookings
    ]
    tickets = [
        make_row("ticket", ticket_number=f"T{i}", booking_ref=f"B{i}")
        for i in range(80)
    ]
    scored_rows = collect_sorted_rows(
        score_bookings(
            make_table_dfs(spark, make_single_sale(booking=bookings, ticket=tickets))
        )
    )
    assert len(scored_rows) == 80
    assert {ref: reasons for ref, *_, score, reasons in scored_rows if score > 0} == {
        ref: reasons for ref, (_, reasons) in injected_anomalies.items()
    }
