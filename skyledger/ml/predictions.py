"""Fare, cancellation, delay and demand models, each trained on earlier flights and scored on later ones."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import DAY_MICROS, HOUR_MICROS, micros_between
from skyledger.functions.measures import (
    is_delayed,
    is_active_ticket,
    is_operated,
    lead_days,
)
from skyledger.ml.training import HoldoutPeriod, Predictor, encode_cyclical_feature
from skyledger.model import FLIGHT_KEY, Tables
from skyledger.operators.sales import join_tickets_to_bookings, join_flights_to_routes

EARLY_SALES_DAYS = 21


def _season_features() -> dict[str, Column]:
    return encode_cyclical_feature("season", F.dayofyear("scheduled_date"), 365.25)


def _block_hours() -> Column:
    return micros_between("departure_time", "arrival_time") / HOUR_MICROS


def predict_fares(
    tables: Tables, model_dir: str, period: HoldoutPeriod = HoldoutPeriod()
) -> DataFrame:
    """Predict the fare of every ticket with a positive price for flights on or after ``period.start``.

    The model fits log price because distance, cabin and lead time affect fares multiplicatively.
    This also keeps predictions positive and limits the influence of outliers.
    """
    predictor = Predictor(
        features={
            "distance": F.log("distance_km"),
            "lead": F.log1p(lead_days()),
            "cabin": F.col("cabin_class"),
            "fare_basis": F.col("fare_basis"),
            "airline": F.col("airline_code"),
            **_season_features(),
        },
        label=F.log("price"),
        estimator=LinearRegression(solver="normal", regParam=1e-3),
    )
    tickets = (
        join_tickets_to_bookings(tables)
        .filter("price > 0")
        .join(join_flights_to_routes(tables), FLIGHT_KEY)
    )
    scored = predictor.train_and_score(
        tickets.filter(period.is_training),
        tickets.filter(~period.is_training),
        model_dir,
    )
    return scored.select(
        "ticket_number", "price", F.exp("estimate").alias("predicted_price")
    )


def predict_cancellations(
    tables: Tables, model_dir: str, period: HoldoutPeriod = HoldoutPeriod()
) -> DataFrame:
    """Predict each holdout ticket's cancellation probability from features known at booking time."""
    predictor = Predictor(
        features={
            "lead": F.log1p(lead_days()),
            "price": F.log1p("price"),
            "cabin": F.col("cabin_class"),
            "fare_basis": F.col("fare_basis"),
            "payment_method": F.col("payment_method"),
        },
        label=~is_active_ticket(),
        estimator=LogisticRegression(regParam=1e-3, tol=1e-4),
    )
    tickets = join_tickets_to_bookings(tables)
    scored = predictor.train_and_score(
        tickets.filter(period.is_training),
        tickets.filter(period.is_evaluated),
        model_dir,
    )
    return scored.select(
        "ticket_number",
        (~is_active_ticket()).alias("cancelled"),
        scored.estimate.alias("probability"),
    )


def predict_delays(
    tables: Tables, model_dir: str, period: HoldoutPeriod = HoldoutPeriod()
) -> DataFrame:
    """Predict each holdout flight's delay probability from its airline and schedule."""
    time_of_day = F.pmod(F.unix_micros("departure_time"), DAY_MICROS) / HOUR_MICROS
    predictor = Predictor(
        features={
            "airline": F.col("airline_code"),
            "weekday": F.dayofweek("scheduled_date").cast("string"),
            "block_hours": F.log1p(_block_hours()),
            **encode_cyclical_feature("day", time_of_day, 24),
            **encode_cyclical_feature("half_day", time_of_day, 12),
            **_season_features(),
        },
        label=is_delayed(),
        estimator=LogisticRegression(regParam=1e-2, tol=1e-4),
    )
    flights = tables["flight"].filter(is_operated())
    scored = predictor.train_and_score(
        flights.filter(period.is_training),
        flights.filter(period.is_evaluated),
        model_dir,
    )
    return scored.select(
        *FLIGHT_KEY, is_delayed().alias("delayed"), scored.estimate.alias("probability")
    )


def forecast_demand(
    tables: Tables, model_dir: str, period: HoldoutPeriod = HoldoutPeriod()
) -> DataFrame:
    """Forecast each holdout flight's final active ticket count from its sales as of three weeks before departure."""
    early_tickets = F.col("early_tickets")
    predictor = Predictor(
        features={
            "early": early_tickets,
            "early_root": F.sqrt(early_tickets),
            "seats": F.col("total_seats"),
            "seats_if_unsold": F.when(
                early_tickets == 0, F.col("total_seats")
            ).otherwise(0),
            "block_hours": F.log1p(_block_hours()),
            **_season_features(),
        },
        label=F.col("final_tickets") - early_tickets,
        estimator=LinearRegression(solver="normal", regParam=1e-2),
    )
    tickets_per_booking = (
        tables["ticket"].filter(is_active_ticket()).groupBy("booking_ref").count()
    )
    early_count = F.when(lead_days() >= EARLY_SALES_DAYS, F.col("count"))
    sales = (
        tickets_per_booking.join(tables["booking"], "booking_ref")
        .groupBy(FLIGHT_KEY)
        .agg(
            F.sum(early_count).alias("early_tickets"),
            F.sum("count").alias("final_tickets"),
        )
    )
    flights = (
        tables["flight"]
        .filter(is_operated())
        .join(tables["aircraft"].select("tail_number", "total_seats"), "tail_number")
        .join(sales, FLIGHT_KEY, "left")
        .fillna(0, subset=["early_tickets", "final_tickets"])
    )
    scored = predictor.train_and_score(
        flights.filter(period.is_training),
        flights.filter(period.is_evaluated),
        model_dir,
    )
    predicted = early_tickets + F.greatest("estimate", F.lit(0.0))
    return scored.select(
        *FLIGHT_KEY,
        "early_tickets",
        "final_tickets",
        predicted.alias("predicted_tickets")
    )
