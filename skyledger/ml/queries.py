"""Queries that train and score models on a data directory. Models and auxiliary tables are saved in scratch folders."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.ml import anomalies, predictions, recommendations, segments
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.store import create_scratch_store
from skyledger.sources.tables import read_stored_tables


def _model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout ticket's price from its distance, cabin, fare basis and booking lead time."""
    return predictions.predict_fares(
        read_stored_tables(spark, data_dir), _model_dir(spark)
    )


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout ticket's cancellation probability."""
    return predictions.predict_cancellations(
        read_stored_tables(spark, data_dir), _model_dir(spark)
    )


def delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout flight's delay probability."""
    return predictions.predict_delays(
        read_stored_tables(spark, data_dir), _model_dir(spark)
    )


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout flight's final ticket count as of three weeks before departure."""
    return predictions.forecast_demand(
        read_stored_tables(spark, data_dir), _model_dir(spark)
    )


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster passengers into six segments by booking frequency, spend and lead time."""
    store = create_scratch_store(spark, "segments")
    return segments.segment_passengers(read_stored_tables(spark, data_dir), store)


def service_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return three recommended services per passenger, excluding those already purchased."""
    table = recommendations.RECOMMENDATIONS
    draft = create_scratch_store(spark, "recommendations").draft()
    draft.replace(
        table, recommendations.recommend_services(read_stored_tables(spark, data_dir))
    )
    return draft.publish(job="recommendations")[table.name]


def booking_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every booking for likely fraud or data entry errors and list the reasons."""
    return anomalies.score_bookings(read_stored_tables(spark, data_dir))
