"""Build the new rows for each dimension. The load assigns their surrogate keys afterwards.

Parent keys are looked up with inner joins, so a row with a missing parent is deferred to a later load.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import calendar_attributes
from skyledger.model import warehouse as model
from skyledger.operators.merge import filter_new_rows
from skyledger.operators.snowflake import with_dimension_key
from skyledger.warehouse.inputs import LoadInputs


def dim_country(load: LoadInputs) -> DataFrame:
    return load.unloaded(model.DIM_COUNTRY)


def dim_city(load: LoadInputs) -> DataFrame:
    cities = load.unloaded(model.DIM_CITY)
    return with_dimension_key(cities, load.warehouse, "dim_country", "country_code")


def dim_airport(load: LoadInputs) -> DataFrame:
    airports = load.unloaded(model.DIM_AIRPORT)
    return with_dimension_key(airports, load.warehouse, "dim_city", "city_code")


def dim_route(load: LoadInputs) -> DataFrame:
    routes = load.unloaded(model.DIM_ROUTE)
    routes = with_dimension_key(
        routes, load.warehouse, "dim_airport", "origin_airport", "origin_airport_key"
    )
    return with_dimension_key(
        routes,
        load.warehouse,
        "dim_airport",
        "destination_airport",
        "destination_airport_key",
    )


def dim_airline(load: LoadInputs) -> DataFrame:
    airlines = load.unloaded(model.DIM_AIRLINE)
    return with_dimension_key(airlines, load.warehouse, "dim_country", "country_code")


def dim_aircraft(load: LoadInputs) -> DataFrame:
    """Build new aircraft rows. The warehouse does not track first-class seats, so that column keeps its default."""
    return load.unloaded(model.DIM_AIRCRAFT).drop("first_seats")


def dim_time(load: LoadInputs) -> DataFrame:
    """Build new calendar rows, only for dates that have a flight."""
    table = model.DIM_TIME
    dates = load.origin_rows(table).selectExpr("scheduled_date AS full_date").distinct()
    calendar = dates.withColumns(calendar_attributes("full_date"))
    return (
        filter_new_rows(calendar, load.stored[table.name], table.key)
        if table.name in load.stored
        else calendar
    )


def dim_passenger(load: LoadInputs) -> DataFrame:
    """Build new passenger versions.

    The natural key is passport and email, so only a new email adds a version. Versions are never end-dated.
    """
    versions = load.unloaded(model.DIM_PASSENGER)
    return versions.withColumn("valid_from", F.lit(load.load_date))


def dim_service(load: LoadInputs) -> DataFrame:
    return load.unloaded(model.DIM_SERVICE)
