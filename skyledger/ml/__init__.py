"""Models trained and scored with Spark ML: fares, cancellations, delays, demand, segments and recommendations."""
