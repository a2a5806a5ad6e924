"""Commercial analytics on the operational tables: payments, demand, capacity, passengers and services."""
