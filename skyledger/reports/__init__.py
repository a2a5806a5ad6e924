"""Reports on the operational and warehouse tables. Each is a function that takes tables and returns a DataFrame."""
