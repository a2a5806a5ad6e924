"""Jobs that load the operational tables, and the end-to-end pipeline from CSV files to reports."""
