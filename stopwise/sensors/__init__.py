"""Air sensor data: merged half-hourly time series, site summaries, and drift detection and repair."""
