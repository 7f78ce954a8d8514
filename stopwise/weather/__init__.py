"""Weather data: flattened observations in local time, aggregates and rankings."""
