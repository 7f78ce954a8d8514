"""Delay models: training, scoring and validation."""
