"""Batch journey planning over DataFrames of requests."""
