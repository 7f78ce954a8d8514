"""Delays, run trajectories, delay history and model features derived from the real-time archive."""
