"""Tests for the stopwise library."""
