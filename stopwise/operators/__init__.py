"""Generic DataFrame operators with no transport, weather or sensor domain logic."""
