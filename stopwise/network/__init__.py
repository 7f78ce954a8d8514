"""The scheduled transit network: regional stops, walking links, calls, rides, and stop id audits."""
