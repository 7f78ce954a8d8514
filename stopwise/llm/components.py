"""Re-export of the connected components operator shared by the corpus operators and the journey planner."""

from stopwise.operators.components import connected_components

__all__ = ["connected_components"]
