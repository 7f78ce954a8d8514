"""A cached property for stages that jobs running side by side may ask for at the same time."""

from collections.abc import Callable
from functools import wraps
from threading import Lock


def computed_once(build: Callable) -> property:
    """Like `functools.cached_property`, but a second caller waits for the first one's result."""
    name = build.__name__

    @wraps(build)
    def get(owner):
        with vars(owner).setdefault(f"_{name}_lock", Lock()):
            if f"_{name}_value" not in vars(owner):
                vars(owner)[f"_{name}_value"] = build(owner)
            return vars(owner)[f"_{name}_value"]

    return property(get)
