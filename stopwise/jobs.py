"""Registry of all jobs that run on a directory of input tables, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stopwise.delays import queries as delays
from stopwise.models import queries as models
from stopwise.network import queries as network
from stopwise.plans.product import region_change_to_journeys
from stopwise.plans.region import region_preprocessing_run
from stopwise.plans.week import network_warehouse_build
from stopwise.routing import queries as routing
from stopwise.sensors import queries as sensors
from stopwise.streaming import queries as streaming
from stopwise.weather import queries as weather

Job = Callable[..., DataFrame]


def _public_functions(module: ModuleType) -> list[Job]:
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    ]


_JOB_MODULES = (weather, network, delays, models, routing, sensors, streaming)
_PIPELINE_JOBS = (
    region_preprocessing_run,
    network_warehouse_build,
    region_change_to_journeys,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for jobs in (_PIPELINE_JOBS, *map(_public_functions, _JOB_MODULES))
    for job in jobs
}
