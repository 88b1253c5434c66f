"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.plans import (
    accounts,
    deliveries,
    inspection,
    maintenance,
    monitoring,
    predictions,
    quality,
    reporting,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    maintenance,
    reporting,
    inspection,
    deliveries,
    quality,
    accounts,
    monitoring,
    predictions,
    streams,
)


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
