"""Job discovery. A job is a public function in a job module whose first parameters are ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from quarterbook.plans import (
    acquisition,
    consolidation,
    discovery,
    end_to_end,
    estimates,
    exports,
    incremental,
    quality,
    registry,
    reports,
    serving,
    statements,
    statistics,
    validation,
    warehouse,
)
from quarterbook.streaming import intake, monitors

Job = Callable[..., DataFrame]

# Listed in pipeline order.
JOB_MODULES = (
    discovery,
    acquisition,
    consolidation,
    registry,
    validation,
    statistics,
    reports,
    serving,
    quality,
    statements,
    exports,
    warehouse,
    end_to_end,
    incremental,
    estimates,
    intake,
    monitors,
)


def get_all_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return all jobs defined in ``modules``, keyed by function name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
