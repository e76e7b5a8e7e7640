"""Registry of batch and streaming jobs, looked up by name from the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.plans import (
    deliveries,
    landing,
    maintenance,
    models,
    portfolio,
    predictions,
    profiling,
    quality,
    releases,
    retention,
    screening,
    stores,
)
from creditloom.streaming import features, loans, monitors
from creditloom.streaming.job import StreamJob

_MODULES = (
    stores,
    maintenance,
    retention,
    deliveries,
    landing,
    quality,
    profiling,
    portfolio,
    screening,
    models,
    predictions,
    releases,
    loans,
    features,
    monitors,
)


def parameters(job: Callable) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)


def _is_job_function(function: Callable) -> bool:
    return inspect.signature(function).return_annotation is DataFrame and parameters(
        function
    )[:2] in (
        ["spark", "data"],
        ["spark", "extracts"],
    )


# A job's second parameter is ``extracts`` if it requires extracts, or ``data`` if it also accepts a datamart.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
    and _is_job_function(function)
}

STREAMS: dict[str, type[StreamJob]] = {
    "bronze_loans": loans.BronzeLoans,
    "gold_labels": loans.GoldLabels,
    "loan_status": loans.LoanStatus,
    "corrected_loans": loans.CorrectedLoans,
    "silver_features": features.SilverFeatures,
    "bad_rate_monitor": monitors.BadRateMonitor,
    "cleaning_monitor": monitors.CleaningMonitor,
}
