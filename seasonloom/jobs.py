"""Discovery of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from seasonloom.plans import (
    economy,
    employment,
    inputs,
    prescriptions,
    production,
    routes,
    scoring,
    stored,
    workbooks,
)
from seasonloom.plans.load import (
    backcast,
    baselines,
    challengers,
    cleaning,
    day_ahead,
    ingest,
    patterns,
    quality,
    updates,
    weather,
)
from seasonloom.plans.tourism import features, summaries
from seasonloom.streaming import load_streams, score_streams

_JOB_MODULES = (
    *(ingest, inputs, stored, quality, cleaning, patterns),
    *(baselines, challengers, weather, day_ahead, backcast, updates),
    *(
        economy,
        employment,
        production,
        routes,
        prescriptions,
        summaries,
        features,
        scoring,
        workbooks,
    ),
    *(load_streams, score_streams),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameter is ``spark``, keyed by name."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(func).parameters), None) == "spark"
    }
