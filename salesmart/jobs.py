"""Job registry. A job is a function that takes a session, the feed directory and options, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.customers import duplicates, identity, linkage, value
from salesmart.history import corrections, members, prices
from salesmart.learning import forecast, recommendations, repeat_purchase, segments
from salesmart.quality import (
    deliveries,
    findings,
    product_names,
    profile,
    quarantine,
    sampling,
    suite,
)
from salesmart.reports import estimates, products, rollups, trends
from salesmart.streaming import customers, monitor, sales
from salesmart.warehouse import erasure, layers, repairs, runs, upkeep

_JOB_MODULES = (
    *(runs, layers, upkeep, repairs, erasure),
    *(suite, findings, quarantine, deliveries, profile, product_names, sampling),
    *(members, prices, corrections),
    *(rollups, trends, products, estimates),
    *(value, duplicates, identity, linkage),
    *(sales, customers, monitor),
    *(segments, forecast, repeat_purchase, recommendations),
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "feed_dir"]
    }
