"""Registry of all predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendcurve.queries import (
    arrears,
    audits,
    cohorts,
    curves,
    dashboard,
    estimates,
    ledger,
    loans,
    reports,
    runs,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    runs,
    ledger,
    audits,
    curves,
    reports,
    dashboard,
    cohorts,
    loans,
    arrears,
    estimates,
    upkeep,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }
