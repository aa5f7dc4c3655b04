"""Find each report's function and its DuckDB statement inside the library."""

from __future__ import annotations

from bizmetrics.plans import funding, game, journeys, marketing, models
from bizmetrics.plans import property as prop
from bizmetrics.plans.sql import oracle_queries
from bizmetrics.streaming import reports

MODULES = [prop, game, funding, marketing, journeys, models, reports]


def report_functions() -> dict:
    out = {}
    for module in MODULES:
        for name in module.QUERIES:
            out[name] = getattr(module, name)
    return out


def oracles() -> dict[str, str]:
    return oracle_queries()
