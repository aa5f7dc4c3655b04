"""DuckDB statements of the reports whose results SQL can state exactly.

Each statement reads the raw tables, registered as views under their
own names, and restates a report independently of its Spark code.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from . import funding, game, investment, journeys, marketing, property

    out: dict[str, str] = {}
    for module in (property, game, funding, marketing, journeys, investment):
        out.update(module.ORACLES)
    return out
