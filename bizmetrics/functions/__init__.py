"""Column-level helpers: labels, dates and statistics."""

from . import dates, stats, text

__all__ = ["dates", "stats", "text"]
