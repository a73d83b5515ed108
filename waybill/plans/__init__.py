"""Named queries: predefined query plans over a directory of tables.

Each takes ``(spark, data_dir)`` and keyword options, and returns a DataFrame. Queries never modify
``data_dir``. Those that write output accept an ``out_dir``, which defaults to a scratch directory.

The companion ``<module>_sql`` modules hold the equivalent DuckDB SQL used by the tests.
"""

from waybill.plans import (
    feeds,
    fleet,
    models,
    network,
    reports,
    risk,
    service,
    streams,
    upkeep,
)
from waybill.plans.base import QUERIES

__all__ = [
    "QUERIES",
    "feeds",
    "fleet",
    "models",
    "network",
    "reports",
    "risk",
    "service",
    "streams",
    "upkeep",
]
