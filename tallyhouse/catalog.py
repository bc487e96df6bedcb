"""Registry of runnable queries and streaming jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans
from tallyhouse.streaming import aggregates, checkouts, ingest
from tallyhouse.streaming.job import StreamJob

Query = Callable[..., DataFrame]

STREAMS: dict[str, type[StreamJob]] = {
    "transaction_ingest": ingest.TransactionIngest,
    "activity_dedup": ingest.ActivityDedup,
    "contact_history": ingest.ContactHistory,
    "user_figures": aggregates.UserFigures,
    "hourly_activity": aggregates.HourlyActivity,
    "salary_changes": aggregates.SalaryChanges,
    "tier_summary": aggregates.TierSummary,
    "abandoned_checkouts": checkouts.AbandonedCheckouts,
}


def discover_queries() -> dict[str, Query]:
    """Find public functions in ``plans`` that take ``(spark, data_dir)`` and return a DataFrame."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                not name.startswith("_")
                and inspect.isfunction(member)
                and _is_query(member)
            ):
                queries[name] = member
    return queries


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    takes_data_dir = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return takes_data_dir and signature.return_annotation is DataFrame
