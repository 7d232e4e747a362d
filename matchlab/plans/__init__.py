"""Jobs: one function per report or table, each taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the stored provider tables
(``matches``, ``match_events``, ``players``, ``player_history``,
``team_aliases``, ``api_payloads``), one Parquet dataset each.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

JOB_MODULES = [
    "events", "shots", "qualifiers", "matches", "market", "profiles",
    "features", "models", "identity", "evaluation", "reports", "play", "expected_goals", "xg_variants",
]


def job(name: str) -> Callable:
    """Find the job function called ``name`` among the job modules."""
    for module in JOB_MODULES:
        try:
            mod = importlib.import_module(f"matchlab.plans.{module}")
        except ModuleNotFoundError as exc:
            if exc.name == f"matchlab.plans.{module}":
                continue
            raise
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise KeyError(name)
