"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillstar import streaming
from tillstar.plans import audits, gold, ingest, mart, models, reports, silver

Job = Callable[..., DataFrame]

JOB_MODULES = (ingest, silver, gold, mart, audits, reports, models, streaming)
JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}


def read_reference_sql(job: Job) -> str | None:
    """Read the DuckDB SQL next to a job, if any. It computes the same result from views named after the input tables."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
