"""Discovery of jobs that can be run by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "quality",
    "olap",
    "reports",
    "analytics",
    "models",
    "streaming",
)

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name.

    A job is a public function whose first parameters are ``spark`` and either ``source_dir``, which
    contains the source tables, or ``folder``, which may instead contain a loaded warehouse.
    """
    jobs = {}
    for package in (import_module(f"starmart.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), _is_job)
            jobs |= {
                name: job for name, job in members if job.__module__ == module.name
            }
    return jobs


def _is_job(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and parameters(member)[:2] in (
        ["spark", "source_dir"],
        ["spark", "folder"],
    )


def parameters(job: Job) -> list[str]:
    """Return a job's parameter names."""
    return list(inspect.signature(job).parameters)
