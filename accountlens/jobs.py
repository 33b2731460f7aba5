"""Discover the library's reports and jobs and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "builds",
    "ml",
    "plans",
    "reports",
    "sources",
    "streaming",
    "sync",
    "transcripts",
)


@cache
def all_jobs() -> dict[str, Job]:
    """Return all public DataFrame-returning functions that take ``spark, source`` first."""
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, _is_job):
            if jobs.setdefault(name, function) is not function:
                raise ValueError(f"two jobs are called {name}")
    return jobs


def parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding ``spark`` and ``source``."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def get_required_parameters(job: Job) -> list[str]:
    """Return the names of the job's :func:`parameters` that have no default."""
    return [
        name for name, param in parameters(job).items() if param.default is param.empty
    ]


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL equivalent to running the job with its defaults, if it exists.

    The query is in the ``sql`` directory next to the job's module. Tests compare the two results.
    """
    path = (
        Path(inspect.getfile(inspect.unwrap(job))).parent
        / "sql"
        / f"{job.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules([str(Path(__file__).parent / package)]):
            yield importlib.import_module(f"{__package__}.{package}.{module.name}")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return takes_source and signature.return_annotation is DataFrame
