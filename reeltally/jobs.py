"""Discovery of jobs that run on a data directory, so they can be listed and run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "streaming", "analytics", "models")


def find_jobs() -> dict[str, Job]:
    """Find all functions that require only ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"reeltally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                if func.__module__ == module_info.name and _is_job(func):
                    jobs[name] = func
    return jobs


def describe_job(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    returns_dataframe = signature.return_annotation in (DataFrame, DataFrame.__name__)
    return required_params == ["spark", "data_dir"] and returns_dataframe
