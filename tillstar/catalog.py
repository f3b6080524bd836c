"""Job discovery. A job is a public function that takes ``spark`` and ``data_dir`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tillstar import models, plans, reports, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    modules = (
        import_module(module.name)
        for package in (plans, reports, models, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_job_params
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )
