"""Discover the reports that need only a Spark session and a data directory to run."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civitally import plans

ReportFunction = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, ReportFunction]:
    """Return every function in this package with the signature ``(spark, data_dir) -> DataFrame``, keyed by name."""
    reports = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            if (
                list(signature.parameters) == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                reports[name] = function
    return dict(sorted(reports.items()))
