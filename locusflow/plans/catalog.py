"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from locusflow.plans import (
    analysis,
    classifiers,
    cleaning,
    csv_files,
    download,
    exploration,
    features,
    frequency,
    scoring,
    splits,
    streams,
)

_MODULES = (
    analysis,
    download,
    csv_files,
    cleaning,
    exploration,
    splits,
    features,
    frequency,
    classifiers,
    scoring,
    streams,
)

# A job is a public function defined in these modules whose signature starts with (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
