"""Registry of jobs by name, used by the CLI."""

import inspect

from tastegrid.plans import (
    end_to_end,
    factor_scoring,
    ingest,
    preparation,
    profiling,
    similarity,
)

_JOB_MODULES = (
    end_to_end,
    ingest,
    preparation,
    profiling,
    similarity,
    factor_scoring,
)

# A job is any public function defined in one of these modules with a ``data_dir`` parameter.
JOBS = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
