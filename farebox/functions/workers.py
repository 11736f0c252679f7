"""Make this package's Python code available to Spark's Python workers.

Functions that run in Python workers (pandas UDFs, ``mapInPandas``) are
pickled with Spark's cloudpickle. Registering the package to be pickled by
value sends the code with each task, so executors need no installed copy.
"""

from __future__ import annotations

import farebox


def ship_package() -> None:
    """Pickle ``farebox`` functions by value from now on (idempotent)."""
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(farebox)
    except ValueError:
        pass
