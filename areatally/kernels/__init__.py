"""Per-group and per-batch Python kernels run inside Spark tasks.

Kernels depend only on the standard library, NumPy and pandas. Their modules
are shipped to Python workers by value (see :func:`ship`), so executors need
no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship(module_name: str) -> None:
    """Pickle the named kernel module by value when its functions are sent
    to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
