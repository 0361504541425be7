"""Small Python workers: memory goes back to the system when a task is done with it.

Spark keeps idle workers for the next stage. What their allocators hold back
would count against the executor's memory through a whole job.
"""

from __future__ import annotations

import ctypes
import functools
import gc
import inspect
from collections.abc import Callable

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory of this process to the system, where the platform allows it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(work: Callable) -> Callable:
    """``work`` on a table or on an iterator of batches, followed by ``release_memory``."""
    if inspect.isgeneratorfunction(work):
        def run(batches):
            yield from work(batches)
            release_memory()
    else:
        def run(table):
            result = work(table)
            release_memory()
            return result
    return functools.wraps(work, assigned=("__doc__", "__annotations__"))(run)
