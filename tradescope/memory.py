"""Memory that Python workers give back after each task, as Spark keeps them for the next one."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa


def frees_memory(work: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """``work`` over a task's batches, after which all memory that it no longer uses goes back to the system."""
    @wraps(work)
    def run(batches: Iterable) -> Iterator:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
        if trim:
            trim(0)

    return run
