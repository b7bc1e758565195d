"""Keeps Python workers small between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Rows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(rows: Rows) -> Rows:
    """A function for ``mapInArrow`` that gives freed memory back to the system when its task ends.

    Spark keeps workers for later tasks. Without this, each holds on to the most
    that any of its tasks ever used, beside the memory of the executor itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
            trim(0)

    return run
