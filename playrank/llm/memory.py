"""Memory that finished steps leave behind in long-lived Python processes."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release() -> None:
    """Hand freed memory back to the system.

    Spark keeps an executor's Python workers between steps. What Arrow and the C library hold on to
    after large batches would otherwise count against the executor in all later steps.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)
