"""Keep Python workers small, since they stay alive beside an executor's later tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa


def released(batches: Iterator) -> Iterator:
    """Pass on ``batches``; after each one, give the memory it left unused back to the system."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
        if trim:
            trim(0)
