"""Memory of the processes that work on texts."""

import re
from pathlib import Path

import numpy as np

from rollwright.llm.texts import release_memory


def held_mb() -> float:
    return int(re.search(r"\nRssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_freed_arrays_are_handed_back():
    arrays = [np.ones(1500, np.int32) for _ in range(20_000)]
    last = arrays.pop()
    full = held_mb()
    arrays.clear()
    release_memory()
    assert held_mb() < full - 90
    assert last.sum() == 1500
