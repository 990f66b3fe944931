"""Objects that a Python worker keeps from one task to the next.

The functions of this subpackage are sent to the workers by value, so their
module globals are new in each task. What is expensive to make, such as a
tokenizer with the words that it has met, is held by a module of the worker
process instead.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from types import ModuleType
from typing import Any

HOLDER = "loglens_llm_worker"


def kept(key: tuple, make: Callable[[], Any]) -> Any:
    """The object under ``key``, made on first use in this process."""
    held = sys.modules.setdefault(HOLDER, ModuleType(HOLDER)).__dict__
    if key not in held:
        held[key] = make()
    return held[key]
