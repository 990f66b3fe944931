"""Column expressions shared by every parser."""

from loglens.functions.text import (
    as_integer,
    is_integer,
    split_fields,
    split_once,
    strip_cr,
)

__all__ = ["as_integer", "is_integer", "split_fields", "split_once", "strip_cr"]
