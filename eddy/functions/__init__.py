"""Column expressions shared by the operators and jobs."""

from eddy.functions.text import (
    integer_text,
    java_split,
    parse_integer,
    utf16_length,
)
from eddy.functions.geo import equirect_km, legacy_km, nearest_site

__all__ = [
    "integer_text",
    "java_split",
    "parse_integer",
    "utf16_length",
    "equirect_km",
    "legacy_km",
    "nearest_site",
]
