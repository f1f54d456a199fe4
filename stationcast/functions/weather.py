"""Numeric encoding of weather conditions."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default condition-to-code mapping for the history files.
CONDITION_CODES = MappingProxyType(
    {
        "Clear": 1,
        "Clouds": 2,
        "Rain": 3,
        "Drizzle": 4,
        "Thunderstorm": 5,
        "Snow": 6,
        "Mist": 7,
    }
)


def encode_condition(
    condition: Column, codes: Mapping[str, int] = CONDITION_CODES
) -> Column:
    """Look up the code for ``condition``, returning null if ``codes`` has no exact match."""
    code_map = F.create_map(
        *(F.lit(value) for entry in codes.items() for value in entry)
    ).cast("map<string,int>")
    return F.try_element_at(code_map, condition)
