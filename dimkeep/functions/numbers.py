"""Type casting expressions. Failed casts return null instead of raising an error."""

from __future__ import annotations

import re

# Numeric strings allow surrounding spaces, one sign, ASCII digits and, for decimals, one decimal point.
INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_DECIMAL_TYPE = re.compile(r"decimal\((\d+),(\d+)\)")


def is_number_type(data_type: str) -> bool:
    """Check whether the type is an exact numeric type (integer or decimal)."""
    return data_type in INTEGER_TYPES or _DECIMAL_TYPE.fullmatch(data_type) is not None


def cast_value(value: str, source_type: str, target_type: str) -> str:
    """Cast the value to the target type. Decimals are rounded half away from zero.

    Numeric strings are validated more strictly than in Spark's cast, which also accepts exponents,
    tabs and non-ASCII digits.
    """
    if source_type == target_type:
        return value
    cast_expr = f"try_cast({value} AS {target_type})"
    if source_type != "string" or not is_number_type(target_type):
        return cast_expr
    pattern = INTEGER_PATTERN if target_type in INTEGER_TYPES else DECIMAL_PATTERN
    return f"IF({value} RLIKE r'{pattern}', {cast_expr}, NULL)"


def is_safe_cast(source_type: str, target_type: str) -> bool:
    """Check whether every value of the source type can be cast to the target type without overflow."""
    if source_type == target_type or target_type == "string":
        return True
    if source_type in INTEGER_TYPES and target_type in INTEGER_TYPES:
        return INTEGER_TYPES.index(source_type) < INTEGER_TYPES.index(target_type)
    source_match = _DECIMAL_TYPE.fullmatch(source_type)
    target_match = _DECIMAL_TYPE.fullmatch(target_type)
    if source_match and target_match:
        return int(source_match[1]) - int(source_match[2]) < int(target_match[1]) - int(
            target_match[2]
        )
    return False
