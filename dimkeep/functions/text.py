"""String expressions. Lengths are measured in code points, and only U+0020 counts as a space."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping


def literal(value: str) -> str:
    """Quote a value as a SQL string literal. Braces are escaped so they are not parsed as placeholders."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\u007B")
        + "'"
    )


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether the string exactly matches one of the values."""
    in_list = ", ".join(map(literal, values))
    return f"{text} IN ({in_list})" if in_list else "false"


def required_width(text: str) -> str:
    """Return the minimum column width for the string: its length excluding trailing spaces."""
    return f"length(rtrim({text}))"


def exceeds_width(text: str, width: int) -> str:
    """Check whether the string exceeds the width; never null. A byte-length check short-circuits most values."""
    return (
        f"IF(octet_length({text}) > {width}, {required_width(text)} > {width}, false)"
    )


def any_exceeds_width(widths: Mapping[str, int]) -> str:
    """Check whether any string exceeds its width; never null.

    A single check on the concatenated overflow generates far less code than one check per column,
    which keeps a wide table's generated method within the JVM's size limit for compilation.
    """
    overflow_exprs = (
        f"substring({text}, {width + 1})" for text, width in widths.items()
    )
    return (
        f"(rtrim(concat_ws('', {', '.join(overflow_exprs)})) != '')"
        if widths
        else "false"
    )


def trim_to_width(text: str, width: int) -> str:
    """Truncate the string to the width if that removes only trailing spaces; otherwise leave it unchanged."""
    return (
        f"IF({required_width(text)} <= {width}, substring({text}, 1, {width}), {text})"
    )


def lower_case(text: str) -> str:
    """Lowercase the string using Unicode rules, independent of the executor locale."""
    return f"CAST(lower(({text}) COLLATE UNICODE) AS string)"


def normalize_text(text: str) -> str:
    """Trim and lowercase the string for comparison. Blank strings become null."""
    return f"nullif({lower_case(f'trim({text})')}, '')"


def ascii_lower_case(text: str) -> str:
    """Lowercase ASCII letters only, leaving all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the sorted, comma-separated names whose condition is true, or an empty string if none match."""
    name_exprs = [
        f"IF({conditions[name]}, {literal(name)}, NULL)" for name in sorted(conditions)
    ]
    return f"concat_ws(',', {', '.join(name_exprs)})"
