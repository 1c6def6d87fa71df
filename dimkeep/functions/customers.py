"""Expressions for parsing and normalizing customer columns."""

from __future__ import annotations

from dimkeep.functions.text import extract_digits, lower_case

MIN_PHONE_DIGITS = 7
MAX_AMOUNT_DIGITS = 18


def normalize_phone(phone: str) -> str:
    """Return the digits of a phone number, or null if there are too few to identify a customer."""
    return f"IF(length({extract_digits(phone)}) >= {MIN_PHONE_DIGITS}, {extract_digits(phone)}, NULL)"


def normalize_full_name(first_name: str, last_name: str) -> str:
    """Trim and lowercase the first and last name, and join them with a single space."""
    return lower_case(f"concat(trim({first_name}), ' ', trim({last_name}))")


def extract_income_band(label: str) -> str:
    """Return the band letter of an income label such as ``C`` or ``C: 24,000 - 32,999``, or null if absent."""
    return rf"IF({label} RLIKE r'\A[A-Z](?::|\z)', substring({label}, 1, 1), NULL)"


def extract_income_amounts(label: str) -> str:
    """Extract the amounts from an income label, in order, as an array of bigint."""
    digit_strings = f"transform(regexp_extract_all({label}, '[0-9][0-9,]*', 0), run -> replace(run, ','))"
    valid_amounts = (
        f"filter({digit_strings}, run -> length(run) <= {MAX_AMOUNT_DIGITS})"
    )
    return f"CAST({valid_amounts} AS array<bigint>)"
