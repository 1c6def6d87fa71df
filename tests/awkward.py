"""Generators for small source tables with many edge cases. All data is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import make_country, customer, make_message

BIG_ID = 2**63 - 1

# Values per column that satisfy the final constraints, including many boundary values.
VALID_VALUES = {
    "cust_first_name": [
        "Ann",
        " ann",
        "Anne",
        "Änn",
        "Nan",
        "",
        "x" * 50,
        "😀" * 50,
        "Bo" + " " * 60,
    ],
    "cust_last_name": ["Lee", "LEE ", "Le", "Lée", "Eel", "😀e", ""],
    "cust_gender": [None, "M", "F", "U", "M  "],
    "cust_main_phone_number": [
        None,
        "",
        "123456",
        "555-0100",
        "(555) 0100",
        "٥٥٥٠١٠٠",
        "555 0101",
    ],
    "cust_email": [
        None,
        "@",
        "a@example.test",
        " A@Example.test ",
        "b@example.test",
        "c@" + " " * 120,
    ],
    "cust_street_address": [None, "", '1 "Long" Lane, Flat 2', "é" * 200],
    "cust_postal_code": [None, "", "100", "100 ", "200"],
    "cust_city": [
        *(None, "", "Åby", "åby ", " Åby", "A\N{COMBINING RING ABOVE}by"),
        *("\uffee", "😀", "it's \\ {as_of} ${x}"),
    ],
    "cust_state_province": [None, "", "Åby", "West", "WEST"],
    "country_id": [1, 1, 2, 3, BIG_ID],
    "cust_year_of_birth": [None, 1900, 1984, 2025],
    "cust_marital_status": [
        None,
        "",
        "single",
        "single ",
        "widow",
        "Single",
        "married" + " " * 20,
    ],
    "cust_income_level": [
        *(None, "", "A", "H", "I", "a", "A\n", "AB", "A" + " " * 25, "B" + " " * 60),
        *(
            "A: UNDER 16,000",
            "C: 24,000 – 32,999 a year",
            "M: 420,000,",
            "1,2 3 4",
            "9" * 19 + " under 7",
        ),
    ],
    "cust_credit_limit": [
        None,
        Decimal("0.00"),
        Decimal("1500.50"),
        Decimal("9999999999999999.99"),
    ],
}
# Values per column that violate a constraint.
INVALID_VALUES = {
    "cust_id": [None],
    "cust_first_name": [
        None,
        "x" * 51,
        " " + "x" * 50,
        "x" * 50 + "\t",
        "x" * 50 + "\u00a0 ",
    ],
    "cust_last_name": [None, "😀" * 51],
    "cust_gender": ["", " ", "m", " F", "MALE ", "Female", "u", "X", "M\t", "Ｍ"],
    "cust_email": ["", "nobody", "a＠example.test", "a" * 100 + "@", "b" * 101],
    "cust_street_address": ["s" * 4000],
    "country_id": [None, 8, 9],
    "cust_year_of_birth": [1899, 2026, 9999, -(2**31)],
    "cust_marital_status": ["m" * 21],
    "cust_income_level": ["i" * 51 + "  "],
    "cust_credit_limit": [Decimal("-0.01")],
}
NUMERIC_STRINGS = [
    *(
        None,
        None,
        "",
        " ",
        "1984",
        " +1990 ",
        "0000000000000000000000001975",
        "1984.0",
        "1e3",
        "19 84",
    ),
    *(
        "\t1984",
        "1984\n",
        "١٩٨٤",
        "--1",
        "+",
        ".",
        "5.",
        ".5",
        "-.004",
        "-0.005",
        "1,5",
        "-0",
        "1899",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9999999999999999.994",
        "9999999999999999.995",
    ),
    *("9" * 60, "0." + "4" * 60, "1.004" + "9" * 50, "0" * 50 + "7.125"),
]
COUNTRY_NAMES = [
    None,
    "",
    "Land 1",
    "land 1",
    "Land 8",
    "Land 8 ",
    "n" * 101,
    "L" + " " * 99,
    "L" + " " * 120,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every source table, respecting each table's data contract."""
    rng = random.Random(seed)
    stored_ids = [*range(-2, 38), BIG_ID, -BIG_ID - 1]
    stored_customers = [
        _generate_customer(rng, cust_id, fault_rate=0) for cust_id in stored_ids
    ]
    stored_customers[0]["country_id"] = 20
    country_ids = [None, 1, 2, 3, 4, 5, 6, 20, 21, 22, BIG_ID]
    return {
        "customers_core": _add_duplicates(
            rng, [_generate_customer(rng, rng.randrange(70), 0.3) for _ in range(60)]
        ),
        "customers_ext": _add_duplicates(
            rng, [_generate_customer_extension(rng) for _ in range(60)]
        ),
        "channel_source": _add_duplicates(
            rng, [_generate_channel(rng) for _ in range(25)]
        ),
        "customer_feed": _generate_feed(rng, stored_customers),
        "demographics_feed": _add_duplicates(
            rng, [_generate_update(rng, feed_id) for feed_id in range(250)]
        ),
        "customer_lines": [_generate_file_line(rng, line_id) for line_id in range(300)],
        "stored_countries": [
            make_country(
                key,
                country_subregion=rng.choice(["North", "north"]),
                country_region=rng.choice("AB"),
            )
            for key in (1, 2, 3, 4, 5, 6, BIG_ID)
        ],
        "stored_customers": stored_customers,
        "country_deletes": [
            {"request_id": rng.randrange(12), "country_id": rng.choice(country_ids)}
            for _ in range(25)
        ],
        "country_rekeys": _generate_rekey_requests(rng, country_ids),
        "match_reviews": [
            {
                "pair_id": pair_id,
                "left_cust_id": rng.randrange(45),
                "right_cust_id": rng.randrange(45),
                "same_person": rng.choice([None, 0, 1, 2]),
            }
            for pair_id in range(40)
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = [*rows, *rng.choices(rows, k=len(rows) // 8), *[rows[0]] * 6]
    rng.shuffle(rows)
    return rows


def _generate_customer(rng: random.Random, cust_id: int, fault_rate: float) -> dict:
    values = {"cust_id": cust_id} | {
        column: rng.choice(choices) for column, choices in VALID_VALUES.items()
    }
    while rng.random() < fault_rate:
        column = rng.choice(list(INVALID_VALUES))
        values[column] = rng.choice(INVALID_VALUES[column])
    values["country_region"] = rng.choice("AB")
    if rng.random() < 0.3:
        values["country_name"] = rng.choice(COUNTRY_NAMES)
    return customer(**values)


def _generate_customer_extension(rng: random.Random) -> dict:
    credit_limits = [
        "-0.0049",
        "-0.0050",
        "1500.4950",
        "1500.5049",
        "999999999999999.9999",
        "999999999999999.9998",
    ]
    return _generate_customer(rng, rng.randrange(70), 0.3) | {
        "cust_credit_limit": Decimal(rng.choice(credit_limits))
    }


def _generate_channel(rng: random.Random) -> dict:
    classes = [
        None,
        "",
        "Direct",
        "direct",
        "Direct ",
        "Other",
        "Émis",
        "\uffee",
        "😀",
        "c" * 21,
        "P" + " " * 30,
    ]
    return {
        "channel_id": rng.choice([None, *range(40)]),
        "channel_desc": rng.choice([None, "", "Shop", "d" * 101, "d" * 100 + " "]),
        "channel_class": rng.choice(classes),
        "channel_total": rng.choice([None, "All", "t" * 31]),
    }


def _generate_timing_fields(rng: random.Random, feed_id: int) -> dict:
    """Generate coarse-grained timestamps to produce ties and values on or next to window boundaries."""
    row = make_message(
        feed_id,
        None,
        hour=12 * rng.randrange(30),
        delay=rng.choice([-5, 0, 1, 72, 72, 400]),
    )
    row[rng.choice(["changed_at", "received_at"])] += timedelta(
        microseconds=rng.choice([-1, 0, 0, 1])
    )
    return row


def _generate_feed(rng: random.Random, stored_customers: list[dict]) -> list[dict]:
    feed_ids = iter(rng.sample(range(1000), 1000))
    cust_ids = [*range(20, 60), *[7] * 15, *[99] * 15]
    mixed_rows = [
        _generate_timing_fields(rng, next(feed_ids))
        | _generate_customer(rng, rng.choice(cust_ids), 0.4)
        | {"batch_id": rng.randrange(90)}
        for _ in range(260)
    ]
    unchanged_rows = [
        _generate_timing_fields(rng, next(feed_ids))
        | rng.choice(stored_customers[8:11])
        for _ in range(40)
    ]
    # Valid batches that conflict on a few new keys, so the outcome depends on batch order.
    conflicting_rows = [
        _generate_timing_fields(rng, next(feed_ids))
        | _generate_customer(rng, cust_id, 0)
        | {"batch_id": batch_id}
        for batch_id in range(100, 125)
        for cust_id in rng.sample(range(200, 225), 2)
    ]
    return [*_add_duplicates(rng, mixed_rows), *unchanged_rows, *conflicting_rows]


def _generate_update(rng: random.Random, feed_id: int) -> dict:
    numeric_fields = {
        column: rng.choice(NUMERIC_STRINGS)
        for column in ("cust_year_of_birth", "cust_credit_limit")
    }
    cust_id = rng.choice([*range(45), *[99] * 10, 2**31 - 1, 2**31, BIG_ID])
    return (
        _generate_timing_fields(rng, feed_id)
        | _generate_customer(rng, cust_id, 0.5)
        | numeric_fields
    )


def _generate_file_line(rng: random.Random, line_id: int) -> dict:
    texts = [
        "",
        '""',
        "plain",
        " padded ",
        '"a, b"',
        '"say ""hi"""',
        '""""',
        "é😀",
        "\\N",
        "#",
        "\u2028",
    ]
    fields = [rng.choice(texts) for _ in range(15)]
    for position in (0, 10, 11, 14):
        text = (rng.choice(NUMERIC_STRINGS) or "") if rng.random() < 0.2 else "12"
        fields[position] = rng.choice([text, f'"{text}"'])
    if rng.random() < 0.15:
        fields[rng.randrange(15)] = rng.choice(
            ['a"b', '"open', ' "late"', '"early" ', "one,more", '"""']
        )
    line = ",".join(fields)
    edge_case_lines = [
        None,
        "",
        " ",
        "CUST_ID,CUST_FIRST_NAME",
        "cust_id",
        "\ufeff" + line,
        line[:20],
        "," * 14,
    ]
    text = rng.choice(
        [
            *edge_case_lines,
            line + "\r\n" + line + "\r",
            line.replace(",", ";"),
            *[line] * 25,
        ]
    )
    file_name = rng.choice(["a.csv", "_b c.csv", "007", "x=y/ü%20*.csv", ""])
    return {
        "line_id": line_id,
        "file_name": file_name,
        "line_no": line_id + 1,
        "line_text": text,
    }


def _generate_rekey_requests(
    rng: random.Random, country_ids: list[int | None]
) -> list[dict]:
    cyclic_rekeys = [(0, 1, 2), (0, 2, 1), (1, 3, 4), (1, 4, 5), (1, 5, 3)]
    random_rekeys = [
        (rng.randrange(2, 14), rng.choice(country_ids), rng.choice(country_ids))
        for _ in range(16)
    ]
    return [
        dict(zip(("request_id", "old_country_id", "new_country_id"), row))
        for row in cyclic_rekeys + random_rekeys
    ]
