"""Small source tables in which nearly every value is an edge case.

All names, addresses and malformed lines are synthetic. Keys are sampled from small ranges so
that duplicates, orphaned foreign keys and ties are common.
"""

import math
import random
from datetime import date

from tests.support import at

NAMES = [
    None,
    "",
    " ",
    "Ada",
    "ada",
    " Ada ",
    "Zoë",
    "Zoë",
    "İz",
    "🥪🥪🥪🥪",
    "Ａ",
    "NULL",
]
STATUSES = [
    None,
    "",
    "placed",
    "completed",
    "completed",
    "Completed",
    "returned",
    "shipped ",
]
METHODS = [
    None,
    "",
    "credit_card",
    "coupon",
    "coupon",
    "gift_card",
    "bank_transfer",
    " coupon",
]
AMOUNTS = [None, None, 0, 1, -1, 999, 1000, 1999, 20000, -250, 2**31 - 1, -(2**31)]
DATES = [
    None,
    date(1969, 12, 31),
    date(2022, 7, 1),
    date(2023, 1, 31),
    date(2024, 2, 29),
]
DATES += [date(2024, month, 1) for month in (1, 3, 4, 6, 7)]
TIMES = [
    at(text)
    for text in (
        "1969-12-31 23:59:59.999999",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-01 00:00:00.000001",
        "2024-01-08",
        "2024-01-31 12:00",
        "2024-03-09 02:30",
        "2024-03-10 02:30",
        "2024-03-10 03:30",
        "2024-04-01",
        "2024-04-03",
        "2024-06-30 23:59:59.998999",
        "2024-06-30 23:59:59.999",
    )
]
URLS = [
    None,
    "",
    "a.example",
    "a.example?x=1",
    "a.example?next=/b?c",
    "HTTP://a.example/b",
]
URLS += [
    "https://a.example:8/b/#c?utm_source=one&utm_medium=",
    "android-app://a.example/?old_utm_source=twoutm_source=three",
    "http://a.example/go?to=https://b.example/c&utm_campaign=%20é#top&utm_source=four",
    "hthttp://tps://a.example/b?utm_source=&utm_source=five",
]
DEGREES = [None, 0.0, 48.85, 48.85, -33.87, 151.2, math.nan, math.inf]
NUMBERS = [
    None,
    "",
    " 42 ",
    "\t7",
    "+7",
    "-0",
    "1.5",
    "1.",
    ".5",
    "1e3",
    "1,200",
    "$5",
    "NaN",
    "٤",
]
NUMBERS += ["2147483648", "9223372036854775808", "-0.1234565", "1" + "0" * 22, "7\n"]
LOGINS = [
    None,
    "",
    "2024",
    "2024-1-5",
    "2024-02-30",
    " 2024-02-29 ",
    "2024-03-10T02:30:00",
]
LOGINS += [
    "2024-03-10 24:00:00",
    "2024-03-10 02:30",
    "2024-03-10 02:30:00Z",
    "0000-01-01",
]
HOOKS = [
    "run_start",
    "entry",
    "entry",
    "exit",
    "exit",
    "result",
    "result",
    "run_end",
    "Entry",
]

CSV_FILES = {
    ("raw_customers", "customers 50%.csv"): [
        '"id",first_name,"last, ""name"""',
        '1,"Ada, Jr.","A ""B"""',
        '1,"Ada, Jr.","A ""B"""',
        '"2","",NULL',
        ",, ",
        "3,carriage\rreturn,line separator",
        '4,in"side,x',
        '5,"after"text,x',
        '6,"open,x',
        " 7,a,b",
        "+8,a,b",
        "",
        "id,first_name,last_name",
    ],
    ("raw_orders", "_orders/1.csv"): [
        "9,9,2024-01-01,a header that looks like data",
        "10,1,2024-02-29,placed",
        "10,1,2024-02-29,placed",
        "10,2,,",
        ",2,2023-01-31,placed",
        "11,,2023-01-31,placed",
        "12,1,2023-02-29,placed",
        "13,1,2023-2-1,placed",
        "14,1,2023-02-01",
        "15,1,2023-02-01,placed,",
    ],
    ("raw_payments", ""): [
        "id,order_id,payment_method,amount",
        "1,10,coupon,9223372036854775807",
        "2,10,coupon,9223372036854775807",
        "3,10,coupon,9223372036854775808",
        "004,11,,-0",
        "5,,coupon,12.50",
        ",,,",
    ],
    ("raw_payments", "header_only.csv"): ["id,order_id,,amount"],
    ("raw_refunds", "refunds.csv"): ['id,"amount', "1,2"],
}


def generate_edge_case_tables(seed=7):
    """Generate rows for every source table, respecting the real tables' few constraints."""
    rng = random.Random(seed)

    def make_rows(first_column, *value_pools):
        return [(first, *map(rng.choice, value_pools)) for first in first_column]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 3)

    users, orders, payments = ([None, *range(1, limit)] for limit in (10, 36, 25))
    batches = [1, 2, 5]
    steps = ["orders", "customers"]
    invocations = list("abcdefg")
    nullable_times = [None, *TIMES]
    flags = [None, True, False, False]
    events = [
        None,
        "",
        "view",
        "View",
        "purchase",
        "purchase",
        "add-to  cart",
        "add_to_cart",
        "?",
    ]
    emails = [None, "", " ", "none", "a@@b", " A@X.example"]
    emails += [f"{letter}@x.example" for letter in "abcdefgh"]
    coordinates = (DEGREES, DEGREES)
    trial_months = [None, 0, 1, -13]
    ip_addresses = [None, None, "", *(f"2001:db8::{i}" for i in range(25))]
    cities = [
        None,
        "",
        "n/a",
        "Unknown",
        "test",
        "Port - Ulv",
        "port ulv",
        "İz é ",
        "K",
    ]
    attempt_statuses = ["entry", "end", "success", "error"]
    results = [None, "error", "success"]
    return {
        "raw_customers": make_rows([-5, *range(1, 8), 20, 2**62], NAMES, NAMES),
        "raw_orders": make_rows(range(1, 31), users, DATES, STATUSES),
        "raw_payments": add_duplicates(
            make_rows(rng.choices(payments, k=50), orders, METHODS, AMOUNTS)
        )
        + [(None, None, None, None), (2**63 - 1, 1, None, 1), (2**63 - 1, 1, None, 1)],
        "order_changes": add_duplicates(
            make_rows(
                range(70),
                batches,
                TIMES,
                [None, *orders],
                users[:2],
                DATES[:3],
                STATUSES,
                NAMES,
            )
        ),
        "payment_batches": add_duplicates(
            make_rows(
                rng.choices(payments, k=20),
                [*orders, 99],
                METHODS,
                [*AMOUNTS, 2**40],
                batches,
            )
        ),
        "csv_lines": [
            (file, line_number, table, line)
            for (table, file), lines in CSV_FILES.items()
            for line_number, line in enumerate(lines, 1)
        ],
        "web_events": add_duplicates(
            make_rows(
                range(200),
                users,
                events,
                nullable_times,
                TIMES,
                URLS,
                URLS,
                orders,
                *coordinates,
            )
        ),
        "customer_profiles": make_rows(
            range(60),
            *(
                users,
                NAMES,
                NAMES,
                emails,
                ip_addresses,
                nullable_times,
                flags,
                NAMES,
                cities,
            ),
            *(
                *coordinates,
                trial_months,
                NUMBERS,
                NUMBERS,
                LOGINS,
                ["AUD"],
                [None],
                flags,
            ),
        ),
        "subscription_periods": add_duplicates(
            make_rows(rng.choices(range(12), k=40), users, NAMES, DATES, DATES)
        ),
        "run_log_header": make_rows(
            range(2, 9),
            invocations[:4],
            ["op"],
            TIMES[:5],
            nullable_times,
            ["started", "fail"],
            NAMES,
        ),
        "run_log_details": add_duplicates(
            make_rows(
                rng.choices(range(1, 11), k=20),
                *(
                    steps,
                    [1, 1, 2, 4],
                    nullable_times,
                    nullable_times,
                    attempt_statuses,
                    NAMES,
                ),
            )
        ),
        "hook_calls": make_rows(
            rng.sample(range(500), 90),
            *(
                invocations,
                HOOKS,
                TIMES,
                [None, None, 2, 3, 99],
                [None, "op"],
                [None, *steps * 2],
            ),
            *(nullable_times, nullable_times, [*results, *["success"] * 6], NAMES),
        ),
    }
