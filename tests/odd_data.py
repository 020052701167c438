"""Small tables covering the edge cases their schemas allow. All data, including malformed CSV lines, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support import sale, make_txn_id
from tillstar.functions.csv_format import FIELD_ORDER
from tillstar.schema import SALE_COLUMNS

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
STORES = [
    "ST10001",
    "ST10001",
    "ST10001",
    "ST10042",
    "st10001",
    "ST10001 ",
    "",
    "#7",
    "～",
    "😀",
]
SKUS = [
    "AB-1",
    "AB-1",
    "AB-2",
    "ab-1",
    "NODASH",
    "-X",
    "A-B-C",
    "",
    "A–1",
    "～-1",
    "😀-1",
]
SKUS += [f"P-{n}" for n in range(25)]
VENDORS = [*(f"V{n:02d}" for n in range(30)), "", " V01"]
STORE_NAMES = [
    "North",
    "north",
    "North ",
    "",
    'The "Hub"',
    "A, B",
    "line\nbreak",
    "cr\r\nlf",
    "back\\",
    "😀" * 30,
]
EDGE_CASE_IDS = ["TXN999999", "TXN1000000", "TXN0999999"]
EDGE_CASE_IDS += [
    "TXN",
    "txn000000005",
    "TXN12 ",
    "TXN00000",
    "",
    "A1",
    "TXN٣",
    "TXN7\n",
]
EDGE_CASE_DATES = [
    (2023, 11, 31),
    (2023, 2, 29),
    (2024, 2, 29),
    (1, 1, 1),
    (9999, 12, 31),
    (0, 1, 1),
    (-5, 6, 7),
    (1582, 10, 10),
]
NON_ASCII_LETTERS = "ÉéİK"
INT_MAX = 2**31 - 1

INVALID_VALUES = {
    "sale_day": [0, 32, INT_MAX],
    "sale_month": [0, 13, -1, INT_MAX],
    "sale_year": [32768, -INT_MAX - 1, INT_MAX],
    "sale_quarter": [0, 5],
    "units_sold": [INT_MAX, -INT_MAX - 1],
    "discount_applied": ["1.001", "-0.500"],
    "sales_channel": ["online", "Mail order catalogue", ""],
    "customer_segment": [""],
    "store_name": ["😀" * 31],
    "store_id": ["S" * 11],
}
INVALID_CSV_FIELDS = {
    "revenue": [
        "1e3",
        "+1",
        ".5",
        "5.",
        " 1",
        '"1,000"',
        "99999999.995",
        "99999999.994",
        "-0.005",
        "007.1",
        '"12.5"',
    ],
    "units_sold": ["1.0", "2147483648", "-2147483648", "two", "٣", "-", "0" * 40 + "1"],
    "discount_applied": ["1.0004", "1.0005", "10", "-0.0004", "0." + "3" * 60],
    "sale_year": ["32768", "-32768"],
    "sale_day": ["0", "32"],
    "sale_month": ["13"],
    "sale_quarter": ["5"],
    "store_name": [
        '"A, B"',
        '"The ""Hub"""',
        '""""',
        'in"side',
        '"open',
        '"shut"x',
        ' "late"',
        "x" * 31,
        " ",
    ],
    "vendor_name": ['"' + 'a""' * 5000 + '"', "😀" * 25],
    "store_id": ["#7", "\ufeffS1", "S" * 11],
    "sales_channel": ["online", "Mail order catalogue", "Online,"],
}


def generate_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    source_rows = [
        _generate_sale(rng, id_)
        for id_ in [*(make_txn_id(1000 * n) for n in range(1, 400)), *EDGE_CASE_IDS]
    ]
    return {
        "source_sales": source_rows,
        "bronze_sales": _generate_bronze_rows(rng, source_rows),
        "csv_batch_lines": _generate_csv_lines(rng, source_rows),
        "load_watermark": [(None,), (make_txn_id(300_500),), (make_txn_id(5),)],
        **_generate_star_tables(rng, source_rows),
    }


def _generate_sale(rng: random.Random, transaction_id: str) -> dict:
    year = rng.choice([2022, 2023, 2024])
    month = rng.randint(1, 12)
    day = rng.randint(1, 31)
    if rng.random() < 0.1:
        year, month, day = rng.choice(EDGE_CASE_DATES)
    vendor_index = rng.randrange(len(VENDORS))
    # Most vendors also use a spelling variant of the previous vendor's name, which creates transitive match chains.
    vendor_names = [
        f"Firm {vendor_index}",
        f" FIRM {vendor_index + vendor_index % 9 // 7 - 1} ",
        "",
        " ",
    ]
    if vendor_index < 9:
        vendor_names.append(NON_ASCII_LETTERS[vendor_index % 4] * vendor_index)
    return sale(
        transaction_id,
        store_id=rng.choice(STORES),
        vendor_id=VENDORS[vendor_index],
        product_sku=rng.choice(SKUS),
        revenue=rng.choice(
            [
                "10.00",
                "10.00",
                "12.50",
                "9.99",
                "0.01",
                "0.00",
                "-10.00",
                "100.01",
                "99999999.99",
            ]
        ),
        units_sold=rng.choice([1, 1, 1, 2, 3, 7, 0, -1]),
        sale_year=year,
        sale_month=month,
        sale_day=day,
        sale_quarter=rng.choice([(month + 2) // 3] * 5 + [1]),
        store_name=rng.choice(STORE_NAMES),
        vendor_name=rng.choice(vendor_names),
        category=rng.choice(["Imaging", "imaging", "Printers, Scanners", ""]),
        product_brand=rng.choice(["Brandy", "Other", ""]),
        discount_applied=rng.choice(["0.000", "0.001", "0.100", "0.101", "1.000"]),
        customer_segment=rng.choice(["Student", "Household"]),
        sales_channel=rng.choice(["Online", "In-Store"]),
    )


def _generate_bronze_rows(rng: random.Random, source_rows: list[dict]) -> list[dict]:
    load_times = {
        load_id: datetime(2023, 6, 1) + timedelta(days=30.5 * load_id)
        for load_id in range(-2, 20)
    }
    load_times.update(
        {
            6: datetime(2024, 1, 1),
            16: datetime(2024, 10, 1),
            18: datetime(2023, 3, 26, 2, 30),
        }
    )
    voided_sales = [
        _generate_sale(rng, id_)
        for id_ in [make_txn_id(1500), make_txn_id(2500), " TXN000001000", "T" * 16]
    ]
    rows = []
    for version in rng.sample(source_rows, len(source_rows) * 3 // 4) + voided_sales:
        original, id_ = version, version["transaction_id"]
        for load_id in sorted(rng.sample(sorted(load_times), rng.choice([1, 1, 2, 4]))):
            column = rng.choice(SALE_COLUMNS[1:])
            invalid_version = sale(
                id_,
                **{
                    **version,
                    column: rng.choice([None, *INVALID_VALUES.get(column, [])]),
                },
            )
            version = rng.choice(
                [version, version, original, invalid_version, _generate_sale(rng, id_)]
            )
            rows += [
                {**version, "load_id": load_id, "loaded_at": load_times[load_id]}
            ] * rng.choice([1, 1, 1, 3])
    rows.append(
        {"transaction_id": make_txn_id(3500), "load_id": 3, "loaded_at": load_times[3]}
    )
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random, source_rows: list[dict]) -> list[tuple]:
    def format_line(number: int | str, **overrides: str) -> str:
        return ",".join(
            overrides.get(column, str(sale(number)[column])) for column in FIELD_ORDER
        )

    header = ",".join(FIELD_ORDER)
    invalid_overrides = [
        {column: value}
        for column, values in INVALID_CSV_FIELDS.items()
        for value in values
    ]
    invalid_overrides += [
        {column: empty} for column in FIELD_ORDER for empty in ("", '""')
    ]
    invalid_overrides += [
        {**rng.choice(invalid_overrides), **rng.choice(invalid_overrides)}
        for _ in range(150)
    ]
    lines = [
        format_line(900_000 + rng.randrange(400), **overrides)
        for overrides in invalid_overrides
    ]
    lines += [format_line(900_000 + rng.randrange(400)) for _ in range(150)]
    lines += [format_line(source_rows[0]["transaction_id"]), header, "\ufeff" + header]
    lines += ["", " ", "," * 16, format_line(1).replace(",", ";")]
    rng.shuffle(lines)

    rows = [
        ("header only.csv", 1, header),
        ("blank.csv", 1, ""),
        ("headless.csv", 4, format_line(7)),
    ]
    file_names = ["a.csv", "B.csv", "a+b %41=/c.csv", "_hidden.csv", "", "März 😀.csv"]
    for index, file_name in enumerate(file_names):
        rows.append((file_name, 1, format_line(8) if index == 1 else "\ufeff" + header))
        rows += [
            (file_name, 2 + offset + offset // 20, line)
            for offset, line in enumerate(lines[index :: len(file_names)])
        ]
    return rows


def _generate_star_tables(
    rng: random.Random, source_rows: list[dict]
) -> dict[str, list]:
    def assign_surrogate_keys(values: list[str]) -> dict[str, int]:
        natural_keys = [
            value for value in dict.fromkeys(values) if rng.random() < 0.85
        ] + ["never sold"]
        return dict(
            zip(
                natural_keys,
                (
                    rng.randrange(-2, 6) * 2**33 + n
                    for n in rng.sample(range(5000), len(natural_keys))
                ),
            )
        )

    transaction_keys = assign_surrogate_keys(
        [row["transaction_id"] for row in source_rows]
        + [make_txn_id(1500), make_txn_id(2500)]
    )
    product_keys = assign_surrogate_keys(SKUS)
    store_keys = assign_surrogate_keys(STORES)
    vendor_keys = assign_surrogate_keys(VENDORS)
    duplicate_store_keys = {
        store: key + 2**40 * rng.choice([-1, 1])
        for store, key in list(store_keys.items())[:3]
    }

    fact_rows = [(None,) * 6] * 2
    for row in rng.sample(source_rows, len(source_rows) // 2) + [
        sale(1500),
        sale(2500),
    ]:
        values = [
            transaction_keys.get(row["transaction_id"]),
            product_keys.get(row["product_sku"]),
            rng.choice([store_keys, {**store_keys, **duplicate_store_keys}]).get(
                row["store_id"]
            ),
            vendor_keys.get(row["vendor_id"]),
            row["revenue"],
            row["units_sold"],
        ]
        for _ in range(rng.choice([1, 1, 2, 3])):
            if rng.random() < 0.3:
                column_index = rng.randrange(6)
                values[column_index] = (
                    rng.choice([None, 7777]) if column_index < 4 else None
                )
            fact_rows.append(tuple(values))
    return {
        "dim_transaction": [(key, id_) for id_, key in transaction_keys.items()],
        "dim_product": [
            (key, sku, rng.choice([sku.split("-")[0], "OLD", None]))
            for sku, key in product_keys.items()
        ],
        "dim_store": [
            (key, id_, rng.choice(["North", None]))
            for id_, key in [*store_keys.items(), *duplicate_store_keys.items()]
        ],
        "dim_vendor": [(key, id_) for id_, key in vendor_keys.items()],
        "fact_sales": fact_rows + [fact_rows[5]] * (len(fact_rows) // 2),
    }
