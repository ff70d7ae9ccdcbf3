"""Declared schemas of the hub transaction sources and the lookups.

Every job reads its sources through these declarations: a column a job needs
must be present and convertible to its declared type, or the job stops before
it writes anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()

# Hub and revision header shared by all seven transaction tables, in table order.
COMMON_COLUMNS: list[tuple[str, T.DataType]] = [
    ("user_id", LONG),
    ("user_name", STRING),
    ("user_type", STRING),
    ("user_region", STRING),
    ("user_join_date", DATE),
    ("parent_name", STRING),
    ("country_name", STRING),
    ("transaction_id", LONG),
    ("transaction_date", TIMESTAMP),
    ("version", LONG),
    ("currency_exchange_rate", DOUBLE),
]


def _party(prefix: str) -> list[tuple[str, T.DataType]]:
    return [
        (f"{prefix}_id", LONG),
        (f"{prefix}_name", STRING),
        (f"{prefix}_mobile", STRING),
        (f"{prefix}_gender", STRING),
        (f"{prefix}_join_date", DATE),
    ]


PRODUCT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("business_category", STRING),
    ("category_id", LONG),
    ("category", STRING),
    ("product_id", LONG),
    ("product", STRING),
]

_OWN_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "sale_txn": _party("customer") + PRODUCT_COLUMNS + [
        ("market_type", STRING), ("sale_type", STRING), ("unit_type", STRING),
        ("attribute", STRING), ("quantity", DOUBLE), ("unit_price", DOUBLE),
        ("product_amount", DOUBLE), ("sub_total_amount", DOUBLE),
        ("commission_amount", DOUBLE), ("discount_amount", DOUBLE),
        ("net_amount", DOUBLE), ("paid_amount", DOUBLE), ("due_amount", DOUBLE),
        ("due_receivable_date", DATE), ("cogs_amount", DOUBLE),
    ],
    "machine_rent_txn": _party("customer") + PRODUCT_COLUMNS + [
        ("unit_type", STRING), ("quantity", DOUBLE), ("unit_price", DOUBLE),
        ("unit_count", DOUBLE), ("amount", DOUBLE), ("sub_total_amount", DOUBLE),
        ("net_amount", DOUBLE), ("paid_amount", DOUBLE), ("due_amount", DOUBLE),
        ("due_receivable_date", DATE), ("land_type", STRING), ("land_size", DOUBLE),
        ("start_date_time", TIMESTAMP), ("end_date_time", TIMESTAMP), ("rent_hour", DOUBLE),
    ],
    "advisory_txn": _party("customer") + [
        ("categories_ids", STRING), ("business_categories", STRING), ("categories", STRING),
        ("tags_ids", STRING), ("tags", STRING), ("comments", STRING),
        ("amount", DOUBLE), ("usd_amount", DOUBLE),
    ],
    "purchase_txn": _party("supplier") + PRODUCT_COLUMNS + [
        ("market_type", STRING), ("unit_type", STRING), ("attribute", STRING),
        ("quantity", DOUBLE), ("unit_price", DOUBLE), ("product_amount", DOUBLE),
        ("sub_total_amount", DOUBLE), ("commission_amount", DOUBLE),
        ("net_amount", DOUBLE), ("paid_amount", DOUBLE), ("due_amount", DOUBLE),
        ("due_payable_date", DATE),
    ],
    "processing_txn": PRODUCT_COLUMNS + [
        ("unit_type", STRING), ("quantity", DOUBLE), ("unit_price", DOUBLE),
        ("amount", DOUBLE), ("production_cost", DOUBLE),
    ],
    "machine_purchase_txn": _party("supplier") + PRODUCT_COLUMNS + [
        ("quantity", DOUBLE), ("unit_price", DOUBLE), ("total_amount", DOUBLE),
        ("paid_amount", DOUBLE), ("due_amount", DOUBLE), ("due_payable_date", DATE),
    ],
    "expense_txn": [
        ("business_category", STRING), ("expense_category", STRING),
        ("expense_type", STRING), ("product_category_id", LONG),
        ("product_category", STRING), ("total_amount", DOUBLE),
    ],
}

# The seven transaction sources, in the order reports list them.
TRANSACTION_TABLES: list[str] = [
    "sale_txn",
    "machine_rent_txn",
    "advisory_txn",
    "purchase_txn",
    "processing_txn",
    "machine_purchase_txn",
    "expense_txn",
]

SOURCE_COLUMNS: dict[str, dict[str, T.DataType]] = {
    table: dict(COMMON_COLUMNS + _OWN_COLUMNS[table]) for table in TRANSACTION_TABLES
}

SOURCE_COLUMNS["hub_users"] = {
    "user_id": LONG, "user_name": STRING, "user_type": STRING, "parent_name": STRING,
    "country_name": STRING, "user_region": STRING, "branch": STRING,
    "join_date": DATE, "is_active": T.BooleanType(),
}
SOURCE_COLUMNS["franchise_access"] = {"franchisee": STRING, "email": STRING, "granted_on": DATE}
SOURCE_COLUMNS["usd_workbook_rows"] = {
    "workbook": STRING, "user_name": STRING, "date_of_transaction": TIMESTAMP,
    "transaction_id": STRING, "usd_net_amount": DOUBLE,
}

HUB = ["country_name", "parent_name", "user_type", "user_region", "user_name", "user_id"]
COMMON_NAMES = [name for name, _ in COMMON_COLUMNS]


def struct_of(table: str, columns: list[str] | None = None) -> T.StructType:
    """The declared StructType of a source, optionally narrowed to some columns."""
    declared = SOURCE_COLUMNS[table]
    names = columns if columns is not None else list(declared)
    return T.StructType([T.StructField(n, declared[n], True) for n in names])
