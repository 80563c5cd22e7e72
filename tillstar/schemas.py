"""Column definitions, keys and length limits for the feed and star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


@dataclass(frozen=True)
class TableSpec:
    """Table definition: name, columns and their SQL types, key, and maximum string lengths in characters.

    `part` is an optional low-cardinality string expression, such as a row's month. When set, the table is
    partitioned into `<part_name>=<value>` folders, which allows partition pruning.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    part: str | None = None
    part_name: str = "year_month"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def key_column(self) -> str:
        """The key column's name. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column


# The eight fields of an invoice line, in raw file header order.
LINE_FIELDS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "string",
    "unit_price": MONEY,
    "customer_id": "bigint",
    "country": "string",
}

# Lineage columns trace a line back to a feed table delivery or a raw file record.
FEED_LINEAGE_FIELDS = {"row_seq": "bigint", "delivered_on": "date"}
FILE_LINEAGE_FIELDS = {"file_path": "string", "record_no": "bigint"}

INVOICE_FEED = TableSpec(
    "invoice_feed", {**FEED_LINEAGE_FIELDS, **LINE_FIELDS}, key=("row_seq",)
)
FEED_FILES = TableSpec(
    "feed_files",
    {"file_path": "string", "delivered_on": "date", "content": "binary"},
    key=("file_path",),
)
STAGED_LINES = TableSpec(
    "staged_lines",
    {**FILE_LINEAGE_FIELDS, **LINE_FIELDS},
    key=tuple(FILE_LINEAGE_FIELDS),
)
MALFORMED_RECORDS = TableSpec(
    "broken_records",
    {**FILE_LINEAGE_FIELDS, "text": "string", "reason": "string"},
    key=(*FILE_LINEAGE_FIELDS, "text"),
)
QUARANTINE = TableSpec(
    "quarantined_lines",
    {
        **FEED_LINEAGE_FIELDS,
        **FILE_LINEAGE_FIELDS,
        **LINE_FIELDS,
        "reasons": "array<string>",
    },
    key=(*FEED_LINEAGE_FIELDS, *FILE_LINEAGE_FIELDS, *LINE_FIELDS),
)

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    {"customer_id": "bigint", "country": "string"},
    key=("customer_id",),
    limits={"country": 30},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    {"product_id": "string", "description": "string"},
    key=("product_id",),
    limits={"product_id": 15, "description": 40},
)
DIM_DATE = TableSpec(
    "dim_date",
    {
        "datetime_id": "string",
        "datetime": "timestamp_ntz",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
        "minute": "int",
        "day_name": "string",
    },
    key=("datetime_id",),
    limits={"datetime_id": 15, "day_name": 10},
)
FACT_MONTH = "substr(datetime_id, 1, 6)"

# `quantity` is a sum of line quantities, so it needs a wider type. `total` fits any quantity times any price.
FACT_INVOICES = TableSpec(
    "fact_invoices",
    {
        "invoice_key": "bigint",
        "invoice_id": "string",
        "datetime_id": "string",
        "product_id": "string",
        "customer_id": "bigint",
        "quantity": "bigint",
        "price": MONEY,
        "total": MONEY_SUM,
    },
    key=("invoice_key",),
    limits={"invoice_id": 10, "datetime_id": 15, "product_id": 15},
    part=FACT_MONTH,
)
# Duplicates removed from the fact table by a repair, each with the key of the retained fact.
REMOVED_FACTS = TableSpec(
    "removed_facts", {**FACT_INVOICES.columns, "kept_key": "bigint"}, FACT_INVOICES.key
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE)
STAR_SCHEMA_TABLES = (*DIMENSIONS, FACT_INVOICES)

# The grain of the fact table. Lines with the same natural key are netted into one fact.
NATURAL_KEY = ("invoice_id", "datetime_id", "product_id", "customer_id", "price")

# Streaming fact table. Rows are mutable and have no surrogate key.
LIVE_FACTS = TableSpec(
    "live_facts",
    {
        column: sql_type
        for column, sql_type in FACT_INVOICES.columns.items()
        if column != "invoice_key"
    },
    key=NATURAL_KEY,
    part=FACT_MONTH,
)

# Invoice and customer IDs are sequential, so IDs in the same batch share their leading digits.
NUM_BUCKETS = 32


def make_prefix_bucketed_spec(
    name: str, columns: Mapping[str, str], bucket_column: str
) -> TableSpec:
    """Build a spec keyed on all columns and bucketed by `bucket_column` prefix, so a batch touches few buckets."""
    prefix_expr = f"regexp_extract(string({bucket_column}), '[1-9][0-9]{{0,2}}', 0)"
    return TableSpec(
        name,
        columns,
        tuple(columns),
        {},
        f"string(pmod(hash({prefix_expr}), {NUM_BUCKETS}))",
        "bucket",
    )
