"""Build rows for the three dimension tables and the quarantine table from screened invoice lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.times import minute_key, weekday_name
from tillstar.operators.grouping import last_row_per_key, summarise_grouping_sets
from tillstar.operators.screening import PRODUCT_NAME, get_rejected_lines
from tillstar.schemas import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, TableSpec
from tillstar.sources.scratch import checkpoint


class Precedence(NamedTuple):
    """Deduplication order: a key's dimension row comes from its last line by the `batch` columns, then `position`.

    `position` is a single number, so that Spark can find the maximum with a hash aggregation instead of a sort.
    The `earliest` columns have their minimum on the selected line and are included in the output.
    """

    position: str
    batch: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()


LAST_IN_FEED = Precedence("row_seq")
LAST_IN_FILES = Precedence("record_no", batch=("file_path",))
# Matches the result of loading deliveries one at a time. An earlier delivery date outweighs any `row_seq` difference.
LAST_IN_FIRST_DELIVERY = Precedence(
    f"row_seq - unix_date(delivered_on) * {2**64}BD", earliest=("delivered_on",)
)


class DimensionSpec(NamedTuple):
    """Mapping from invoice lines to a dimension: its `key`, attribute `fields`, eligibility filter and output `columns`."""

    key: str
    key_from: str
    columns: tuple[str, ...]
    fields: tuple[str, ...] = ()
    eligible: str = "true"


DIMENSION_SPECS = {
    DIM_CUSTOMER.name: DimensionSpec(
        key="customer_id",
        key_from="customer_id",
        fields=("country",),
        eligible="country IS NOT NULL",
        columns=("customer_id", "country"),
    ),
    # Lines without a positive price are stock adjustments, whose descriptions are notes rather than product names.
    DIM_PRODUCT.name: DimensionSpec(
        key="product_id",
        key_from="if(unit_price > 0, stock_code, NULL)",
        fields=("description",),
        columns=("product_id", f"{PRODUCT_NAME} AS description"),
    ),
    DIM_DATE.name: DimensionSpec(
        key="datetime",
        key_from="invoiced_at",
        columns=(
            f"{minute_key('datetime')} AS datetime_id",
            "datetime",
            *[
                f"{part}(datetime) AS {part}"
                for part in ("year", "quarter", "month", "day", "hour", "minute")
            ],
            f"{weekday_name('datetime')} AS day_name",
        ),
    ),
}


class StagedUpdates:
    """Candidate rows for the quarantine table and for `dimensions`, staged from a batch of screened lines.

    A single pass extracts the rejected lines and finds the last position of each version of each key. It uses a
    hash aggregation, which reduces hot keys before the shuffle and leaves few rows to deduplicate.
    """

    def __init__(
        self,
        screened: DataFrame,
        dimensions: Sequence[TableSpec],
        precedence: Precedence = LAST_IN_FEED,
    ):
        specs = [DIMENSION_SPECS[dimension.name] for dimension in dimensions]
        self._order = f"struct({', '.join([*precedence.batch, 'position'])})"
        self._origin = {
            "position": "max(position)",
            **{column: f"min({column})" for column in precedence.earliest},
        }
        keyed_lines = screened.selectExpr(
            "*",
            f"{precedence.position} AS position",
            "if(refused, struct(*), NULL) AS refused_line",
        ).withColumns(
            {spec.key: F.expr(f"if(refused, NULL, {spec.key_from})") for spec in specs}
        )
        grouping_sets = [
            ["refused_line"],
            *[[spec.key, *spec.fields, *precedence.batch] for spec in specs],
        ]
        self._versions = checkpoint(
            summarise_grouping_sets(keyed_lines, grouping_sets, **self._origin)
        )

    def refused(self) -> DataFrame:
        """Return the rejected lines for the quarantine table."""
        return get_rejected_lines(self._versions.select("refused_line.*"))

    def rows(self, dimension: TableSpec) -> DataFrame:
        """Return one dimension row per key, with the `position` of its source line."""
        spec = DIMENSION_SPECS[dimension.name]
        candidates = self._versions.filter(
            f"{spec.key} IS NOT NULL AND {spec.eligible}"
        )
        deduplicated = last_row_per_key(
            candidates, [spec.key], self._order, [*spec.fields, *self._origin]
        )
        return deduplicated.selectExpr(*spec.columns, *self._origin)

    def keys(self, dimension: TableSpec) -> DataFrame:
        """Return all keys the batch's facts could reference, even those with no dimension row. May contain duplicates."""
        spec = DIMENSION_SPECS[dimension.name]
        return self._versions.filter(f"{spec.key} IS NOT NULL").selectExpr(
            spec.columns[0]
        )
