"""Column names, declared schemas and the customer dimension's shape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six attributes of a customer row, in file order.
CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "city", "state")
# Attributes whose change opens a new dimension version.
TRACKED_COLUMNS = ("first_name", "last_name", "email", "city", "state")
# The six fields of an order line, in file order.
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "order_date", "quantity", "total_amount")
# Order fields that are not the order key, used as the last tie-break between deliveries.
ORDER_PAYLOAD = ORDER_COLUMNS[1:]
# Landing metadata carried by every raw line.
LANDING_COLUMNS = ("load_date", "source_file", "file_modified_at")
# Validity and audit columns of a type-2 dimension row.
VALIDITY_COLUMNS = ("effective_start_date", "effective_end_date", "is_current", "created_at")
DIM_COLUMNS = CUSTOMER_COLUMNS + VALIDITY_COLUMNS
KEYED_DIM_COLUMNS = ("customer_sk",) + DIM_COLUMNS

CUSTOMER_SCHEMA = StructType([StructField(c, StringType(), True) for c in CUSTOMER_COLUMNS])
ORDER_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in ORDER_COLUMNS])
ORDER_TYPED_SCHEMA = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("customer_id", StringType(), True),
        StructField("product_id", StringType(), True),
        StructField("order_date", DateType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("total_amount", DoubleType(), True),
    ]
)
DIM_SCHEMA = StructType(
    list(CUSTOMER_SCHEMA.fields)
    + [
        StructField("effective_start_date", DateType(), True),
        StructField("effective_end_date", DateType(), True),
        StructField("is_current", BooleanType(), True),
        StructField("created_at", TimestampType(), True),
    ]
)
KEYED_DIM_SCHEMA = StructType([StructField("customer_sk", LongType(), True)] + list(DIM_SCHEMA.fields))


@dataclass(frozen=True)
class DimensionSpec:
    """Names that define a type-2 dimension: business key, tracked attributes, validity columns."""

    keys: tuple[str, ...] = ("customer_id",)
    tracked: tuple[str, ...] = TRACKED_COLUMNS
    start: str = "effective_start_date"
    end: str = "effective_end_date"
    flag: str = "is_current"
    created: str = "created_at"
    surrogate: str = "customer_sk"

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.keys + self.tracked

    @property
    def columns(self) -> tuple[str, ...]:
        return self.attributes + (self.start, self.end, self.flag, self.created)

    @property
    def keyed_columns(self) -> tuple[str, ...]:
        return (self.surrogate,) + self.columns


CUSTOMER_DIM = DimensionSpec()
