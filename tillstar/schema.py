"""Column names and types for every layer, from the CSV header to the star schema tables."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


class ExportField(NamedTuple):
    """An export column's CSV header, raw name, cleaned name and cleaned type."""

    header: str
    raw: str
    name: str
    type: DataType


# The columns of the order-line export, in file order.
EXPORT_FIELDS = (
    ExportField("order_id", "order_id", "order_id", BIGINT),
    ExportField("order_date", "order_date", "order_date", DATE),
    ExportField("status", "status", "status", STRING),
    ExportField("item_id", "item_id", "item_id", BIGINT),
    ExportField("sku", "sku", "sku", STRING),
    ExportField("qty_ordered", "qty_ordered", "quantity", DOUBLE),
    ExportField("price", "price", "unit_price", DOUBLE),
    ExportField("value", "value", "line_value", DOUBLE),
    ExportField("discount_amount", "discount_amount", "discount_amount", DOUBLE),
    ExportField("total", "total", "total_amount", DOUBLE),
    ExportField("category", "category", "category", STRING),
    ExportField("payment_method", "payment_method", "payment_method", STRING),
    ExportField("bi_st", "bi_st", "bi_st", STRING),
    ExportField("cust_id", "cust_id", "customer_id", BIGINT),
    ExportField("year", "year", "year", BIGINT),
    ExportField("month", "month", "month", STRING),
    ExportField("ref_num", "ref_num", "ref_num", BIGINT),
    ExportField("Name Prefix", "name_prefix", "name_prefix", STRING),
    ExportField("First Name", "first_name", "first_name", STRING),
    ExportField("Middle Initial", "middle_initial", "middle_initial", STRING),
    ExportField("Last Name", "last_name", "last_name", STRING),
    ExportField("Gender", "gender", "gender", STRING),
    ExportField("age", "age", "age", DOUBLE),
    ExportField("full_name", "full_name", "full_name", STRING),
    ExportField("E Mail", "e_mail", "email", STRING),
    ExportField("Customer Since", "customer_since", "customer_since", DATE),
    ExportField("SSN", "ssn", "social_security_number", STRING),
    ExportField("Phone No. ", "phone", "phone", STRING),
    ExportField("Place Name", "place_name", "place_name", STRING),
    ExportField("County", "county", "county", STRING),
    ExportField("City", "city", "city", STRING),
    ExportField("State", "state", "state", STRING),
    ExportField("Zip", "zip", "zip", STRING),
    ExportField("Region", "region", "region", STRING),
    ExportField("User Name", "user_name", "user_name", STRING),
    ExportField("Discount_Percent", "discount_percent", "discount_percent", DOUBLE),
)

STANDARD_HEADER = [field.header for field in EXPORT_FIELDS]
RAW_COLUMNS = [field.raw for field in EXPORT_FIELDS]

# Composite key of an order line (one item of one order), shared by all layers.
LINE_KEY = ["order_id", "item_id"]

_TYPES = {field.name: field.type for field in EXPORT_FIELDS} | {
    "free_products": DOUBLE,
    "row_id": BIGINT,
    "loaded_at": TIMESTAMP_NTZ,
    "customer_since_month": DATE,
    "valid_from": TIMESTAMP_NTZ,
    "valid_to": TIMESTAMP_NTZ,
    "date": DATE,
    "date_key": BIGINT,
    "quarter": STRING,
    "day_of_week": STRING,
    "is_weekend": BOOLEAN,
}


def schema_of(columns: list[str]) -> StructType:
    """Build a schema from cleaned-layer column names. A column has the same type in every table."""
    return StructType([StructField(column, _TYPES[column]) for column in columns])


CLEANED_COLUMNS = [field.name for field in EXPORT_FIELDS]
CLEANED_COLUMNS.insert(CLEANED_COLUMNS.index("unit_price"), "free_products")

# The columns of the five star schema tables.
CUSTOMER_COLUMNS = [
    "customer_id",
    "ref_num",
    "name_prefix",
    "full_name",
    "first_name",
    "middle_initial",
    "last_name",
    "gender",
    "age",
    "email",
    "customer_since",
    "customer_since_month",
    "social_security_number",
    "phone",
    "user_name",
    "zip",
]
PRODUCT_COLUMNS = ["item_id", "sku", "category"]
LOCATION_COLUMNS = ["zip", "place_name", "county", "city", "state", "region"]
DATE_COLUMNS = [
    "date",
    "date_key",
    "year",
    "quarter",
    "month",
    "day_of_week",
    "is_weekend",
]
FACT_COLUMNS = [
    "order_id",
    "order_date",
    "status",
    "item_id",
    "quantity",
    "free_products",
    "unit_price",
    "line_value",
    "discount_amount",
    "total_amount",
    "discount_percent",
    "payment_method",
    "bi_st",
    "year",
    "month",
    "customer_id",
]
VALIDITY = ["valid_from", "valid_to"]

RAW_SCHEMA = StructType([StructField(column, STRING) for column in RAW_COLUMNS])
EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("file_name", STRING),
        StructField("line_no", BIGINT),
        StructField("uploaded_at", TIMESTAMP_NTZ),
        StructField("line_text", STRING),
    ]
)
CLEANED_SCHEMA = schema_of(CLEANED_COLUMNS)
FEED_SCHEMA = schema_of(["row_id", "loaded_at", *CLEANED_COLUMNS])
CUSTOMER_SCHEMA = schema_of(CUSTOMER_COLUMNS + VALIDITY)
PRODUCT_SCHEMA = schema_of(PRODUCT_COLUMNS + VALIDITY)
LOCATION_SCHEMA = schema_of(LOCATION_COLUMNS)
DATE_SCHEMA = schema_of(DATE_COLUMNS)
FACT_SCHEMA = schema_of(FACT_COLUMNS)
