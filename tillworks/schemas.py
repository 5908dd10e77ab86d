"""Fixed schemas for all data the library reads and writes. Every field is nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def extend(base: StructType, **new_fields: DataType) -> StructType:
    """Return a new schema with `new_fields` appended to the fields of `base`."""
    return StructType(
        [
            *base.fields,
            *(StructField(name, dtype) for name, dtype in new_fields.items()),
        ]
    )


def _build_schema(**fields: DataType) -> StructType:
    return extend(StructType(), **fields)


# One product in one payment attempt. Despite its name, transaction_date holds a date and a time.
TRANSACTION = _build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    transaction_date=StringType(),
    payment_method=StringType(),
    status=StringType(),
    customer_country=StringType(),
    product_category=StringType(),
)

# The JSON payload of a streamed message: a transaction plus the producer's event metadata.
PAYLOAD = extend(
    TRANSACTION,
    event_timestamp=StringType(),
    source=StringType(),
    is_flash_sale=BooleanType(),
    platform=StringType(),
)

# One record of the message topic.
RECORD = _build_schema(
    topic_partition=LongType(),
    record_offset=LongType(),
    timestamp=TimestampType(),
    value=BinaryType(),
)

# Archived messages keep their partition and offset so they can be matched to replayed records.
ARCHIVE = extend(
    PAYLOAD,
    topic_partition=LongType(),
    record_offset=LongType(),
    timestamp=TimestampType(),
    processing_date=DateType(),
)

# One line of a landed JSON Lines file.
LANDED_LINE = _build_schema(
    file_name=StringType(),
    line_no=LongType(),
    drop_date=DateType(),
    line=StringType(),
)

PRODUCT = _build_schema(
    product_id=StringType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
    brand=StringType(),
)

CUSTOMER = _build_schema(
    customer_id=StringType(),
    name=StringType(),
    email=StringType(),
    country=StringType(),
    signup_date=StringType(),
)
