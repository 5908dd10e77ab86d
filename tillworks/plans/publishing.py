"""Publish stored transactions to the message topic, unchanged or as simulated live events."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillworks.functions.draws import DeterministicRandom
from tillworks.functions.money import FLASH_SALE_FACTOR, multiply_amount
from tillworks.functions.times import to_utc
from tillworks.operators import messages
from tillworks.operators.copies import number_duplicates
from tillworks.plans.sample_data import AS_OF
from tillworks.registry import query
from tillworks.schemas import PAYLOAD, TRANSACTION
from tillworks.sources import tables
from tillworks.sources.scratch import create_scratch_dir
from tillworks.sources.topics import FileTopic, Topic

# Metadata values and flash sale probability for simulated live events.
EVENT_SOURCE = "real-time"
PLATFORMS = ("web", "mobile", "app")
FLASH_SALE_PROBABILITY = 0.1


def as_events(
    transactions: DataFrame, sent_at: datetime.datetime, seed: int = 0
) -> DataFrame:
    """Add an event timestamp, source and platform, and discount some rows as flash sales.

    The original amount is kept as `list_amount`. Duplicate rows get independent random values, so
    the expected proportions hold even when the input has many duplicates.
    """
    rng = DeterministicRandom(seed, [*transactions.columns, "_copy"])
    events = number_duplicates(transactions, "_copy").select(
        *transactions.columns,
        col("total_amount").alias("list_amount"),
        lit(to_utc(sent_at).replace(tzinfo=None).isoformat()).alias("event_timestamp"),
        lit(EVENT_SOURCE).alias("source"),
        rng.chance("flash sale", FLASH_SALE_PROBABILITY).alias("is_flash_sale"),
        rng.choice("platform", PLATFORMS).alias("platform"),
    )
    discounted_amount = multiply_amount("list_amount", lit(FLASH_SALE_FACTOR))
    paid_amount = when(col("is_flash_sale"), discounted_amount).otherwise(
        col("list_amount")
    )
    return events.withColumn("total_amount", paid_amount)


def publish(df: DataFrame, topic: Topic) -> None:
    """Publish one keyless JSON message per row, including only columns in the payload schema."""
    topic.publish(
        messages.encode(
            df.select([name for name in PAYLOAD.names if name in df.columns])
        )
    )


@query
def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the transaction history to simulated live events, about 10% of them flash sales."""
    base_columns = (
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "status",
    )
    event_columns = [name for name in PAYLOAD.names if name not in TRANSACTION.names]
    events = as_events(
        tables.transactions(spark, data_dir).select(*base_columns, "total_amount"),
        AS_OF,
    )
    return events.select(*base_columns, "list_amount", "total_amount", *event_columns)


@query
def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each transaction in the history to its JSON message text."""
    return messages.encode(tables.transactions(spark, data_dir)).selectExpr(
        "string(value) message"
    )


@query
def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full transaction history to a file-backed topic, then replay and decode it."""
    topic = FileTopic(f"{create_scratch_dir(spark, 'published')}/topic")
    publish(tables.transactions(spark, data_dir), topic)
    decoded = messages.decode(topic.replay(spark), TRANSACTION.names)
    return decoded.selectExpr("string(value) AS message", *TRANSACTION.names)
