"""Building small inputs. Every customer, product and payment here is made up for the tests."""

import datetime
import itertools
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks import schemas
from tillworks.operators.curation import curate, curate_dated
from tillworks.sources.topics import FileTopic
from tillworks.streaming.sinks import Destination

BASE_TIME = datetime.datetime(2024, 1, 1)

_TABLE_SCHEMAS = {
    "raw_transactions": schemas.TRANSACTION,
    "txn_json_lines": schemas.LANDED_LINE,
    "txn_messages": schemas.RECORD,
    "shop_products": schemas.PRODUCT,
    "shop_customers": schemas.CUSTOMER,
}


def at(seconds: float) -> datetime.datetime:
    """Return the timestamp `seconds` after the start of 2024."""
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def transaction(**overrides) -> dict:
    """Build a valid transaction dated on a Monday, with `overrides` applied."""
    return {
        "transaction_id": "T1",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": 1,
        "unit_price": 10.0,
        "total_amount": 10.0,
        "transaction_date": "2024-01-15T10:30:00",
        "payment_method": "Card",
        "status": "completed",
        "customer_country": "Peru",
        "product_category": "Toys",
        **overrides,
    }


def message(seconds: float, **overrides) -> dict:
    """Build a transaction message sent `seconds` into 2024, without a partition or offset."""
    return {
        "timestamp": at(seconds),
        "value": json.dumps(transaction(**overrides)).encode(),
    }


def landed_lines(file_name: str, day: int, transactions: Iterable[dict]) -> list[dict]:
    """Build the rows for a JSON Lines file that landed on the given day of January 2024."""
    metadata = {"file_name": file_name, "drop_date": datetime.date(2024, 1, day)}
    return [
        {**metadata, "line_no": n, "line": json.dumps(t)}
        for n, t in enumerate(transactions)
    ]


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows`. Naive timestamps are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def raw(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, schemas.TRANSACTION)


def sales(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return curate(raw(spark, rows))


def dated_sales(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return curate_dated(raw(spark, rows))


def write_shop(directory: Path, **tables: Sequence[dict]) -> str:
    """Write the five shop tables as Parquet. Omitted tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), directory / f"{name}.parquet"
        )
    return str(directory)


def destination(directory: Path, name: str = "out") -> Destination:
    return Destination(
        str(directory / name), str(directory / f"{name}-checkpoint"), until_drained=True
    )


def delete_last_commit(target: Destination) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = Path(target.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class AppendableTopic:
    """A file-backed, single-partition topic that tests can append message batches to."""

    def __init__(self, directory: Path):
        self.folder = directory / "topic"
        self.folder.mkdir(parents=True)
        self.files = FileTopic(str(self.folder))
        self.next_offset = 0
        self._deliveries = itertools.count()

    def send(self, *messages: dict) -> None:
        start_offset, self.next_offset = self.next_offset, self.next_offset + len(
            messages
        )
        records = [
            {"topic_partition": 0, "record_offset": offset, **msg}
            for offset, msg in enumerate(messages, start_offset)
        ]
        path = self.folder / f"{next(self._deliveries):06d}.parquet"
        pq.write_table(_to_arrow_table(records, schemas.RECORD), path)
