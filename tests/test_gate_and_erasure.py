"""Test the ingestion quality gate and dormant customer erasure. Malformed lines are synthetic."""

import json
import shutil
from datetime import date

import pytest
from pyspark.sql.functions import lit, substring_index

from tests.builders import create_df, raw, transaction
from tests.comparison import assert_same_rows, collect_rows
from tillworks.plans.erasure import erase_dormant
from tillworks.plans.gate import validate_and_curate_files
from tillworks.schemas import CUSTOMER
from tillworks.sources.staging import StagingArea

SALE, FAILURE = (
    json.dumps(transaction(status=status)) for status in ("completed", "failed")
)
CUTOFF = date(2024, 2, 1)
EXPECTED_AFTER_ERASURE = [
    ("ERASED", False, 3, date(2024, 1, 31), 30.0),
    ("on the day", True, 1, CUTOFF, 10.0),
    ("new account", True, 1, date(2024, 1, 1), 10.0),
    ("dateless", True, 1, None, 10.0),
    (None, False, 1, date(2024, 1, 1), 10.0),
]


def test_gate_publishes_or_quarantines_whole_files_and_releases_fixed_files(
    spark, tmp_path
):
    def run_gate(**files: list[str]):
        for name, lines in files.items():
            (tmp_path / "in" / name).write_text("\n".join(lines))
        audit_df = validate_and_curate_files(
            spark, *(str(tmp_path / name) for name in ("in", "out", "held"))
        )
        return collect_rows(
            audit_df.withColumn("file_name", substring_index("file_name", "/", -1))
        )

    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / name))

    (tmp_path / "in").mkdir()
    over_limit_lines = [*[SALE] * 98, "{", " "]
    no_sales_lines = [FAILURE, "{}"]
    first_audit = run_gate(
        on_the_limit=[*[SALE] * 99, "{", " "],
        over=over_limit_lines,
        unsold=no_sales_lines,
    )
    assert_same_rows(
        first_audit,
        [
            ("on_the_limit", 100, 1, 99, "published", 99, 990.0),
            ("over", 99, 1, 98, "damaged", 0, 0.0),
            ("unsold", 2, 0, 0, "no_sales", 0, 0.0),
        ],
    )
    assert_same_rows(run_gate(), first_audit)
    assert (
        len(read_table("out/curated").columns),
        read_table("out/audit").count(),
    ) == (17, 3)
    assert [
        row.line for row in read_table("held").orderBy("file_name", "line_no").collect()
    ] == [
        *over_limit_lines,
        *no_sales_lines,
    ]
    run_gate(over=[SALE] * 99)
    assert (read_table("out/curated").count(), read_table("held").count()) == (198, 2)


@pytest.fixture
def stores(spark, tmp_path) -> tuple[str, str]:
    purchases = [
        ("gone", "2024-02-01T00:30:00+01:00"),
        ("gone", None),
        ("old account", None),
        ("on the day", "2024-02-01"),
        ("new account", "2024-01-01"),
        ("dateless", "soon"),
        (None, "2024-01-01"),
    ]
    signup_dates = dict.fromkeys(["gone", "dateless", "on the day"]) | {
        "new account": "2024-02-01"
    }
    signup_dates |= dict.fromkeys(["old account", "never bought"], "2024-01-31")
    history_df = raw(
        spark,
        [
            transaction(customer_id=customer, transaction_date=ts)
            for customer, ts in purchases
        ],
    )
    history_df.withColumn("note", lit("kept")).write.parquet(
        f"{tmp_path}/history", None, "status"
    )
    accounts = [
        {"customer_id": customer, "signup_date": day}
        for customer, day in signup_dates.items()
    ]
    create_df(spark, accounts, CUSTOMER).write.parquet(f"{tmp_path}/accounts")
    return f"{tmp_path}/history", f"{tmp_path}/accounts"


def test_erasure_purges_dormant_ids_from_all_files_and_rerun_is_noop(
    spark, stores, tmp_path
):
    columns = spark.read.parquet(stores[0]).columns
    assert_same_rows(erase_dormant(spark, *stores, CUTOFF), EXPECTED_AFTER_ERASURE)
    assert spark.read.parquet(stores[0]).columns == columns
    assert (tmp_path / "history" / "status=completed").is_dir()

    files = set(tmp_path.rglob("*.parquet"))
    stored_ids_df = spark.read.schema("customer_id string").parquet(*map(str, files))
    assert set(collect_rows(stored_ids_df)) == {
        row[:1] for row in EXPECTED_AFTER_ERASURE
    }
    assert_same_rows(erase_dormant(spark, *stores, CUTOFF), EXPECTED_AFTER_ERASURE)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_interrupted_erasure_completes_on_rerun(spark, stores, monkeypatch):
    def interrupt_swap(*_):
        shutil.rmtree(stores[0])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagingArea, "_finish", interrupt_swap)
        erase_dormant(spark, *stores, CUTOFF)
    assert_same_rows(erase_dormant(spark, *stores, CUTOFF), EXPECTED_AFTER_ERASURE)
