"""Test PII erasure for lapsed customers. All personal data is synthetic."""

import shutil
from datetime import date
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import moment, collect_sorted_rows, write_tables
from tillstar.plans.erasure import (
    PERSONAL_COLUMNS,
    ErasureIncomplete,
    erase_lapsed_customers,
)
from tillstar.plans.star import Star, take_over

CUTOFF = date(2019, 7, 1)
DAY_BEFORE = date(2019, 6, 30)
PERSON = dict.fromkeys(PERSONAL_COLUMNS, "x") | {"zip": "1", "valid_from": moment(1)}
ACTIVE_CUSTOMER_IDS = {1, 2}


@pytest.fixture
def stored(tmp_path):
    versions = [
        {"customer_id": 1},
        {"customer_id": 2, "customer_since": CUTOFF, "valid_to": moment(2)},
        {"customer_id": 2, "customer_since": DAY_BEFORE, "valid_from": moment(2)},
        {"customer_id": 3, "customer_since": DAY_BEFORE, "valid_to": moment(2)},
        {"customer_id": 3, "valid_from": moment(2)},
        {"customer_id": 4},
    ]
    orders = [
        {"customer_id": 1, "order_date": CUTOFF, "status": "canceled"},
        {"customer_id": 3, "order_date": DAY_BEFORE},
        {"customer_id": 3},
        {"order_date": CUTOFF},
    ]
    month_by_date = {CUTOFF: CUTOFF, DAY_BEFORE: DAY_BEFORE.replace(day=1)}
    customers = [
        PERSON
        | version
        | {"customer_since_month": month_by_date.get(version.get("customer_since"))}
        for version in versions
    ]
    return write_tables(
        tmp_path / "stored", stored_customers=customers, stored_orders=orders
    )


def read_customer_ids_with_pii(folder) -> set[int]:
    tables = (pq.ParquetFile(path).read() for path in folder.rglob("*.parquet"))
    return {
        row["customer_id"]
        for table in tables
        for row in table.to_pylist()
        if row["email"]
    }


def test_erases_lapsed_customer_pii_from_all_versions_and_files(
    spark, tmp_path, stored, any_size
):
    star_path = tmp_path / "star"
    result_df = erase_lapsed_customers(spark, stored, str(star_path))
    assert collect_sorted_rows(result_df, "customer_id", "zip", *PERSONAL_COLUMNS) == [
        (key, "1", *["x" if key in ACTIVE_CUSTOMER_IDS else ""] * 9)
        for key in (1, 2, 2, 3, 3, 4)
    ]
    assert read_customer_ids_with_pii(star_path) == ACTIVE_CUSTOMER_IDS
    files_before_rerun = set(star_path.rglob("*"))
    assert collect_sorted_rows(
        erase_lapsed_customers(spark, stored, str(star_path))
    ) == collect_sorted_rows(result_df)
    assert set(star_path.rglob("*")) == files_before_rerun


def test_in_place_erasure_fails_until_superseded_files_are_deleted(
    spark, tmp_path, stored
):
    star = Star(spark, str(tmp_path / "star"))
    take_over(star, stored, "stored_customers")
    with pytest.raises(ErasureIncomplete) as exc_info:
        erase_lapsed_customers(spark, stored, star.path)
    with_pii_df = star.customers.read().filter("email != ''")
    assert {
        key for (key,) in collect_sorted_rows(with_pii_df, "customer_id")
    } == ACTIVE_CUSTOMER_IDS
    folders = [urlparse(folder).path for folder in exc_info.value.folders]
    assert folders == star.customers.superseded_folders() and len(folders) == 2
    for folder in folders:
        shutil.rmtree(folder)
    assert erase_lapsed_customers(spark, stored, star.path).count() == 6
    assert read_customer_ids_with_pii(tmp_path / "star") == ACTIVE_CUSTOMER_IDS
