"""Raw CSV exports produce the same star schema tables as equivalent typed extracts. The inline files are synthetic."""

from starwright.model import DIM_CALENDAR, LOAD_ORDER
from starwright.plans.exports import csv_to_warehouse
from starwright.sources.ledgers import LOAD_LOG, QUARANTINE
from tests.made_up import write_files
from tests.support import assert_matches_spec, assert_same_rows, to_tuples
from tests.test_build import (
    ACCOUNTS_HEADER,
    ATTRIBUTES_HEADER,
    CONTENTS_HEADER,
    PLANS_HEADER,
    SUBSCRIPTION_STARTS_HEADER,
)

MARCH = "2024-03-01 09:00:00"
LATER = "2025-01-13 09:00:00"


def test_mixed_dialect_exports_match_typed_extracts(
    spark, extracts_of, tmp_path, warehouse, target
):
    accounts_csv = f"{ACCOUNTS_HEADER}1,Añá Muñoz,ana@example.com,01/03/2024 09:00:00,01/03/2024 09:00:00\n"
    name_updates_csv = "".join(
        f"1,{name},ana@example.com,01/03/2024 09:00:00,13/01/2025 09:00:00\r"
        for name in ("Zoe", "Bea")
    )
    files = {
        "a/subscriptions_historical.csv": f"{PLANS_HEADER}1,Seed,5,{MARCH},{MARCH}\n2,,5,{MARCH},{MARCH}\n",
        "b/accounts_historical.csv": accounts_csv.replace(",", ";").encode("cp850"),
        "b/_extra/accounts_daily.csv": (ACCOUNTS_HEADER + name_updates_csv).encode(
            "utf-16"
        ),
        "a/contents_historical.csv": f"{CONTENTS_HEADER}7,1,'Soup, hot',,video,{MARCH},{MARCH}\nx,1,,,,,\n",
        "a/content_attributes_historical.csv": ATTRIBUTES_HEADER,
        "c/accounts_subscription_historical.csv": f"{SUBSCRIPTION_STARTS_HEADER}1,1,01.03.2024\n".replace(
            ",", "|"
        ),
        "c/tags.csv": "tag\nred\n",
    }
    typed_source = extracts_of(
        subscription_extracts=[(1, "Seed", 5, MARCH, MARCH, "2024-12-31")],
        accounts_historical=[(1, "Añá Muñoz", "ana@example.com", MARCH, MARCH)],
        accounts_daily=[(1, "Zoe", "ana@example.com", MARCH, LATER, "2025-01-13")],
        contents_historical=[(7, 1, "Soup, hot", None, "video", MARCH, MARCH)],
        accounts_subscription_historical=[(1, 1, "2024-03-01")],
    )
    for _ in range(2):
        report_df = csv_to_warehouse(
            spark, write_files(tmp_path / "exports", files), target
        )
    for table in set(LOAD_ORDER) - {DIM_CALENDAR}:
        assert_matches_spec(warehouse.read(table), typed_source, f"{table.name}_load")
    expected_reasons = ["missing_subscription_name", "bad_value", "missing_id"]
    assert_same_rows(warehouse.read(QUARANTINE).select("reason"), zip(expected_reasons))

    def compute_key_checksum(table):
        keys = [
            key
            for row in to_tuples(warehouse.read(table).select(*table.key))
            for key in row
            if key != "NA"
        ]
        return sum(key if isinstance(key, int) else int(key[:6], 16) for key in keys)

    assert_same_rows(
        report_df.select("table_name", "key_total"),
        [(table.name, compute_key_checksum(table)) for table in LOAD_ORDER],
    )


def test_realistic_exports_load_with_low_reject_rate(spark, sample, warehouse, target):
    assert all(
        row.row_count > row.default_rows
        for row in csv_to_warehouse(spark, sample, target).collect()
    )
    load_log_df = warehouse.read(LOAD_LOG).filter(
        "table_name RLIKE '_(historical|daily)$'"
    )
    assert (
        load_log_df.selectExpr("sum(rows_rejected) / sum(rows_loaded)").first()[0]
        < 0.05
    )
