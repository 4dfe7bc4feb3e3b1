"""Tests for reading, loading and reporting on CSV deliveries. All files are synthetic."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.rows import frame, logs, write_tables
from tickloom.plans import deliveries, deliveries_sql, trades_sql
from tickloom.plans.shared_sql import ACCOUNT_LINKS_CTES
from tickloom.schemas import CSV_LINES, TRADE_TABLES
from tickloom.sources.deliveries import read_csv_delivery, unpack_deliveries
from tickloom.sources.inputs import get_input_path, read_input
from tickloom.sources.stores import TradeStore

METRIC_VALUES_SQL = f"""WITH {ACCOUNT_LINKS_CTES}, {trades_sql.METRICS_CTES}
SELECT if(short, 'deals_1_minute', 'paired_deals_30_sec'), platform, login, NULL, count(*)
FROM counted GROUP BY ALL UNION ALL SELECT 'pair', NULL, login1, login2, 1 FROM links"""


@pytest.fixture
def store(spark, tmp_path) -> TradeStore:
    return TradeStore(spark, tmp_path / "store")


def write_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


def reference_load(data_dir: str) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Load files sequentially and return each file's outcome and the final tables."""
    tables = {
        name: collect_sorted_rows(pq.read_table(get_input_path(data_dir, name)))
        for name in TRADE_TABLES
    }
    records_by_file = defaultdict(list)
    for record in run_sql(data_dir, deliveries_sql.MULTILINE_CSV_INTAKE).to_pylist():
        records_by_file[record["file_id"]].append(record)
    files = collect_sorted_rows(
        pq.read_table(get_input_path(data_dir, "trade_csv_files"))
    )
    outcomes, loaded_files = [], set()
    for delivery_no in sorted({file[1] for file in files}):
        stored_keys = {(name, row[0]) for name, rows in tables.items() for row in rows}
        previously_loaded, seen_keys, delivery_outcomes = set(loaded_files), set(), []
        for file_id, _, table, name, content in (
            file for file in files if file[1] == delivery_no
        ):
            is_malformed = any(
                record["malformed"] for record in records_by_file[file_id]
            )
            valid_records = [] if is_malformed else records_by_file[file_id]
            rows = [
                tuple(record[c] for c in TRADE_TABLES[table].names)
                for record in valid_records
            ]
            keys = {(table, row[0]) for row in rows}
            outcome_conditions = {
                "skipped": (table, name, content) in previously_loaded,
                "malformed": is_malformed,
                "null_key": (table, None) in keys,
                "stored_key": keys & stored_keys,
                "repeated_key": keys & seen_keys or len(keys) < len(rows),
                "loaded": True,
            }
            outcome = next(filter(outcome_conditions.get, outcome_conditions))
            seen_keys |= keys
            if outcome == "loaded":
                loaded_files.add((table, name, content))
                tables.get(table, []).extend(rows)
            rows_loaded = len(rows) if outcome == "loaded" else 0
            delivery_outcomes.append(
                (file_id, delivery_no, table, name, outcome, rows_loaded)
            )
        outcomes += [(*row, len(tables.get(row[2], []))) for row in delivery_outcomes]
    return outcomes, tables


def reference_changes(data_dir: str, output_dir: Path) -> list[tuple]:
    old, new = (
        Counter(
            {
                row[:-1]: row[-1]
                for row in collect_sorted_rows(run_sql(tables_dir, METRIC_VALUES_SQL))
            }
        )
        for tables_dir in (
            data_dir,
            write_tables(output_dir, **reference_load(data_dir)[1]),
        )
    )
    return [(*key, old[key], new[key]) for key in old | new if old[key] != new[key]]


def test_outcomes_match_sequential_reference_load(spark, data_dir):
    assert_rows_equal(
        deliveries.second_trade_csv_load(spark, data_dir), reference_load(data_dir)[0]
    )


@pytest.mark.parametrize("tables", ["regular_dir", "empty_dir"])
def test_report_changes_match_diff_of_full_reports(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    actual_df = deliveries.report_changes_after_delivery(spark, data_dir)
    assert_rows_equal(actual_df, reference_changes(data_dir, tmp_path))


def test_record_numbering_handles_input_splits_and_duplicate_file_names(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    rng = Random(1)
    table_by_file = {
        "a/mt4_marked_trades.csv": "mt4_marks",
        "b/mt4_marked_trades.csv": "mt4_marks",
        "b/mt5_deals/ö 100%+1.csv": "mt5_deals",
        "b/notes.csv": "unknown",
    }
    sample_records = [
        "plain",
        "",
        '"a,""b"""',
        '"two\r\nlines"',
        '"' + "long\n" * 400 + '",x',
        "a\rb",
    ]
    files = {
        name: rng.choices(sample_records, [9, 1, 3, 3, 0.3, 1], k=200)
        for name in table_by_file
    }
    contents = {name: "\r\n".join(texts) + "\n" for name, texts in files.items()}
    write_files(tmp_path / "in x", contents | {"a/mt5_marks.csv": ""})
    delivery = read_csv_delivery(spark, f"{tmp_path}/in x/*")
    actual = delivery.lines.orderBy("line_id").select(CSV_LINES.names[1:]).collect()
    assert actual == [
        (table_by_file[name], name, line_number, text)
        for name, texts in files.items()
        for line_number, text in enumerate(texts, start=1)
    ]
    assert delivery.files.select("digest").distinct().count() == 5


def test_read_fails_when_file_listed_in_manifest_is_missing(
    spark, awkward_dir, tmp_path
):
    files_df = read_input(spark, awkward_dir, "trade_csv_files").filter(
        "delivery_no = 20"
    )
    delivery_dir = unpack_deliveries(files_df, str(tmp_path / "in"))[20]
    next(tmp_path.glob("in/20/*.csv")).unlink()
    with pytest.raises(ValueError, match="manifest"):
        read_csv_delivery(spark, delivery_dir)
