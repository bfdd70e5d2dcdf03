import pytest
from tests.helpers import rows_of
from tillwise.sources import deliveries
from tillwise.sources.deliveries import PurchaseStore, parse_deliveries
from tillwise.sources.tables import Tables


def test_each_record_is_loaded_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    files_df = Tables(spark, odd_dir).purchase_files
    PurchaseStore(spark, str(tmp_path)).load(files_df.filter("file_name < 'h'"))
    store = PurchaseStore(spark, str(tmp_path))
    store.load(files_df)
    store.load(files_df)
    assert (
        store.lines().count(),
        store.files().count(),
        len(list(tmp_path.iterdir())),
    ) == (4, 8, 2)
    assert rows_of(
        store.quarantine().filter("file_name != 'values.csv'"),
        "file_name",
        "line_no",
        "reason",
    ) == [
        ("good.csv", 5, "bad_user_id"),
        ("good.csv", 6, "field_count"),
        ("good.csv", 7, "field_count"),
        ("short.csv", 2, "bad_header"),
        ("twice.csv", 2, "bad_header"),
    ]
    assert store.quarantine().filter("file_name = 'values.csv'").count() == 9


def test_chunked_parsing_matches_whole_file_parsing(spark, odd_dir, monkeypatch):
    files_df = Tables(spark, odd_dir).purchase_files
    expected = rows_of(parse_deliveries(files_df))
    monkeypatch.setattr(deliveries, "PIECE_LINES", 2)
    assert rows_of(parse_deliveries(files_df)) == expected
