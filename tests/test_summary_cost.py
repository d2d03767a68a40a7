"""Tests for the shuffle cost of reading the summary view."""

from tests.compare import bag, get_executed_plan
from tests.tables import EDGE_CASE_LINES, append_parquet_files, load
from tillhouse.models.summary import read_summary, sales_summary


def test_summary_view_does_not_shuffle_on_surrogate_keys(large, tmp_path):
    data_dir = append_parquet_files(
        tmp_path, raw_grocery_transactions=load("2025-02-01", *EDGE_CASE_LINES)
    )
    summary_df = sales_summary(large, data_dir)
    shuffles = [
        node
        for node in get_executed_plan(summary_df).splitlines()
        if "Exchange" in node
    ]
    assert shuffles and not any("_key#" in node for node in shuffles)
    assert bag(summary_df) == bag(read_summary(large, data_dir))
