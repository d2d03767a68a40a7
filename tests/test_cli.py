import json
import uuid

import pytest

from tests.tables import EDGE_CASE_LINES, at, line
from tillhouse import cli
from tillhouse.models.summary import SUMMARY_VIEW
from tillhouse.sources.warehouse import LAYERS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


@pytest.fixture
def location(warehouse):
    schema_args = (f"--{layer}={warehouse.schemas.of(layer)}" for layer in LAYERS)
    return ["--location", warehouse.location, *schema_args]


def test_end_to_end_from_json_via_jdbc_to_dashboard(
    warehouse, location, tmp_path, capsys
):
    export_path = tmp_path / "lines.json"
    export_path.write_text(json.dumps(EDGE_CASE_LINES, default=str, indent=2))
    jdbc_args = ["--jdbc-url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"]
    assert cli.main(["seed", str(export_path), *jdbc_args]) == 0
    assert (
        cli.main(
            ["refresh", *location, *jdbc_args, "--run-at=2025-02-01", "--dashboard"]
        )
        == 0
    )

    def get_revenues(table_name=SUMMARY_VIEW):
        return sorted(
            str(row.net_revenue) for row in warehouse.scan("gold", table_name).collect()
        )

    assert (
        get_revenues()
        == get_revenues("dashboard_sales_summary")
        == ["0.00", "2.01", "3.00", "6.00"]
    )

    assert cli.main(["check", *location]) == 0
    assert cli.main(["check", *location, "--must-pass"]) == 1
    checks_path = tmp_path / "checks.json"
    fk_check = {"name": "relationships", "parent": ["stores", "store_key"]}
    checks_path.write_text(
        json.dumps([{"model": "fact", "column": "store_key", **fk_check}])
    )
    assert (
        cli.main(["check", *location, "--must-pass", "--checks", str(checks_path)]) == 0
    )
    assert cli.main(["compact", *location]) == 0
    capsys.readouterr()
    assert cli.main(["retired", *location]) == 0
    assert capsys.readouterr().out == ""

    export_path.write_text(json.dumps(EDGE_CASE_LINES[2:], default=str))
    assert cli.main(["seed", str(export_path), *jdbc_args]) == 0
    assert (
        cli.main(["backfill", "2025-01-02", "2025-01-02", *location, *jdbc_args]) == 0
    )
    assert get_revenues() == ["0.00", "1.01", "3.00", "6.00"]


def test_per_layer_runs_build_price_history_from_json_lines(
    warehouse, location, tmp_path
):
    export_path = tmp_path / "lines.jsonl"
    jdbc_args = ["--jdbc-url", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"]
    scd_args = [
        "dim_products",
        "--key",
        "product_name",
        "aisle",
        "--track",
        "avg_unit_price",
    ]

    def run_daily_load(day, price, *layers):
        export_path.write_text(
            json.dumps(line(unit_price=price) | {"till": 4}, default=str) + "\n{\n"
        )
        assert (
            cli.main(["seed", str(export_path), "--lines", "--infer", *jdbc_args]) == 0
        )
        for layer in layers:
            assert (
                cli.main(["layer", layer, *location, *jdbc_args, f"--run-at={day}"])
                == 0
            )
        assert cli.main(["history", *scd_args, *location, f"--run-at={day}"]) == 0

    run_daily_load("2025-02-01", 1.0, "ingest", "bronze", "silver", "snapshot", "gold")
    run_daily_load("2025-02-02", 3.0, "ingest", "bronze", "silver")
    history_df = warehouse.scan("silver", "scd_dim_products").select(
        "avg_unit_price", "valid_to"
    )
    assert dict(history_df.collect()) == {1: at("2025-02-02"), 2: None}

    assert cli.main(["rollback", "2025-02-02", *location]) == 0
    assert warehouse.raw.read().select("unit_price", "till").collect() == [(1, 4)]


def test_failed_ingestion_exits_with_error(warehouse, location, awkward_data, tmp_path):
    config_path = tmp_path / "tables.json"
    entries = [
        {"src": "loyalty_history", "dest": "history"},
        {"src": "absent", "dest": "absent"},
    ]
    config_path.write_text(json.dumps(entries))
    assert (
        cli.main(
            [
                "ingest",
                *location,
                "--data-dir",
                awkward_data,
                "--tables",
                str(config_path),
            ]
        )
        == 1
    )
    assert warehouse.scan("bronze", "history").count() == 120


def test_job_accepts_parameters_and_writes_output(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "result")
    arguments = ["--set", "loaded_before=2025-03-18", "--output", output_path]
    assert cli.main(["run", "rows_after_watermark", awkward_data, *arguments]) == 0
    ingestion_dates = {
        str(row.ingestion_date) for row in spark.read.parquet(output_path).collect()
    }
    assert ingestion_dates == {"2025-03-20"}


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "data"],
        ["dim_stores", "data", "--set", "colour=red"],
        ["churn_scores", "data", "--set", "cut_off=soon"],
        ["sales_cube", "data", "--location", "somewhere"],
    ],
)
def test_invalid_arguments_exit_before_job_runs(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])


def test_jobs_are_listed_with_descriptions(capsys):
    assert cli.main(["jobs"]) == 0
    assert "Replace the store dimension" in capsys.readouterr().out
