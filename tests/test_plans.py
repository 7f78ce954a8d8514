"""End-to-end job tests covering persisted stages, reuse on rerun and scan pushdown."""

from pathlib import Path

import pytest

from stopwise import cli
from stopwise.jobs import JOBS
from stopwise.plans.region import region_preprocessing_run
from stopwise.routing.queries import shortest_paths
from stopwise.sources.catalog import Warehouse
from stopwise.sources.tables import Tables
from tests import exhaustive
from tests.support import DuckDBDatabase, assert_same_rows, get_physical_plan, table


def files_by_stage(output_dir: Path) -> dict[str, set[str]]:
    return {
        stage.name: {file.name for file in stage.glob("*.parquet")}
        for stage in output_dir.iterdir()
    }


def test_interrupted_preprocessing_recomputes_only_incomplete_stages(
    spark, tiny_data_dir, tmp_path
):
    def run(**options):
        report = region_preprocessing_run(
            spark, tiny_data_dir, output_dir=str(tmp_path), **options
        )
        return dict(report.collect())

    counts = run()
    original_files = files_by_stage(tmp_path)
    assert len(counts) == 7 and all(counts.values())

    # Simulate a stage metadata file truncated by an interrupted write.
    (tmp_path / "_stages" / "timetable_edges.json").write_text('{"signat')
    assert run() == counts
    rewritten_stages = [
        stage
        for stage, files in files_by_stage(tmp_path).items()
        if files != original_files[stage]
    ]
    assert rewritten_stages == ["timetable_edges"]

    empty_stages = {
        stage
        for stage, row_count in run(region_ids=["somewhere else"]).items()
        if row_count == 0
    }
    assert empty_stages == {
        "region_stops",
        "delays_with_hourly_weather",
        "weekday_schedule",
        "timetable_edges",
    }
    with pytest.raises(ValueError):
        run(region_ids=[])


@pytest.fixture(scope="module")
def valid_requests(database):
    validation_by_id = {
        row["request_id"]: row for row in database.result("request_validation")
    }
    requests = (
        row | validation_by_id[row["request_id"]]
        for row in database.query("FROM journey_requests")
    )
    return [row for row in requests if row["status"] == "ok"]


def test_shortest_paths_accepts_custom_requests_with_risk_disabled(
    spark, data_dir, database, shared_output, valid_requests
):
    request_rows = valid_requests[:10]
    requests = table(spark, "journey_requests", [*request_rows, {"request_id": -1}])
    result = shortest_paths(
        spark, data_dir, with_risk=False, requests=requests, output_dir=shared_output
    )
    rides = database.result("timetable_edges")
    walks = database.result("walking_edges")
    expected = []
    for request in request_rows:
        paths = exhaustive.best_paths(
            request, exhaustive.static_weights(request, rides, walks), k=1
        )
        expected.append((request["request_id"], *(paths[0] if paths else [None] * 3)))
    assert sorted(result.collect()) == sorted(expected)


def test_date_filters_are_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(JOBS["stop_risk_observed"](spark, data_dir))
    assert "GreaterThanOrEqual(operating_day,2024-01-01)" in plan
    assert "trip_id" not in plan and plan.count("Exchange (") == 1


def test_unused_nested_weather_fields_are_pruned(spark, data_dir):
    plan = get_physical_plan(JOBS["warmest_sites_per_hour"](spark, data_dir))
    assert "observations:array<struct<valid_time_gmt:bigint,temp:bigint>>" in plan


def test_cli_lists_and_runs_jobs(spark, tiny_data_dir, tmp_path, capsys, monkeypatch):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_args = ["--output-dir", str(tmp_path / "stages")]
    save_path = str(tmp_path / "months")
    cli.main(
        ["run", "daily_precipitation", tiny_data_dir, "--set", "month=3", *output_args]
    )
    statement = "SELECT DISTINCT month(day) FROM daily_precipitation JOIN weather_stations USING (site)"
    cli.main(["sql", statement, tiny_data_dir, "--save", save_path, *output_args])
    assert spark.read.parquet(save_path).collect() == [(3,)]


def test_stages_are_recomputed_when_catalog_inputs_change(
    spark, tiny_data_dir, tmp_path
):
    warehouse = Warehouse(spark, "raw")
    tables = Tables(spark, tiny_data_dir)

    def run_region_stops():
        return JOBS["region_stops"](spark, "catalog:raw", output_dir=str(tmp_path))

    for name in ("stops", "geo_shapes"):
        warehouse.replace(name, tables[name])
    assert_same_rows(
        run_region_stops(), DuckDBDatabase(tiny_data_dir).result("region_stops")
    )
    warehouse.replace("stops", tables["stops"].where("false"))
    assert run_region_stops().isEmpty()
