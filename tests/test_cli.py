import json
import uuid

import pytest
from pyspark.errors import AnalysisException

from cabstand.cli import main
from cabstand.sources.zone_lookup import LOOKUP_FILE_NAME
from tests.support import make_trip, write_month


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner for one warehouse directory. Each call uses a new database name to simulate a new session."""

    def run_command(name, *args):
        main(
            [
                name,
                str(tmp_path / "warehouse"),
                *args,
                "--database",
                f"cli_{uuid.uuid4().hex}",
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def source(tmp_path):
    source_dir = write_month(
        tmp_path / "source", 202101, [make_trip(), make_trip(payment_type=2)]
    )
    (tmp_path / "source" / LOOKUP_FILE_NAME).write_text("LocationID,Zone\n1,Mill\n")
    return write_month(source_dir, 202102, [make_trip("2021-02-01"), make_trip()])


def test_load_query_and_maintenance_commands(run, source):
    assert "0.00 B" in run("set-up")
    assert "loaded=1" in run("refresh-zones", source)
    assert run("load-month", source, "2021-01-03T05:00") == "2\n"
    assert "skipped=[202101]" in run("load-new", source)
    assert "files_after" in run("compact")
    run("drop-month", "202102")
    assert run("recover") == "[]\n"
    query = """
        SELECT zone_name || count(*) FROM trips JOIN taxi_zones ON locationid = pulocationid
        WHERE payment_type = :type GROUP BY zone_name
    """
    assert "Mill2" in run("sql", query, "--parameters", '{"type": 1}')
    assert "differs" in run("verify", source)
    assert "{202102: 2}" in run("reload", source, "202102")
    assert "differs" not in run("verify", source)
    with pytest.raises(FileNotFoundError, match="202103"):
        run("reload", source, "202102", "202103")


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["catch-up", "202101", "202103"], "missing=[202103]"),
        (
            ["backfill", "202101", "202102", "--no-split-by-source"],
            "{202101: 2, 202102: 2}",
        ),
        (["sync"], "{202101: 2, 202102: 2}"),
        (["resume"], "action='loaded'"),
        (["watch"], "2021-02-01 00:00:00"),
    ],
)
def test_other_load_commands(run, source, command, expected):
    assert expected in run(command[0], source, *command[1:])


def test_report_analysis_and_model_commands_after_pipeline_run(run, source, tmp_path):
    assert "scanned=[202101, 202102]" in run("run", source)
    assert "scanned=[]" in run("publish")
    assert "|2021-01-01|3 " in run("chart", "monthly_trip_count")
    assert "|40.0" in run("sql", "SELECT sum(total_revenue) FROM daily_revenue")
    assert "Mill" in run("analyze", "top_destinations_per_zone")
    run("train", "anomalies", str(tmp_path / "model"), "--end", "2021-02-01")
    score_output = run(
        "score", "anomalies", str(tmp_path / "model"), "--start", "2021-02-01"
    )
    assert "2021-02-01" in score_output and "2021-01-15" not in score_output


def test_corrections_are_validated_merged_and_deduplicated(run, source, tmp_path):
    run("sync", source)
    corrections_dir = write_month(
        tmp_path / "fixes",
        202102,
        [make_trip("2021-02-01", total=7.0), make_trip(None)],
        revision=1,
    )
    assert "|202102      |bad_time|1 " in run("validate", corrections_dir)
    assert "|202101      |3 " in run("distribution")
    assert "|202101      |2 " in run("maintain", corrections_dir)
    assert "|27.0" in run("sql", "SELECT sum(total_amount) FROM trips")
    assert run("dedupe") == "{}\n"
    assert "|197001      |0           |1 " in run("upsert", corrections_dir)


def test_saved_dashboard_persists_across_sessions(run, source, tmp_path):
    def save_dashboard(query):
        charts = {
            "total": {
                "dataset": "own",
                "metrics": [{"column": "value", "aggregate": "sum"}],
            }
        }
        (tmp_path / "mine.json").write_text(
            json.dumps({"datasets": {"own": query}, "charts": charts})
        )
        run("save-dashboard", "mine", str(tmp_path / "mine.json"))

    save_dashboard("SELECT 1 AS value FROM trips")
    save_dashboard("SELECT total_amount AS value FROM trips")
    with pytest.raises(AnalysisException):
        save_dashboard("DROP TABLE trips")
    run("sync", source)
    assert "|40.0 |" in run("dashboard", "mine")


def test_job_command_writes_parquet_output(spark, small_dir, tmp_path):
    main(["job", "top_routes", small_dir, "--output", str(tmp_path / "routes")])
    assert spark.read.parquet(str(tmp_path / "routes")).count() == 25
