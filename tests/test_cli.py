import pyarrow.parquet as pq
import pytest

from ditchbook import cli
from ditchbook.jobs import discover_jobs
from tests.support import day


@pytest.fixture
def run(spark, monkeypatch, tmp_path_factory):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_and_read(*args):
        output_path = tmp_path_factory.mktemp("saved") / "rows"
        cli.main([*args, "--save-to", str(output_path)])
        return pq.read_table(output_path).to_pydict()

    return run_and_read


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_map_to_options_and_now_defaults_to_current_time(run, data):
    input_dir = data(api_subdivisions=[("7", "Oak", day(-9), day(-9), day(-2))])
    assert run("due_for_refresh", input_dir, "--now", "2024-01-31")["url"] == []
    options = ["--now", "2024-01-31", "--interval", "36h", "--base-url", "x/"]
    assert run("due_for_refresh", input_dir, *options)["url"] == ["x/7"]
    assert run("due_for_refresh", input_dir)["id"] == ["7"]


def test_parses_list_and_streaming_options(run, data, output):
    input_dir = data(sightings=[(1, "9", None, "X", day(0))])
    violations = run(
        "not_null_violations", input_dir, "--required", "address", "subdivision_id"
    )
    assert violations["missing"] == ["subdivision_id"]
    snapshots = run(
        "membership_snapshots", input_dir, "--instants", "2024-01-30", "2024-01-31"
    )
    assert snapshots["member_count"] == [1]
    upserts = run(
        "stream_address_upserts", input_dir, "--output-dir", output, "--max-files", "1"
    )
    assert upserts["id"] == ["9"]


def test_rejects_duration_without_unit(data, capsys):
    with pytest.raises(SystemExit):
        cli.main(["due_for_refresh", data(), "--interval", "7"])
    assert "invalid duration" in capsys.readouterr().err
