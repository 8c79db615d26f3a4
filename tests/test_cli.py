"""End-to-end CLI tests, from ingesting a delivery to returning search results."""

import json

import pytest

from placemill.cli import main
from placemill.sources.deliveries import HEADER


def test_migrate_check_search_and_answer(spark, tmp_path, capsys):
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "places.csv").write_text(
        f"{HEADER}\np1,,,,Ferries,,,7,North Pier,1.5,2.5,XA,Datum,ZV,,,\np2,,,,,,,,Kiosk,,,,,,,,\n"
    )
    home_dir = f"{tmp_path}/home"
    assert main(["search", home_dir]) == 2
    assert main(["migrate", f"{tmp_path}/delivery", home_dir]) == 0
    assert main(["check", home_dir]) == 0
    assert (
        main(
            ["search", home_dir, '{"City": "datum"}', "--geojson", f"{tmp_path}/answer"]
        )
        == 0
    )
    assert "North Pier" in capsys.readouterr().out
    (feature,) = json.loads((tmp_path / "answer").read_text())["features"]
    assert feature["geometry"]["coordinates"] == [2.5, 1.5]

    assert main(["search", home_dir, '{"LocationRadius": 5}']) == 2
    assert "radius" in capsys.readouterr().err
    assert main(["search", home_dir, '{"LocationRadius": 5}', "--legacy"]) == 0
    captured = capsys.readouterr()
    assert "radius" in captured.err and "North Pier" in captured.out

    spark.sql("select 1L as request_id, '{}' as criteria").write.parquet(
        f"{tmp_path}/requests"
    )
    assert main(["answer", home_dir, f"{tmp_path}/requests", f"{tmp_path}/batch"]) == 0
    assert spark.read.parquet(f"{tmp_path}/batch/answers").first().feature_count == 2

    delete_event_sql = (
        "select 1L change_id, localtimestamp() changed_at, true is_delete, 'p2' id"
    )
    spark.sql(delete_event_sql).write.parquet(f"{tmp_path}/changes")
    assert (
        main(["apply", f"{tmp_path}/changes", home_dir])
        == main(["check", home_dir])
        == 0
    )
    assert main(["search", home_dir, "{}"]) == 0
    assert "Kiosk" not in capsys.readouterr().out


def test_invalid_arguments_fail_before_any_write(spark, tmp_path, capsys):
    migrate_args = ["migrate", f"{tmp_path}/nowhere", f"{tmp_path}/home"]
    assert main(migrate_args) == 2
    assert "nowhere" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main([*migrate_args, "--load-id", "../elsewhere"])
    assert not any(tmp_path.iterdir())


def test_lists_and_runs_jobs(awkward, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "stage_clean" in capsys.readouterr().out
    assert main(["run", "stage_clean", awkward.folder, "--output", str(tmp_path)]) == 0
    assert {folder.name for folder in tmp_path.iterdir()} == {"stage_clean", "result"}
