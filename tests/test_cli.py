"""The command line. The ``run`` command is covered by the worked example."""

import pyarrow.compute as pc
import pytest

from casetally import cli
from casetally.catalog import QUERIES
from tests.support import write_files


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_load_logs_rejected_file_and_rerun_finds_no_new_files(
    spark, tmp_path, capsys, caplog
):
    write_files(
        tmp_path,
        {
            "global/readme.txt": ["Not a snapshot"],
            "us/05-01-2020.csv": ["Not,a,known,header"],
        },
    )
    folder_args = [
        "--global-folder",
        str(tmp_path / "global"),
        "--us-folder",
        str(tmp_path / "us"),
    ]
    for _ in range(2):
        cli.main(["load", *folder_args, "--output", str(tmp_path / "store")])
    assert capsys.readouterr().out.splitlines() == [
        "Dealt with 2 new files",
        "Dealt with 0 new files",
    ]
    assert caplog.messages == ["Rejected '05-01-2020.csv' in the us feed: bad_layout"]


def test_failed_strict_load_leaves_files_pending(spark, tmp_path, capsys):
    write_files(tmp_path, {"global/notes.csv": ["No date"], "us/readme.txt": []})
    command = [
        "load",
        "--global-folder",
        str(tmp_path / "global"),
        "--us-folder",
        str(tmp_path / "us"),
    ]
    with pytest.raises(SystemExit, match="'notes.csv' in the global feed: bad_name"):
        cli.main([*command, "--output", str(tmp_path / "store"), "--strict"])
    cli.main([*command, "--output", str(tmp_path / "store")])
    assert capsys.readouterr().out == "Dealt with 2 new files\n"


def test_query_rejects_unsupported_option(awkward_dir):
    with pytest.raises(SystemExit, match="spike_days has no choice of countries"):
        cli.main(["query", "spike_days", awkward_dir, "--countries", "India"])
