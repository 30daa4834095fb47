"""End-to-end tests for the command-line interface."""

import json

import pytest

from phraseloom.cli import main
from tests.plain import store as plain
from tests.support import read_bodies, read_records


def run_cli(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_load_folder_and_compare_write_similarity_lists(spark, tmp_path, capsys):
    docs_dir = tmp_path / "docs"
    store_dir = tmp_path / "store"
    docs_dir.mkdir()
    (docs_dir / "a.dita").write_text(
        "<topic><p>Start the server. Starting servers. Start it. Go home.</p></topic>"
    )
    run_cli("load-folder", folder=docs_dir, store=store_dir)
    run_cli("compare", store=store_dir, threshold=0.5, list_length=2)
    run_cli("get", store=store_dir, key="sim::1")
    expected = {
        "_type": "sim",
        "sims": [{"id": "3", "sim": 0.5547}, {"id": "2", "sim": 1.0}],
    }
    assert json.loads(capsys.readouterr().out) == expected
    run_cli("get", store=store_dir, key="sim::4")
    assert "has no key" in capsys.readouterr().out


def test_missing_store_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="holds no store"):
        run_cli("compare", store=tmp_path / "typo")


def test_import_apply_writes_and_export_match_reference(spark, awkward_dir, tmp_path):
    run_cli(
        "import-store",
        entries=f"{awkward_dir}/store_entries.parquet",
        store=tmp_path / "store",
    )
    run_cli(
        "apply-writes",
        writes=f"{awkward_dir}/store_writes.parquet",
        store=tmp_path / "store",
    )
    run_cli(
        "export-store",
        store=tmp_path / "store",
        output=tmp_path / "store_entries.parquet",
    )
    assert (
        read_bodies(tmp_path)
        == plain.replay_writes(
            read_bodies(awkward_dir), read_records(awkward_dir, "store_writes")
        )[0]
    )


def test_lists_and_runs_queries(spark, awkward_dir, capsys):
    run_cli("queries")
    assert "store_census: The number and size" in capsys.readouterr().out
    run_cli("query", name="store_census", data=awkward_dir)
    assert "not_json" in capsys.readouterr().out
    with pytest.raises(LookupError, match="try store_census"):
        run_cli("query", name="census", data=awkward_dir)
