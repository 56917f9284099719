"""Tests that a result folder's manifest lists its current files, regardless of earlier runs."""

import csv
import hashlib
import shutil
from pathlib import Path

import pytest

from gridhaul.cli import main
from gridhaul.plans import models, processing
from gridhaul.sources.store import ResultStore
from tests.support import read_result_files, to_sorted_tuples

CALM_MODELS = [
    "simgrid_files/deployment_calm.xml",
    "simgrid_files/deployment_calm_2.xml",
    "simgrid_files/platform_calm_Avg_cluster_bypass.xml",
    "simgrid_files/platform_calm_Corr_Max_cluster_bypass.xml",
]


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("built")
    processing.build_result_folders(spark, awkward_dir, str(out_dir))
    return out_dir


@pytest.fixture
def folders(built, tmp_path) -> Path:
    """Return a copy of the built result folders that a test can safely modify."""
    return shutil.copytree(built, tmp_path / "results")


def read_manifest(folder: Path) -> dict[str, dict]:
    lines = (folder / "manifest.csv").read_text().splitlines()
    return {entry["file_name"]: entry for entry in csv.DictReader(lines)}


def test_manifest_lists_every_file_with_size_and_checksum(spark, built):
    files = read_result_files(built)
    manifest_entries = {
        (workflow, name): (int(entry["bytes"]), entry["sha256"])
        for workflow in {workflow for workflow, _ in files}
        for name, entry in read_manifest(built / workflow).items()
    }
    assert manifest_entries == {
        file_key: (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
        for file_key, text in files.items()
        if file_key[1] != "manifest.csv"
    }
    assert ResultStore(spark, str(built)).read("stale_files").isEmpty()


def test_export_updates_stale_files_when_models_are_deleted_and_restored(
    spark, built, folders
):
    store = ResultStore(spark, str(folders))
    platforms_df = store.read("platforms", "calm")
    models.export_stored_models(
        store.replace(platforms_df, platforms=platforms_df.limit(0))
    )
    assert to_sorted_tuples(store.read("stale_files"), "file_name") == [
        (name,) for name in CALM_MODELS[2:]
    ]

    models.export_stored_models(
        store.replace(platforms_df, platforms=platforms_df), "calm"
    )
    assert store.read("stale_files").isEmpty()
    assert read_result_files(folders) == read_result_files(built)
