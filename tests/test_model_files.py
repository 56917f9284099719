"""Tests for model export round trips and detection of outdated model files."""

import shutil
from collections import Counter
from pathlib import Path
from xml.etree import ElementTree

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gridhaul.cli import main
from gridhaul.plans import models
from gridhaul.sources.store import ResultStore
from gridhaul.sources.tables import UnknownWorkflowError
from gridhaul.workspace import stage
from tests.support import read_result_files, to_sorted_tuples

RECORD_TAGS = ("cluster", "link", "ASroute", "bypassASroute", "process")
PROCESS_SCHEMA = (
    "workflow string, version int, role string, host string, start_time long, "
    "arguments array<string>"
)


@pytest.fixture(scope="module")
def exported(spark, awkward_dir, tmp_path_factory) -> Path:
    out_dir = tmp_path_factory.mktemp("exported")
    models.generate_platform(spark, awkward_dir, str(out_dir))
    models.generate_deployment(spark, awkward_dir, str(out_dir))
    models.export_stored_models(ResultStore(spark, str(out_dir)))
    return out_dir


@pytest.fixture
def folders(exported, tmp_path) -> Path:
    """Return a copy of the store and its result folders that a test can safely modify."""
    return shutil.copytree(exported, tmp_path / "results")


def count_row_occurrences(df) -> Counter:
    return Counter(map(repr, df.collect()))


def parse_records_by_file(out_dir: Path) -> dict[tuple[str, str], Counter]:
    """Parse each model listed in a manifest as a whole XML document and count its records."""
    contents = read_result_files(out_dir)
    records_by_file = {}
    for (workflow, name), text in contents.items():
        if name.endswith(".xml") and name in contents[workflow, "manifest.csv"]:
            document = ElementTree.fromstring(text)
            for services in document.findall("AS/AS[@id='Services']"):
                services.clear()
            records_by_file[workflow, name] = Counter(
                ElementTree.tostring(node).strip()
                for node in document.iter()
                if node.tag in RECORD_TAGS or node.get("routing") == "None"
            )
    return records_by_file


def test_model_failing_audit_is_reported_as_unexported(spark, folders):
    edited_file = "simgrid_files/deployment_calm.xml"
    path = folders / "calm" / edited_file
    shutil.copy(path, path.with_name("deployment_calm_3.xml"))
    path.write_text(path.read_text().replace("Gate", "Gait"))
    comparison_df = stage(
        models.compare_exports(ResultStore(spark, str(folders)), "calm")
    )
    assert comparison_df.count() == 4
    mismatched_df = comparison_df.where("status <> 'current'")
    assert to_sorted_tuples(mismatched_df, "file_name", "status", "kept") == [
        (edited_file, "unexported", 0)
    ]


def test_workflow_without_folder_is_unexported_and_unknown_workflow_raises(
    spark, exported, tmp_path
):
    shutil.copytree(exported / "_tables", tmp_path / "_tables")
    store = ResultStore(spark, str(tmp_path))
    assert (
        to_sorted_tuples(models.compare_exports(store, "calm"), "status")
        == [("unexported",)] * 4
    )
    with pytest.raises(UnknownWorkflowError):
        models.compare_exports(store, "nowhere")


def test_detects_and_reexports_only_rebuilt_models(spark, exported, folders):
    store = ResultStore(spark, str(folders))
    platforms_df, processes_df = (
        store.read(table, "calm") for table in models.MODEL_TABLES
    )
    doubled_bandwidth_df = platforms_df.withColumn(
        "bandwidth_bps", col("bandwidth_bps") * 2
    )
    store.replace(
        platforms_df,
        platforms=doubled_bandwidth_df.where("scenario LIKE 'Avg%'"),
        deployments=processes_df.union(
            processes_df.where("version = 2 AND role = 'Gate'")
        ),
    )
    assert main(["audit", str(folders)], spark) == 0
    assert main(["compare", str(folders), "--workflow", "calm"], spark) == 1
    comparison_rows = to_sorted_tuples(models.compare_exports(store))

    mtimes = {
        path: path.stat().st_mtime_ns for path in folders.glob("*/simgrid_files/*.xml")
    }
    assert main(["export", str(folders), "--outdated"], spark) == 0
    rewritten_workflows = {
        path.parts[-3]
        for path, mtime in mtimes.items()
        if path.stat().st_mtime_ns != mtime
    }
    assert rewritten_workflows == {"calm"}
    assert models.export_outdated_models(store).isEmpty()

    before = parse_records_by_file(exported)
    after = parse_records_by_file(folders)
    assert [row[:2] for row in comparison_rows] == sorted(before)
    for workflow, name, _, *counts in comparison_rows:
        old = before[workflow, name]
        new = after.get((workflow, name), Counter())
        assert counts == [(old & new).total(), (new - old).total(), (old - new).total()]
    assert [row[:3] for row in comparison_rows if row[2] != "current"] == [
        ("calm", "simgrid_files/deployment_calm_2.xml", "outdated"),
        ("calm", "simgrid_files/platform_calm_Avg_cluster_bypass.xml", "outdated"),
        ("calm", "simgrid_files/platform_calm_Corr_Max_cluster_bypass.xml", "vanished"),
    ]
