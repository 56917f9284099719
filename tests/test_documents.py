"""Exported XML files contain exactly the expected platforms and deployments, correctly nested."""

import re
from collections import Counter
from xml.etree import ElementTree

import pytest

from gridhaul.operators import documents
from gridhaul.plans import models, plain_sql
from tests.support import create_df, run_sql, read_result_files, to_sorted_tuples

KIND_BY_TAG = {
    "link": "link",
    "cluster": "cluster",
    "ASroute": "route",
    "bypassASroute": "bypass",
}
VERSIONS = {None: 1, "2": 2}


@pytest.fixture(scope="module")
def texts(spark, awkward_dir, tmp_path_factory) -> dict[tuple[str, str], str]:
    out_dir = tmp_path_factory.mktemp("models")
    models.export_model_xml(
        spark, awkward_dir, str(out_dir), all_scenarios=True, dtd="grid.dtd"
    )
    return read_result_files(out_dir)


def catalog_path(workflow: str) -> str:
    return f"simgrid_files/LfcCatalog_{workflow}.csv"


def parsed(texts, file_prefix: str):
    for (workflow, name), text in texts.items():
        if match := re.fullmatch(
            rf"simgrid_files/{file_prefix}{workflow}(?:_(.+))?\.xml", name
        ):
            yield workflow, match[1], ElementTree.fromstring(text)


def count_sql_rows(query_name: str, data_dir: str) -> Counter:
    rows = run_sql(plain_sql.build_statement(query_name), data_dir).to_pylist()
    return Counter(
        (*list(row.values())[:-1], tuple(list(row.values())[-1] or ())) for row in rows
    )


def parse_platform_row(node: ElementTree.Element) -> tuple:
    is_link = node.tag == "link"
    return (
        KIND_BY_TAG.get(node.tag, "se"),
        *map(node.get, ("id", "src", "dst")),
        float(node.get("bandwidth").removesuffix("bps")) if is_link else None,
        int(node.get("latency").removesuffix("us")) if is_link else None,
        tuple(hop.get("id") for hop in node.findall("link_ctn")),
    )


def test_platform_xml_matches_reference_sql(texts, awkward_dir):
    actual = Counter()
    for workflow, scenario, document in parsed(texts, "platform_"):
        (root,) = document
        assert (document.get("version"), root.get("id")) == ("4", workflow)
        root.remove(root.find("AS[@id='Services']"))
        nodes = (node for node in root.iter() if node.tag in (*KIND_BY_TAG, "host"))
        actual.update((workflow, scenario, *parse_platform_row(node)) for node in nodes)
    assert actual == count_sql_rows("all_platforms", awkward_dir)


def test_clusters_are_nested_in_sites_and_definitions_precede_routes(texts):
    rank_by_tag = {"cluster": 0, "AS": 1, "link": 2, "ASroute": 3, "bypassASroute": 4}
    num_sites = 0
    for _, _, (root,) in parsed(texts, "platform_"):
        assert root.find("cluster") is None
        for zone in (root, *root.findall("AS[cluster]")):
            ranks = [rank_by_tag[child.tag] for child in zone]
            assert ranks == sorted(ranks)
        for site in root.findall("AS[cluster]"):
            num_sites += 1
            routers = {cluster.get("router_id") for cluster in site.findall("cluster")}
            gateway_pairs = {
                (route.get("gw_src"), route.get("gw_dst"))
                for route in site.findall("ASroute")
            }
            assert gateway_pairs == {
                (router, site.find("AS/router").get("id")) for router in routers
            }
    assert num_sites > 0


def test_files_exist_for_every_simulation_run(spark, texts, awkward_dir):
    runs = models.simulation_runs(spark, awkward_dir, all_scenarios=True)
    for workflow, *file_names in to_sorted_tuples(
        runs, "workflow", "platform_file", "deployment_file"
    ):
        assert (workflow, catalog_path(workflow)) in texts
        for name in file_names:
            assert '<!DOCTYPE platform SYSTEM "grid.dtd">' in texts[workflow, name]


def test_replaces_invalid_xml_characters(spark):
    schema = "workflow string, version int, role string, host string, start_time long, "
    rows = [("w", 1, "SE", "a\x01\tb", None, [])]
    processes = create_df(spark, rows, f"{schema}arguments array<string>")
    fragments = (
        documents.build_deployment_documents(processes)
        .orderBy(*documents.SORT_COLUMNS)
        .collect()
    )
    (process,) = ElementTree.fromstring(
        "".join(fragment.text for fragment in fragments)
    )
    assert process.attrib == {"host": "a\N{REPLACEMENT CHARACTER}\tb", "function": "SE"}
