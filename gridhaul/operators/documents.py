"""Render platforms and deployments as nested XML documents for grid simulators.

A document is never assembled in memory. Every element, and every opening or closing zone tag, is a
fragment: a row of text with a sort key. Writing the fragments in order produces the nesting.
"""

from collections.abc import Iterable
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from gridhaul.functions import names, xml
from gridhaul.operators.deployment import CATALOG_FILE, VERSIONS, CentralHosts
from gridhaul.operators.groups import union_all

# Rows are sorted by section, label (their site) and step. Simulators require elements to be defined
# before they are referenced.
SORT_COLUMNS = ["section", "label", "step", "text"]
HEAD, DEFINITIONS, BODY, TAIL = range(4)
STEPS = (
    "open",
    "cluster",
    "gateway",
    "se",
    "link",
    "route",
    "bypass",
    "process",
    "close",
)

MODEL_FOLDER = "simgrid_files"
# Model file names expected by the launch scripts. The first deployment has no version suffix.
PLATFORM_FILE = f"'{MODEL_FOLDER}/platform_' || workflow || '_' || scenario || '.xml'"
DEPLOYMENT_FILE_EXPR = f"concat_ws('_', '{MODEL_FOLDER}/deployment', workflow, string(nullif(version, 1))) || '.xml'"
# Run parameters in the order the simulator expects them, after the platform and deployment files.
RUN_ARGUMENTS = (
    "particles",
    "gate_jobs",
    "sos_time",
    "merge_jobs",
    "cpu_merge_time",
    "events_per_second",
)
# The two trailing arguments: the simulator version and a constant that the simulator expects.
SIMULATOR_VERSION = 3
CLOSING_ARGUMENT = 10_000_000

XML_HEADER = '<?xml version="1.0" encoding="UTF-8"?>\n{doctype}<platform version="4">'
XML_FOOTER = "</platform>"

# Assumed hardware for SEs and central services, and for the links between central services.
SERVER = {"speed": "5Gf", "core": "48"}
SERVER_LINK = {"bandwidth": "10Gbps", "latency": "500us"}
SERVICES_BACKBONE = {
    "id": "Services_backbone",
    "bandwidth": "100Gbps",
    "latency": "750us",
}


def build_platform_documents(
    platforms: DataFrame, central_hosts: CentralHosts, dtd: str | None = None
) -> DataFrame:
    """Build the fragments of one document per workflow and scenario in `platform.elements`."""
    elements = platforms.selectExpr("*", f"{PLATFORM_FILE} AS file_name")
    documents = _distinct_documents(elements, dtd).withColumn(
        "services", lit(_render_services_zone(central_hosts))
    )
    sites = (
        elements.where("site IS NOT NULL")
        .select("workflow", "file_name", "site")
        .distinct()
    )

    root_tag = xml.start_tag("AS", id="workflow", routing="'Full'")
    site_tag = xml.start_tag("AS", id=names.zone_id("site"), routing="'Full'")
    router = xml.node(id=names.router(names.zone_id("site")))
    gateway = xml.node(
        {"router": router}, id=names.gateway_zone_id("site"), routing="'Full'"
    )
    section = f"IF(site IS NULL, {BODY}, {DEFINITIONS})"
    fragments = [
        _to_fragments(
            documents,
            HEAD,
            "'open'",
            f"concat_ws('\n', prologue, {root_tag}, services)",
        ),
        _to_fragments(sites, DEFINITIONS, "'open'", site_tag),
        _to_fragments(sites, DEFINITIONS, "'gateway'", xml.element("AS", gateway)),
        _to_fragments(
            elements, section, "kind", _platform_element_expr(), is_record=True
        ),
        _to_fragments(sites, DEFINITIONS, "'close'", "'</AS>'"),
        _to_fragments(documents, TAIL, "'close'", f"'</AS>\n{XML_FOOTER}'"),
    ]
    return union_all(fragments)


def build_deployment_documents(
    processes: DataFrame, dtd: str | None = None, catalog_path: Column | None = None
) -> DataFrame:
    """Build the fragments of one document per workflow and version in `deployment.processes`.

    `catalog_path` is the path passed to the processes that need the catalog.
    """
    elements = processes.selectExpr("*", f"{DEPLOYMENT_FILE_EXPR} AS file_name")
    if catalog_path is not None:
        catalog_args = when(
            col("arguments") == lit([CATALOG_FILE]), array(catalog_path)
        )
        elements = elements.withColumn("arguments", coalesce(catalog_args, "arguments"))
    arguments = {"argument": xml.nodes(value="arguments")}
    process = xml.node(arguments, host="host", function="role", start_time="start_time")
    section = f"IF(role IN ('Gate', 'Merge'), {BODY}, {DEFINITIONS})"
    documents = _distinct_documents(elements, dtd)
    fragments = [
        _to_fragments(documents, HEAD, "'open'", "prologue"),
        _to_fragments(
            elements,
            section,
            "'process'",
            xml.element("process", process),
            is_record=True,
        ),
        _to_fragments(documents, TAIL, "'close'", f"'{XML_FOOTER}'"),
    ]
    return union_all(fragments)


def build_replay_runs(
    run_parameters: DataFrame, scenarios: Iterable[str], *trailing_args: int
) -> DataFrame:
    """Return the file names and arguments for replaying each workflow in each of `scenarios`."""
    arguments = ", ".join([*RUN_ARGUMENTS, *(f"{value:d}" for value in trailing_args)])
    return (
        run_parameters.where("replay")
        .withColumns(
            {"scenario": explode(lit(list(scenarios))), "version": lit(max(VERSIONS))}
        )
        .selectExpr(
            "workflow",
            "scenario",
            f"{PLATFORM_FILE} AS platform_file",
            f"{DEPLOYMENT_FILE_EXPR} AS deployment_file",
            f"CAST(array({arguments}) AS ARRAY<STRING>) AS arguments",
        )
    )


def diff_exports(exported: DataFrame, fragments: DataFrame) -> DataFrame:
    """Compare the records in `fragments` with the previously `exported` records, per file.

    ``kept``, ``added`` and ``removed`` count records, including duplicates; a modified record counts
    as both removed and added. The ``status`` is ``current``, ``outdated``, ``unexported`` (file only
    in `fragments`) or ``vanished`` (file only in `exported`). Only digests are shuffled.
    """
    file_key = ["workflow", "file_name"]
    digest = "unhex(sha2(btrim(text, '\n'), 256)) AS digest"
    old = exported.selectExpr(*file_key, digest, "1 AS old", "0 AS new")
    new = fragments.where("is_record").selectExpr(
        *file_key, digest, "0 AS old", "1 AS new"
    )
    status = """CASE
        WHEN old = 0 THEN 'unexported'
        WHEN new = 0 THEN 'vanished'
        WHEN kept < greatest(old, new) THEN 'outdated'
        ELSE 'current'
    END"""
    totals = [F.sum(side).alias(side) for side in ("old", "new")]
    return (
        old.union(new)
        .groupBy(*file_key, "digest")
        .agg(*totals)
        .groupBy(*file_key)
        .agg(*totals, F.sum(least("old", "new")).alias("kept"))
        .selectExpr(
            *file_key,
            f"{status} AS status",
            "kept",
            "new - kept AS added",
            "old - kept AS removed",
        )
    )


def _distinct_documents(df: DataFrame, dtd: str | None) -> DataFrame:
    prologue = XML_HEADER.format(
        doctype=f'<!DOCTYPE platform SYSTEM "{dtd}">\n' if dtd else ""
    )
    return (
        df.select("workflow", "file_name")
        .distinct()
        .withColumn("prologue", lit(prologue))
    )


def _to_fragments(
    df: DataFrame, section: int | str, step: str, text: str, is_record: bool = False
) -> DataFrame:
    """Convert each row to a document fragment, using SQL expressions for its position and text."""
    return df.selectExpr(
        "workflow",
        "file_name",
        f"{section} AS section",
        "site AS label" if "site" in df.columns else "string(NULL) AS label",
        f"array_position(array{STEPS}, {step}) AS step",
        f"{text} || '\n' AS text",
        f"{is_record} AS is_record",
    )


def _platform_element_expr() -> str:
    close_se = "IF(hardware.close_se IS NULL, NULL, array(hardware.close_se))"
    cluster = xml.node(
        {"prop": xml.nodes(id="'closeSE'", value=close_se)},
        id="id",
        prefix="hardware.prefix",
        radical="hardware.radicals",
        suffix="hardware.suffix",
        speed="hardware.speed",
        core="hardware.cores",
        bw="hardware.bandwidth",
        lat="hardware.latency",
        sharing_policy="sharing_policy",
        limiter_link="hardware.limiter",
        router_id="hardware.router",
    )
    host = xml.node(id="id", **{name: repr(value) for name, value in SERVER.items()})
    se = xml.node({"host": host}, id=names.zone_id("id"), routing="'None'")
    link = xml.node(
        id="id",
        bandwidth="string(CAST(bandwidth_bps AS DECIMAL(38))) || 'bps'",
        latency="IF(latency_us = 0, '0', string(latency_us) || 'us')",
        sharing_policy="sharing_policy",
    )
    route = xml.node(
        {"link_ctn": xml.nodes(id="links")},
        **{name: name for name in ("src", "dst", "gw_src", "gw_dst")},
        symmetrical="nullif(symmetrical, 'YES')",
    )
    return f"""CASE kind
        WHEN 'cluster' THEN {xml.element("cluster", cluster)}
        WHEN 'se' THEN {xml.element("AS", se)}
        WHEN 'link' THEN {xml.element("link", link)}
        WHEN 'route' THEN {xml.element("ASroute", route)}
        WHEN 'bypass' THEN {xml.element("bypassASroute", route)}
    END"""


def _render_services_zone(central_hosts: CentralHosts) -> str:
    """Render the central services zone, which is the same in every document."""
    add_child = ElementTree.SubElement
    hosts = (central_hosts.server, central_hosts.catalog)
    zone = ElementTree.Element("AS", id=names.SERVICES_ZONE, routing="Full")
    for host in hosts:
        add_child(zone, "host", id=host, **SERVER)
    add_child(zone, "router", id=names.SERVICES_ROUTER)
    for link in (
        SERVICES_BACKBONE,
        *({"id": f"{host}_link", **SERVER_LINK} for host in hosts),
    ):
        add_child(zone, "link", link)
    for host in hosts:
        route = add_child(zone, "route", src=host, dst=names.SERVICES_ROUTER)
        for hop in (f"{host}_link", SERVICES_BACKBONE["id"]):
            add_child(route, "link_ctn", id=hop)
    ElementTree.indent(zone, "    ")
    return ElementTree.tostring(zone, "unicode")
