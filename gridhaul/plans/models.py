"""Jobs that build simulation inputs from the archive: deployments, platforms and run parameters."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gridhaul.filesystem import Folder
from gridhaul.operators import (
    bandwidth,
    deployment,
    documents,
    platform,
    scenarios,
    timeline,
    transfers,
    validation,
    workers,
)
from gridhaul.operators.deployment import CentralHosts
from gridhaul.operators.groups import Transformation, lookup, union_all
from gridhaul.plans.network import corrected_transfers, compute_measurements
from gridhaul.sources import manifests, model_files, result_folders
from gridhaul.sources.store import (
    Release,
    ResultStore,
    build_workflow_filter,
    by_workflow,
)
from gridhaul.sources.tables import Tables, filter_by_workflow
from gridhaul.workspace import background_jobs, stage

log = logging.getLogger(__name__)

MODEL_TABLES = ("platforms", "deployments")


def write_platforms(
    release: Release,
    file_transfers: DataFrame,
    job_dumps: DataFrame,
    worker_nodes: DataFrame,
) -> DataFrame:
    """Write ``platforms``, and list SEs that may make them inaccurate in ``nonlocal_uploads``."""
    with background_jobs(file_transfers.sparkSession) as submit:
        submit(
            _warn_of_nonlocal_uploads, release, file_transfers, job_dumps, worker_nodes
        )
        measurements = compute_measurements(file_transfers, job_dumps, worker_nodes)
        elements = platform.elements(measurements, arrange=by_workflow)
        return release.replace("platforms", elements, arranged=True)


def write_models(
    release: Release,
    file_transfers: DataFrame,
    job_dumps: DataFrame,
    worker_nodes: DataFrame,
    input_catalog: DataFrame,
) -> None:
    """Write ``deployments``, ``run_parameters`` and the tables produced by `write_platforms`."""
    central_hosts = CentralHosts.of(file_transfers.sparkSession)
    with background_jobs(file_transfers.sparkSession) as submit:
        submit(write_platforms, release, file_transfers, job_dumps, worker_nodes)
        submit(release.replace, "run_parameters", deployment.run_parameters(job_dumps))
        processes = deployment.processes(
            file_transfers, job_dumps, input_catalog, central_hosts
        )
        release.replace("deployments", processes)


def model_documents(
    platforms: DataFrame, deployments: DataFrame, dtd: str | None = None
) -> list[DataFrame]:
    """Build the platform and deployment XML documents for `export`."""
    return [
        documents.build_platform_documents(
            platforms, CentralHosts.of(platforms.sparkSession), dtd
        ),
        documents.build_deployment_documents(
            deployments, dtd, result_folders.CATALOG_LAYOUT.path()
        ),
    ]


def export(
    store: ResultStore, workflows: DataFrame, contents: Iterable[DataFrame]
) -> DataFrame:
    """Write the current models for `workflows` to their result folders and list the files.

    `contents` may also include tables. Manifests are replaced last. Stale models from earlier
    exports trigger a warning and are recorded in ``stale_files``.
    """
    with background_jobs(store.spark) as submit:
        workflows_future = submit(stage, workflows.select("workflow").distinct())
        written_files = result_folders.write_result_folders(store.root, contents)
    stale_files = stage(
        manifests.write_manifests(store.root, workflows_future.result(), written_files)
    )
    store.replace(workflows_future.result(), stale_files=stale_files)
    if stale_count := stale_files.count():
        log.warning(
            "%d model files of earlier exports are out of date; see stale_files",
            stale_count,
        )
    return written_files


def export_stored_models(
    store: ResultStore, workflow: str | None = None, dtd: str | None = None
) -> DataFrame:
    """Export a store's platforms and deployments to its result folders as XML."""
    workflows, *stored_models = _read_stored_models(store, workflow)
    return export(store, workflows, model_documents(*stored_models, dtd))


def compare_exports(store: ResultStore, workflow: str | None = None) -> DataFrame:
    """Compare a store's exported XML with its current models; see `documents.diff_exports`.

    An unmodified file passes the audit even if a refresh has since rebuilt its model. This
    comparison detects such files. Files that fail the audit are reported as ``unexported``.
    """
    _, *stored_models = _read_stored_models(store, workflow)
    expected_fragments = union_all(model_documents(*stored_models))
    if workflow and workflow not in Folder(store.spark, store.root):
        return documents.diff_exports(expected_fragments.limit(0), expected_fragments)
    exported_records = model_files.read_records(store.spark, store.root, workflow)
    return documents.diff_exports(exported_records, expected_fragments)


def export_outdated_models(
    store: ResultStore, workflow: str | None = None, dtd: str | None = None
) -> DataFrame:
    """Export models like `export_stored_models`, only for workflows flagged by `compare_exports`.

    The returned files therefore belong to the workflows that need to be simulated again.
    """
    outdated_exports = compare_exports(store, workflow).where("status <> 'current'")
    workflows = stage(outdated_exports.select("workflow").distinct())
    stored_models = map(build_workflow_filter(workflows), map(store.read, MODEL_TABLES))
    return export(store, workflows, model_documents(*stored_models, dtd))


def storage_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SEs each workflow needs and flag those that hold its input files."""
    tables = Tables(spark, data_dir)
    central_hosts = CentralHosts.of(spark)
    return deployment.storage_roles(
        tables.file_transfers, tables.input_catalog, central_hosts
    )


def job_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's replay attributes: host, start time, compute time, result and sources."""
    tables = Tables(spark, data_dir)
    return deployment.job_processes(tables.file_transfers, tables.job_dumps)


def generate_deployment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Write both deployment versions to ``deployments`` for all workflows, or only `workflow`."""
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    archive = filter_by_workflow(
        workflow, tables.file_transfers, tables.job_dumps, tables.input_catalog
    )
    store.replace(
        archive[0], deployments=deployment.processes(*archive, CentralHosts.of(spark))
    )
    return store.read("deployments", workflow)


def generate_run_parameters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Derive replay and modelling parameters for all workflows, or only `workflow` if given.

    Writes ``run_parameters``.
    """
    (job_dumps,) = filter_by_workflow(workflow, Tables(spark, data_dir).job_dumps)
    store = ResultStore(spark, out_dir)
    store.replace(job_dumps, run_parameters=deployment.run_parameters(job_dumps))
    return store.read("run_parameters", workflow)


def generate_platform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Generate two network models per workflow, from average and from corrected bandwidths.

    Runs for all workflows, or only `workflow` if given. Writes ``platforms``, including all
    element attributes, and ``nonlocal_uploads``.
    """
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    file_transfers, job_dumps, worker_nodes = filter_by_workflow(
        workflow, tables.file_transfers, tables.job_dumps, tables.worker_nodes
    )
    with store.release(_workflows(file_transfers, worker_nodes)) as release:
        write_platforms(release, file_transfers, job_dumps, worker_nodes)
    return platform.outline(store.read("platforms", workflow))


def platform_study_scenarios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate the ten simplified network models per workflow and write ``study_platforms``."""
    tables = Tables(spark, data_dir)
    store = ResultStore(spark, out_dir)
    with store.release(
        _workflows(tables.file_transfers, tables.worker_nodes)
    ) as release:
        elements = _build_platforms(tables, scenarios.STUDY, by_workflow)
        release.replace("study_platforms", elements, arranged=True)
    return platform.outline(store.read("study_platforms"))


def platform_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undefined links and duplicate IDs that would make a simulator reject a platform."""
    return platform.integrity_problems(
        _build_platforms(Tables(spark, data_dir), scenarios.MAIN)
    )


def route_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bottleneck link and total latency of each platform route."""
    platforms = platform.outline(
        _build_platforms(Tables(spark, data_dir), scenarios.MAIN)
    )
    return platform.route_capacities(stage(platforms))


def rank_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each workflow's twelve network models by how well they fit its transfer times."""
    tables = Tables(spark, data_dir)
    archive = tables.file_transfers, tables.job_dumps, tables.worker_nodes
    corrected_df = stage(
        corrected_transfers(*archive, carried=["file_size", "duration_cs"])
    )
    cluster_sites = workers.cluster_sites(workers.normalise(tables.worker_nodes))
    estimates = stage(bandwidth.estimate_bandwidths(corrected_df))
    return validation.ranked_scenarios(corrected_df, estimates, cluster_sites)


def replay_readiness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the jobs that cannot be replayed on their workflow's platform and catalog, and why."""
    tables = Tables(spark, data_dir)
    transfers_with_phases = timeline.filter_with_known_phases(
        tables.file_transfers, tables.job_dumps
    )
    with background_jobs(spark) as submit:
        endpoints = transfers_with_phases.select(
            "workflow", "worker", "site_name", "se"
        ).distinct()
        endpoints_future = submit(
            stage, workers.with_cluster(endpoints, tables.worker_nodes)
        )
        processes = stage(job_processes(spark, data_dir))
    roles = storage_roles(spark, data_dir)
    return validation.find_replay_problems(
        processes, endpoints_future.result(), tables.worker_nodes, roles
    )


def simulation_runs(
    spark: SparkSession,
    data_dir: str,
    all_scenarios: bool = False,
    simulator_version: int = documents.SIMULATOR_VERSION,
    closing_argument: int = documents.CLOSING_ARGUMENT,
    workflow: str | None = None,
) -> DataFrame:
    """List one replay run per workflow and scenario, with its two files and eight arguments.

    Runs for all workflows, or only `workflow` if given. File paths refer to the output of
    `export_model_xml` and are relative to the workflow's folder. Workflows with no transfers that
    can be timed are omitted, as they have no network to model.
    """
    tables = Tables(spark, data_dir)
    file_transfers, job_dumps = filter_by_workflow(
        workflow, tables.file_transfers, tables.job_dumps
    )
    modelled_workflows = timeline.filter_with_known_phases(
        file_transfers, job_dumps
    ).select("workflow")
    parameters = deployment.run_parameters(job_dumps)
    return documents.build_replay_runs(
        lookup(parameters, modelled_workflows.distinct(), ["workflow"], "left_semi"),
        scenarios.ALL if all_scenarios else scenarios.MAIN,
        simulator_version,
        closing_argument,
    )


def export_model_xml(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    all_scenarios: bool = False,
    dtd: str | None = None,
    workflow: str | None = None,
) -> DataFrame:
    """Export each workflow's platforms and deployments as XML and list the files written.

    Runs for all workflows, or only `workflow` if given. ``platform_<workflow>_<scenario>.xml``,
    ``deployment_<workflow>.xml`` and ``deployment_<workflow>_2.xml`` are written to the workflow's
    result folder, next to the catalog that deployments reference, and listed in its manifest.
    Older models are recorded in ``stale_files``. `dtd` is the URI for the DOCTYPE declaration.
    """
    tables = Tables(spark, data_dir)
    file_transfers, job_dumps, worker_nodes, input_catalog = filter_by_workflow(
        workflow,
        tables.file_transfers,
        tables.job_dumps,
        tables.worker_nodes,
        tables.input_catalog,
    )
    scenario_names = scenarios.ALL if all_scenarios else scenarios.MAIN
    with background_jobs(spark) as submit:
        workflows_future = submit(
            stage, _workflows(file_transfers, worker_nodes, input_catalog).distinct()
        )
        processes_future = submit(
            stage,
            deployment.processes(
                file_transfers, job_dumps, input_catalog, CentralHosts.of(spark)
            ),
        )
        platforms = stage(
            platform.elements(
                compute_measurements(file_transfers, job_dumps, worker_nodes),
                scenario_names,
            )
        )
    catalog_fragments = result_folders.to_text_fragments(
        workflows_future.result(), input_catalog=input_catalog
    )
    contents = [
        catalog_fragments,
        *model_documents(platforms, processes_future.result(), dtd),
    ]
    written_files = export(
        ResultStore(spark, out_dir), workflows_future.result(), contents
    )
    return written_files.where(manifests.is_model())


def _read_stored_models(
    store: ResultStore, workflow: str | None
) -> tuple[DataFrame, ...]:
    """Return the workflows that have ever been modelled, their platforms and their deployments."""
    modelled_workflows = union_all(map(store.workflows, MODEL_TABLES))
    return filter_by_workflow(
        workflow, modelled_workflows, *map(store.read, MODEL_TABLES)
    )


def _build_platforms(
    tables: Tables, scenario_names: Iterable[str], arrange: Transformation | None = None
) -> DataFrame:
    measurements = compute_measurements(
        tables.file_transfers, tables.job_dumps, tables.worker_nodes
    )
    return platform.elements(measurements, scenario_names, arrange)


def _workflows(*tables: DataFrame) -> DataFrame:
    return union_all(df.select("workflow") for df in tables)


def _warn_of_nonlocal_uploads(release: Release, *archive: DataFrame) -> None:
    if nonlocal_count := release.replace(
        "nonlocal_uploads", transfers.find_nonlocal_uploads(*archive)
    ).count():
        log.warning(
            "uploads went to SEs that no worker declares; see nonlocal_uploads (%d)",
            nonlocal_count,
        )
