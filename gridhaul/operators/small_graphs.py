"""Single-task algorithms for workflow link graphs that `connectivity` classifies as small.

This module is shipped to the executors with the job, so it imports nothing else from the library.
"""

import numpy as np
import pyarrow as pa

ORIGIN_BATCH_SIZE = 256


def label_domains(ties: pa.Table) -> pa.Table:
    """Label each site-SE edge with the smallest site name in its connected component."""
    site_names, site_ids = _factorise(ties["site_name"])
    se_names, se_ids = _factorise(ties["se"])
    labels = np.arange(len(site_names))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels.copy()
        se_labels = np.full(len(se_names), len(site_names))
        np.minimum.at(se_labels, se_ids, labels[site_ids])
        np.minimum.at(labels, site_ids, se_labels[se_ids])
        labels = labels[labels]
    return ties.append_column(
        "domain", pa.array(site_names[labels[site_ids]], pa.string())
    )


def widest_paths(links: pa.Table) -> pa.Table:
    """Compute the widest-path capacity and minimum hops from each SE to each reachable site."""
    se_names, se_ids = _factorise(links["se"])
    site_names, site_ids = _factorise(links["site_name"])
    site_ids = site_ids + len(se_names)
    is_from_se = links["leaves_se"].to_numpy()
    src = np.where(is_from_se, se_ids, site_ids)
    dst = np.where(is_from_se, site_ids, se_ids)
    capacity = links["capacity"].to_numpy()
    num_nodes = len(se_names) + len(site_names)

    results = []
    for batch_start in range(0, len(se_names), ORIGIN_BATCH_SIZE):
        origins = np.arange(
            batch_start, min(batch_start + ORIGIN_BATCH_SIZE, len(se_names))
        )
        width, hops = _relax_edges(origins, num_nodes, src, dst, capacity)
        width = width[len(se_names) :]
        hops = hops[len(se_names) :]
        site_idx, origin_idx = np.nonzero(hops)
        columns = {
            "workflow": pa.repeat(links["workflow"][0], len(origin_idx)),
            "se": pa.array(se_names[origins[origin_idx]], pa.string()),
            "site_name": pa.array(site_names[site_idx], pa.string()),
            "width_bps": width[site_idx, origin_idx],
            "min_hops": hops[site_idx, origin_idx],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _relax_edges(
    origins, num_nodes: int, src, dst, capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Relax all edges until path widths converge; return node-by-origin width and hop matrices."""
    dst_order = np.argsort(dst)
    dst_nodes, group_starts = np.unique(dst[dst_order], return_index=True)
    src = src[dst_order]
    capacity = capacity[dst_order, None]
    width = np.full((num_nodes, len(origins)), -np.inf)
    width[origins, np.arange(len(origins))] = np.inf
    hops = np.zeros(width.shape, np.int32)
    for path_length in range(1, num_nodes):
        current = width[dst_nodes]
        candidate = np.maximum.reduceat(np.minimum(width[src], capacity), group_starts)
        if not (candidate > current).any():
            break
        hops[dst_nodes] += path_length * (np.isneginf(current) & (candidate > current))
        width[dst_nodes] = np.maximum(current, candidate)
    return width, hops


def _factorise(names: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(names.to_numpy(), return_inverse=True)
