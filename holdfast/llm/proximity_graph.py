"""Build and search a directed proximity graph over the vectors of one shard, using robust pruning.

Based on Subramanya et al., "DiskANN" (2019), with points inserted in batches of increasing size as in Manohar et al.,
"ParlayANN" (2024). A graph is stored as a matrix with one row of neighbour ids per point, padded with -1.
"""

import numpy as np

from holdfast.llm.batches import lengths_to_run_ids, find_run_boundaries

# The first points are used as search entry points, so the caller must shuffle the input.
NUM_ENTRY_POINTS = 16
BATCH_SIZE = 256

_EMPTY_SLOT = np.iinfo(np.int64).max


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build a graph with at most ``max_degree`` neighbours per point.

    The candidates for each new point are the nodes expanded by a greedy search for it. Pruning selects its neighbours
    from these, and each neighbour gets a reverse edge. Rows may grow to twice ``max_degree`` before being pruned again.
    """
    edges = np.full((len(points), 2 * max_degree), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_ids = np.arange(
            num_inserted, min(num_inserted + min(num_inserted, BATCH_SIZE), len(points))
        )
        _, candidates = beam_search(
            points[:num_inserted], edges, points[new_ids], beam_width
        )
        edges[new_ids, :max_degree] = neighbours = robust_prune(
            points, new_ids, candidates, max_degree, alpha
        )
        _add_edges(
            points,
            edges,
            neighbours[neighbours >= 0],
            np.repeat(new_ids, (neighbours >= 0).sum(1)),
            alpha,
        )
        num_inserted += len(new_ids)
    overflow_ids = np.flatnonzero(edges[:, max_degree] >= 0)
    edges[overflow_ids, :max_degree] = robust_prune(
        points, overflow_ids, edges[overflow_ids], max_degree, alpha
    )
    return edges[:, :max_degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest points found for each query, and the points expanded during its search.

    All queries are searched in lockstep. Each beam entry is bit-packed into one sortable integer: distance in the
    high bits, then point id, then an "expanded" flag in the lowest bit.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, -1] = True
    beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
    expansions = []
    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(NUM_ENTRY_POINTS, len(points))), (len(queries), 1)
    )
    while len(active):
        rows, slots = np.nonzero(~seen[active[:, None], candidates])
        query_ids = active[rows]
        nodes = candidates[rows, slots].astype(np.int64)
        seen[query_ids, nodes] = True
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(query_ids, axis=0)
        entries = np.full(candidates.shape, _EMPTY_SLOT)
        entries[rows, slots] = (
            np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64) << 32
            | nodes << 1
        )
        beams[active] = merged = np.sort(np.hstack([beams[active], entries]))[
            :, :beam_width
        ]

        unexpanded = merged & 1 == 0
        active = active[unexpanded.any(1)]
        nearest = unexpanded.argmax(1)[unexpanded.any(1)]
        beams[active, nearest] |= 1
        expansions.append(np.full(len(queries), -1))
        expansions[-1][active] = expanded = _decode_point_ids(beams[active, nearest])
        candidates = edges[expanded]
    return np.where(beams == _EMPTY_SLOT, -1, _decode_point_ids(beams)), np.stack(
        expansions, axis=1
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` directionally diverse neighbours for each node from its distinct candidates.

    Candidates are visited nearest first. One is pruned if a selected neighbour is at least ``alpha`` times closer to it
    than the node is. A strict pass with factor 1 runs first so that a dense cluster cannot displace its outgoing edges.
    """
    neighbours = np.full((len(nodes), max_degree), -1, np.int32)
    for start in range(0, len(nodes), BATCH_SIZE):
        batch = nodes[start : start + BATCH_SIZE]
        cands = candidates[start : start + BATCH_SIZE]
        diffs = points[cands] - points[batch, None]
        sq_dists = np.where(
            (cands < 0) | (cands == batch[:, None]),
            np.inf,
            np.einsum("ijk,ijk->ij", diffs, diffs),
        )
        order = np.argsort(sq_dists, axis=1, kind="stable")[
            :, : np.isfinite(sq_dists).sum(1).max()
        ]
        rows = np.arange(len(batch))[:, None]
        cands = cands[rows, order]
        diffs = diffs[rows, order]
        sq_dists = sq_dists[rows, order]
        dot_products = diffs @ diffs.transpose(0, 2, 1)

        selected = np.zeros(cands.shape, bool)
        free_slots = np.full(len(batch), max_degree)
        min_sq_dists = np.full(cands.shape, np.inf, np.float32)
        for factor in (1.0, alpha**2):
            for i in range(cands.shape[1]):
                accepted = np.flatnonzero(
                    (factor * min_sq_dists[:, i] > sq_dists[:, i])
                    & (free_slots > 0)
                    & ~selected[:, i]
                )
                selected[accepted, i] = True
                free_slots[accepted] -= 1
                pair_sq_dists = (
                    sq_dists[accepted, i:]
                    + sq_dists[accepted, i, None]
                    - 2 * dot_products[accepted, i, i:]
                )
                min_sq_dists[accepted, i:] = np.minimum(
                    min_sq_dists[accepted, i:], pair_sq_dists
                )
        neighbours[
            start + np.nonzero(selected)[0], (selected.cumsum(1) - 1)[selected]
        ] = cands[selected]
    return neighbours


def _add_edges(
    points: np.ndarray,
    edges: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    alpha: float,
) -> None:
    """Append edges to the rows of ``sources`` in place, pruning any row that overflows to half its capacity."""
    capacity = edges.shape[1]
    order = np.argsort(sources, kind="stable")
    bounds = find_run_boundaries(sources[order])
    unique_sources = sources[order][bounds[:-1]]
    rows = lengths_to_run_ids(np.diff(bounds))
    slots = (
        (edges[unique_sources] >= 0).sum(1)[rows] + np.arange(len(rows)) - bounds[rows]
    )
    merged = np.full(
        (len(unique_sources), max(capacity, slots.max()) + 1), -1, np.int32
    )
    merged[:, :capacity] = edges[unique_sources]
    merged[rows, slots] = targets[order]
    overflow_rows = np.flatnonzero(merged[:, capacity] >= 0)
    pruned = robust_prune(
        points,
        unique_sources[overflow_rows],
        merged[overflow_rows],
        capacity // 2,
        alpha,
    )
    merged[overflow_rows] = -1
    merged[overflow_rows, : capacity // 2] = pruned
    edges[unique_sources] = merged[:, :capacity]


def _decode_point_ids(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1
