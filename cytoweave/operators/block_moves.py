"""Vectorized local moving and node merging for one graph block, using compressed sparse rows.

A node's score for a community is its edge weight to that community minus scale * node mass * community mass.
Nodes move in batches called waves. A wave never moves two adjacent nodes, or a node whose gain the other
moves could cancel, so every wave improves the objective and the search converges without an iteration limit.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from cytoweave.functions.segments import (
    segment_argmax,
    factorize_keys,
    expand_ranges,
    stable_argsort,
    sum_by_index_pair,
    exclusive_cumsum_by_key,
)
from cytoweave.operators.link_runs import EdgeArrays

MEMBERS_SCHEMA = (
    "node bigint, part bigint, label bigint, mass double, volume bigint, scale double"
)

WAVES, LEAST_WAVE = 6, 64

# Two blocks could concurrently move two small communities into each other, which would only swap their
# labels. To prevent this, each step fixes this fraction of labels as anchors, which only non-anchors may join.
ANCHOR_SHARE = 0.4

# The anchor rule applies when a node's mass exceeds 1/4 of its own community's and 1/16 of the target's.
_OWN_SHARE, _TARGET_SHARE = 1 / 4, 1 / 16

# Defer a node to a later step if its best allowed gain is below this fraction of its best overall gain.
_PATIENCE = 0.75

# Relative tolerances: for a gain against its component terms, and for a mass against its label's total mass.
_LEAST_GAIN, _LEAST_MASS = 1e-9, 1e-6


@dataclass(frozen=True, eq=False)
class _Block:
    """A block's edges, sorted by `src`, and its node masses.

    The first len(is_anchor) nodes are ghost nodes with no outgoing edges. Ghost node i represents all
    members of label i in other blocks.
    """

    src: np.ndarray
    dst: np.ndarray
    weights: np.ndarray
    masses: np.ndarray
    is_anchor: np.ndarray
    scale: float

    def merged(self, groups: np.ndarray) -> "_Block":
        is_cut_edge = groups[self.src] != groups[self.dst]
        src, dst, weights = sum_by_index_pair(
            groups[self.src[is_cut_edge]],
            groups[self.dst[is_cut_edge]],
            self.weights[is_cut_edge],
        )
        return replace(
            self,
            src=src,
            dst=dst,
            weights=weights,
            masses=np.bincount(groups, self.masses),
        )

    def within(self, labels: np.ndarray) -> "_Block":
        """Return a copy with only the edges between local nodes that share a label."""
        is_internal = (labels[self.src] == labels[self.dst]) & (
            self.dst >= len(self.is_anchor)
        )
        return replace(
            self,
            src=self.src[is_internal],
            dst=self.dst[is_internal],
            weights=self.weights[is_internal],
        )


def optimize_block(nodes: pa.Table, edges: EdgeArrays) -> tuple[pa.Table, EdgeArrays]:
    """Assign each node to a `part` and return the assignments and the parts' outgoing edges.

    A part is a connected set of nodes with the same label, identified by its minimum node ID. The output
    label, mass and volume describe the whole part. In the input, a negative label mass marks an anchor.
    """
    nodes = nodes.sort_by("node")
    (node_ids, src), (neighbor_ids, neighbor_idx) = factorize_keys(
        edges["src"]
    ), factorize_keys(edges["dst"])
    local_nodes = nodes.take(np.searchsorted(np.asarray(nodes["node"]), node_ids))
    edge_by_neighbor = _build_inverse_index(neighbor_idx, len(neighbor_ids))
    order = stable_argsort(src * len(neighbor_ids) + neighbor_idx)
    src = src[order]
    neighbor_idx = neighbor_idx[order]
    weights = edges["weight"][order]
    del order
    dst = np.searchsorted(node_ids, neighbor_ids) % len(node_ids)
    is_local = node_ids[dst] == neighbor_ids
    rng = np.random.default_rng(
        [local_nodes["seed"][0].as_py() % 2**64, int(node_ids[0]) % 2**64]
    )

    label_ids, label_idx = np.unique(
        np.concatenate([local_nodes["label"], edges["dst_label"][edge_by_neighbor]]),
        return_inverse=True,
    )
    labels, neighbor_labels = np.split(label_idx, [len(node_ids)])
    signed_masses = np.concatenate(
        [local_nodes["label_mass"], edges["dst_label_mass"][edge_by_neighbor]]
    )[_build_inverse_index(label_idx, len(label_ids))]
    label_masses = np.abs(signed_masses)
    remote_masses = label_masses - np.bincount(
        labels, np.asarray(local_nodes["mass"]), len(label_ids)
    )
    block = _Block(
        src=len(label_ids) + src,
        dst=np.where(is_local, len(label_ids) + dst, neighbor_labels)[neighbor_idx],
        weights=weights,
        masses=np.concatenate(
            [
                remote_masses * (remote_masses > _LEAST_MASS * label_masses),
                local_nodes["mass"],
            ]
        ),
        is_anchor=np.signbit(signed_masses),
        scale=local_nodes["scale"][0].as_py(),
    )
    labels = np.concatenate([np.arange(len(label_ids)), labels])
    parts, labels = _find_parts(
        block, labels, rng, has_moved=local_nodes["has_moved"][0].as_py()
    )

    part_ids = node_ids[np.unique(parts, return_index=True)[1]][parts]
    label_ids = np.append(
        label_ids, rng.integers(2**62, size=max(0, labels.max() + 1 - len(label_ids)))
    )
    members = {
        "node": node_ids,
        "part": part_ids,
        "label": label_ids[labels],
        "mass": np.bincount(parts, np.asarray(local_nodes["mass"]))[parts],
        "volume": np.bincount(parts, np.asarray(local_nodes["volume"])).astype(
            np.int64
        )[parts],
        "scale": local_nodes["scale"],
    }
    endpoint_ids, endpoint_idx = np.unique(
        np.where(is_local, part_ids[dst], neighbor_ids), return_inverse=True
    )
    is_cut_edge = parts[src] != np.where(is_local, parts[dst], -1)[neighbor_idx]
    representatives = np.searchsorted(node_ids, part_ids)
    src, neighbor_idx, weights = sum_by_index_pair(
        representatives[src[is_cut_edge]],
        endpoint_idx[neighbor_idx[is_cut_edge]],
        weights[is_cut_edge],
    )
    return pa.table(members), {
        "src": node_ids[src],
        "dst": endpoint_ids[neighbor_idx],
        "weight": weights,
    }


def _build_inverse_index(codes: np.ndarray, n_codes: int) -> np.ndarray:
    """For each value in range(n_codes), return one position at which it occurs in `codes`."""
    positions = np.empty(n_codes, np.intp)
    positions[codes] = np.arange(len(codes))
    return positions


def _find_parts(
    block: _Block, labels: np.ndarray, rng: np.random.Generator, has_moved: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the part index and label of each local node. Merged nodes continue to move as a single node.

    If `has_moved` is set, the labels come from moves between the previous level's blocks. Nodes grouped by
    those moves are merged first; otherwise they would keep splitting up for marginal gains.
    """
    n_ghost_nodes = len(block.is_anchor)
    parts = np.arange(n_ghost_nodes, len(labels))
    while True:
        new_labels = (
            labels if has_moved else _run_local_moves(block, labels, rng, fusing=False)
        )
        refined_labels = _run_local_moves(
            block.within(new_labels), np.arange(len(new_labels)), rng, fusing=True
        )
        representatives, groups = np.unique(refined_labels, return_inverse=True)
        if (
            not has_moved
            and len(representatives) == len(labels)
            and np.array_equal(new_labels, labels)
        ):
            return parts - n_ghost_nodes, labels[parts]
        block = block.merged(groups)
        labels = new_labels[representatives]
        parts = groups[parts]
        has_moved = False


def _run_local_moves(
    block: _Block, labels: np.ndarray, rng: np.random.Generator, fusing: bool
) -> np.ndarray:
    """Move nodes to their best-scoring label, revisiting only the neighbours of moved nodes.

    If `fusing` is set, only singletons move. No node ever leaves a group, so every group stays connected.
    """
    labels, degrees = labels.copy(), np.bincount(block.src, minlength=len(labels))
    offsets = np.cumsum(degrees) - degrees
    is_pending = degrees > 0
    while len(queue := rng.permutation(np.flatnonzero(is_pending))):
        for wave in np.array_split(queue, min(WAVES, 1 + len(queue) // LEAST_WAVE)):
            if not len(wave := wave[is_pending[wave]]):
                continue
            edge_rows, edge_idx = expand_ranges(offsets[wave], degrees[wave])
            neighbors = block.dst[edge_idx]
            candidate_moves = sum_by_index_pair(
                edge_rows, labels[neighbors], block.weights[edge_idx]
            )
            targets, gains = _find_best_moves(block, labels, wave, *candidate_moves)
            is_accepted = _resolve_move_conflicts(
                block, labels, wave, targets, gains, edge_rows, neighbors
            )
            labels[wave[is_accepted]] = targets[is_accepted]
            is_pending[wave] = (gains > 0) & ~is_accepted
            if fusing:
                is_pending[targets[is_accepted]] = False
            else:
                affected_nodes = neighbors[
                    is_accepted[edge_rows] & (labels[neighbors] != targets[edge_rows])
                ]
                is_pending[affected_nodes] = degrees[affected_nodes] > 0
    return labels


def _find_best_moves(
    block: _Block,
    labels: np.ndarray,
    wave: np.ndarray,
    rows: np.ndarray,
    candidates: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best label and gain (0 for no move), given edge `weights` from wave[rows] to `candidates`."""
    label_masses = np.bincount(labels, block.masses)
    current_labels = labels[wave]
    masses = block.masses[wave]
    scaled_masses = block.scale * masses
    is_current = candidates == current_labels[rows]
    internal_weights = np.bincount(rows, weights * is_current)
    penalties = scaled_masses * (label_masses[current_labels] - masses)
    current_scores = internal_weights - penalties
    tolerances = _LEAST_GAIN * (internal_weights + penalties)
    gains = (
        weights - scaled_masses[rows] * label_masses[candidates] - current_scores[rows]
    )
    gains[is_current | (gains <= _LEAST_GAIN * weights + tolerances[rows])] = 0

    n_ghost_nodes = len(block.is_anchor)
    is_anchor, is_shared = np.zeros((2, len(label_masses)), bool)
    is_anchor[:n_ghost_nodes], is_shared[:n_ghost_nodes] = (
        block.is_anchor,
        block.masses[:n_ghost_nodes] > 0,
    )
    is_dominant = masses > _OWN_SHARE * label_masses[current_labels]
    could_swap = (
        is_shared[candidates]
        & is_dominant[rows]
        & (masses[rows] > _TARGET_SHARE * label_masses[candidates])
    )
    allowed_gains = gains * (
        ~could_swap | (is_anchor[candidates] & ~is_anchor[current_labels][rows])
    )
    best_idx = segment_argmax(rows, allowed_gains)
    gains = allowed_gains[best_idx] * (
        allowed_gains[best_idx] >= _PATIENCE * gains[segment_argmax(rows, gains)]
    )

    becomes_singleton = -current_scores > np.maximum(gains, tolerances)
    return np.where(
        becomes_singleton,
        len(label_masses) + np.cumsum(becomes_singleton) - 1,
        candidates[best_idx],
    ), np.where(becomes_singleton, -current_scores, gains)


def _resolve_move_conflicts(
    block: _Block,
    labels: np.ndarray,
    wave: np.ndarray,
    targets: np.ndarray,
    gains: np.ndarray,
    edge_rows: np.ndarray,
    neighbors: np.ndarray,
) -> np.ndarray:
    """Return a mask of the moves that can be applied together, resolving conflicts in favour of the higher gain."""
    is_accepted = gains > 0
    move_idx = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
    if len(move_idx) > 1:
        ranks = np.full(len(labels), len(wave))
        ranks[wave[move_idx]] = np.arange(len(move_idx))
        is_accepted[edge_rows[ranks[neighbors] < ranks[wave][edge_rows]]] = False
        move_idx = move_idx[is_accepted[move_idx]]
        masses = block.masses[wave[move_idx]]
        competing_masses = exclusive_cumsum_by_key(
            targets[move_idx], masses
        ) + exclusive_cumsum_by_key(labels[wave[move_idx]], masses)
        is_accepted[move_idx] = (
            gains[move_idx] > block.scale * masses * competing_masses
        )
    return is_accepted
