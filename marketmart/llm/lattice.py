"""Build and sample the lattice of all segmentations of texts under a SentencePiece vocabulary.

A segmentation's probability is proportional to the product of its pieces' weights. Some byte pairs,
such as a letter followed by a space, never occur within a piece. Texts are split at those pairs into
*runs*, which are segmented independently, so each distinct run is added to the lattice only once.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from marketmart.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffer,
    list_offsets,
    lengths_to_offsets,
    mix64,
)

# Flattens the head of the Zipf distribution used to convert merge ranks to probabilities.
_RANK_OFFSET = 10
# Maximum number of steps vectorized across all runs. The few longer runs finish in a scalar loop.
_JOINT_STEPS = 1024


@dataclass(frozen=True)
class Vocabulary:
    """Each piece's bytes and log weight, indexed by id. ``normal`` lists the regular piece ids."""

    surfaces: list[bytes]
    log_weights: np.ndarray
    normal: list[int]
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_path: str | Path, smoothing: float = 0.5) -> Vocabulary:
        """Load a model with byte fallback. Weights are probabilities to the power ``smoothing``.

        A unigram model stores log probabilities. A BPE model stores only merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(model_path))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        ids = list(range(len(model)))
        special_mask = np.any(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)], 0
        )
        piece_bytes = [
            piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)
        ]
        surfaces = [
            b"" if is_special else piece
            for piece, is_special in zip(piece_bytes, special_mask)
        ]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id], special_mask[piece_id] = bytes([byte]), True

        scores = np.array(model.get_score(ids))[~special_mask]
        if (scores == scores.round()).all():
            zipf_weights = 1 / (
                np.argsort(np.argsort(-scores, kind="stable")) + _RANK_OFFSET
            )
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_weights = np.full(len(ids), scores.min())
        log_weights[~special_mask] = scores
        normal_ids = np.flatnonzero(~special_mask).tolist()
        return cls(
            surfaces, smoothing * log_weights, normal_ids, np.array(byte_ids, np.int32)
        )

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """Trie transitions by state and byte (0 if none), and each state's piece id (-1 if none)."""
        states, terminals = {b"": 0}, {}
        for piece_id in self.normal:
            surface = self.surfaces[piece_id]
            for length in range(1, len(surface) + 1):
                states.setdefault(surface[:length], len(states))
            terminals[states[surface]] = piece_id
        transitions = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        transition_indices = [
            256 * states[prefix[:-1]] + prefix[-1] for prefix in states if prefix
        ]
        transitions[transition_indices] = range(1, len(states))
        piece_by_state = np.full(len(states), -1, np.int32)
        piece_by_state[list(terminals)] = list(terminals.values())
        return transitions, piece_by_state

    @cached_property
    def _unspanned(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split because no piece or UTF-8 character spans them."""
        data, offsets = to_byte_buffer(self._surface_array.take(self.normal))
        inner_positions = np.setdiff1d(np.arange(len(data)), offsets)
        can_split = np.ones((256, 256), bool)
        can_split[data[inner_positions - 1], data[inner_positions]] = can_split[
            :, 0x80:0xC0
        ] = False
        return can_split.reshape(-1)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    def runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into runs, and return the runs in order with the per-text offsets into them.

        Following the SentencePiece convention, a space is prepended to every non-empty text.
        """
        prefixes = pc.if_else(pc.equal(texts, ""), "", " ").cast(texts.type)
        prefixed_texts = pc.binary_join_element_wise(
            prefixes, texts, pa.scalar("", texts.type)
        )
        data, offsets = to_byte_buffer(prefixed_texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._unspanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, run_offsets), np.searchsorted(run_offsets, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, stripping one leading space. Null lists decode as empty."""
        data, offsets = to_byte_buffer(self._surface_array.take(ids.flatten()))
        decoded = to_binary_array(data, offsets[list_offsets(ids)])
        without_first_byte = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), without_first_byte, decoded)


class Lattice:
    """A DAG with a node for each byte of the given runs and an edge for each piece starting there.

    A node's edges range from ``first[node]`` up to ``first[node + 1]``. Each edge has a ``source``,
    a ``piece``, a ``target`` (``end`` if it finishes its run) and a ``log_prob`` conditional on its
    source. The backward pass sums over all completions, so these form an exact search heuristic.
    """

    def __init__(self, vocabulary: Vocabulary, runs: pa.Array):
        data, offsets = to_byte_buffer(runs)
        remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        # Number nodes by distance from the end of their run, so each backward step is one slice.
        sort_keys = remaining.astype(np.min_scalar_type(remaining.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        node_ids = np.zeros(len(data) + 1, np.int32)
        node_ids[order] = np.arange(len(data))
        self.entries = node_ids[offsets[:-1]]
        self.end = len(data)

        matches = _find_piece_matches(vocabulary, data, remaining)
        out_degrees = np.bincount(
            np.concatenate([positions for positions, _, _ in matches])
        )[order]
        self.first = lengths_to_offsets(out_degrees)
        self.source = np.repeat(np.arange(len(data), dtype=np.int32), out_degrees)
        self.piece, self.target = np.empty((2, self.first[-1]), np.int32)
        next_free_edge = self.first[node_ids]
        for positions, length, piece_ids in reversed(matches):
            edges = next_free_edge[positions]
            next_free_edge[positions] = edges + 1
            self.piece[edges] = piece_ids
            ends_run = remaining[positions] == length
            self.target[edges] = np.where(
                ends_run, self.end, node_ids[positions + length]
            )

        log_weights = vocabulary.log_weights[self.piece]
        self.log_prob = self._conditional(log_weights, np.bincount(remaining))
        self._cumulative = np.exp(self.log_prob)
        for slot in range(1, out_degrees.max(initial=0)):
            edges = self.first[:-1][out_degrees > slot] + slot
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.first[1:] - 1] = np.inf

    def _conditional(
        self, scores: np.ndarray, nodes_by_distance: np.ndarray
    ) -> np.ndarray:
        """Run the backward pass, converting edge log weights to log probabilities in place."""
        log_beta = np.zeros(self.end + 1)
        bounds = np.cumsum(nodes_by_distance[: _JOINT_STEPS + 1]).tolist() or [0]
        for low, high in zip(bounds, bounds[1:]):
            edges = slice(self.first[low], self.first[high])
            starts = self.first[low:high] - edges.start
            sources = self.source[edges] - low
            totals = scores[edges] + log_beta[self.target[edges]]
            maxima = np.maximum.reduceat(totals, starts)
            totals -= maxima[sources]
            log_sums = np.log(np.add.reduceat(np.exp(totals), starts))
            log_beta[low:high], scores[edges] = (
                maxima + log_sums,
                totals - log_sums[sources],
            )

        first = memoryview(self.first)
        target = memoryview(self.target)
        scores_view = memoryview(scores)
        log_beta_view = memoryview(log_beta)
        for node in range(bounds[-1], self.end):
            edge_totals = [
                scores_view[edge] + log_beta_view[target[edge]]
                for edge in range(*first[node : node + 2])
            ]
            max_total = max(edge_totals)
            log_beta_view[node] = max_total + math.log(
                sum([math.exp(total - max_total) for total in edge_totals])
            )
        remaining_edges = slice(self.first[bounds[-1]], None)
        scores[remaining_edges] += log_beta[self.target[remaining_edges]]
        scores[remaining_edges] -= log_beta[self.source[remaining_edges]]
        return scores

    def walk(self, node: int, rng: Random) -> Iterator[int]:
        """Sample one path from ``node`` to the end of its run and yield its edges."""
        first, target, cumulative = map(
            memoryview, (self.first, self.target, self._cumulative)
        )
        while node != self.end:
            edge = bisect_right(cumulative, rng.random(), first[node], first[node + 1])
            yield edge
            node = target[edge]

    def draw(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to its run's end; return flattened edges and path offsets."""
        active = np.arange(len(nodes))
        lengths = np.zeros(len(nodes), np.int32)
        steps = []
        while len(active) and len(steps) < _JOINT_STEPS:
            seeds = mix64(seeds + GOLDEN_GAMMA)
            uniforms = (seeds >> 11).view(np.int64) * 2.0**-53
            edges = self.first[nodes]
            pending = np.flatnonzero(uniforms >= self._cumulative[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[uniforms[pending] >= self._cumulative[edges[pending]]]
            steps.append((active, edges))
            lengths[active], nodes = len(steps), self.target[edges]
            unfinished = np.flatnonzero(nodes != self.end)
            active, nodes, seeds = (
                active[unfinished],
                nodes[unfinished],
                seeds[unfinished],
            )
        tails = [
            np.fromiter(self.walk(node, Random(seed)), np.int32)
            for node, seed in zip(nodes.tolist(), seeds.tolist())
        ]
        lengths[active] += np.fromiter(map(len, tails), np.int32)
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int32)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        for end, tail in zip(offsets[active + 1], tails):
            paths[end - len(tail) : end] = tail
        return paths, offsets


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, remaining: np.ndarray
) -> list[tuple[np.ndarray, int, np.ndarray]]:
    """Return all piece matches as ``(positions, length, piece_ids)``, in ascending order of length.

    Out-of-vocabulary characters fall back to byte pieces.
    """
    transitions, piece_by_state = vocabulary.trie
    char_starts = np.flatnonzero(data >> 6 != 0b10)
    char_widths = np.zeros(len(data), np.int8)
    char_widths[char_starts] = np.diff(char_starts, append=len(data))
    is_known = np.zeros(len(data), bool)

    matches, length = [], 0
    positions = np.arange(len(data))
    states = np.zeros(len(data), np.int32)
    while len(positions):
        states = transitions[states.astype(np.int32) << 8 | data[positions + length]]
        length += 1
        piece_ids = piece_by_state[states]
        hits = np.flatnonzero(piece_ids >= 0)
        matches.append((positions[hits], length, piece_ids[hits]))
        is_known[positions[hits][char_widths[positions[hits]] == length]] = True
        active = np.flatnonzero((states > 0) & (remaining[positions] > length))
        positions = positions[active]
        states = states[active]
    # Continuation bytes of known characters also get a fallback edge. It is unreachable, but
    # ensures that every node has an outgoing edge.
    fallback_positions = np.flatnonzero(~is_known)
    return [
        (fallback_positions, 1, vocabulary.byte_ids[data[fallback_positions]]),
        *matches,
    ]
