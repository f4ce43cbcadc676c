"""SentencePiece encoding that samples several distinct segmentations per text, and decoding.

Samples without replacement using the Gumbel-top-k trick: add Gumbel noise to every segmentation's
log probability and take the k largest. The noise is sampled lazily, top-down, during an A* search
of the lattice, so only for the part that the search visits. No shuffle is needed.

See Maddison, Tarlow and Minka, "A* Sampling" (2014), and Kool, van Hoof and Welling, "Stochastic
Beams and Where to Find Them" (2019).
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from marketmart.llm.arrays import (
    GOLDEN_GAMMA,
    MEGABYTE,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    mix64,
    iter_text_chunks,
)
from marketmart.llm.frames import text_or_empty
from marketmart.llm.lattice import Lattice, Vocabulary


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_samples: int = 3,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations of each full text, or all if there are fewer.

    Returns one row per segmentation, with the id and:

    - ``sample``: its zero-based rank. Sample 0 on its own is an ordinary sample from the model.
    - ``ids``, ``log_prob``: its piece ids and the natural logarithm of its probability.
    - ``log_inclusion``: the log probability that its perturbed score exceeds that of the best
      unsampled segmentation. Weighting by probability divided by inclusion probability makes sums
      over the samples unbiased.
    - ``round_trip``: whether the ids decode to the text. Always true, as text is not normalized.

    Sampling depends only on ``seed``, the id and the text, never on partitioning or task retries,
    so duplicate rows get the same samples. A null id is treated like any other key. Null or empty
    text has one segmentation with no ids. Other columns are ignored.
    """
    input_df = docs.select(
        col(id_col).alias("id"),
        xxhash64(id_col, lit(seed)).alias("seed"),
        text_or_empty(text_col).alias("text"),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, MEGABYTE):
            yield _encode_chunk(vocabulary, n_samples, chunk)

    return input_df.mapInArrow(
        encode_batches,
        f"id {dict(input_df.dtypes)['id']}, sample int, ids array<int>, "
        "log_prob double, log_inclusion double, round_trip boolean",
    ).withColumnRenamed("id", id_col)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes become
    replacement characters.
    """

    def decode_batch(values: pa.Array) -> pa.Array:
        return vocabulary.decode(values)

    valid_ids = F.filter(
        ids, lambda piece_id: piece_id.between(0, len(vocabulary.surfaces) - 1)
    )
    text = make_valid_utf8(arrow_udf(decode_batch, "binary")(valid_ids).cast("string"))
    return when(isnotnull(ids), text)


def _encode_chunk(
    vocabulary: Vocabulary, n_samples: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    runs, offsets = vocabulary.runs(chunk["text"])
    encoded = runs.dictionary_encode()
    lattice = Lattice(vocabulary, encoded.dictionary)

    # A hypothesis's best completion is an ordinary sample, so sample them all up front in bulk.
    seeds = chunk["seed"].to_numpy().view(np.uint64)
    text_indices = offsets_to_segment_ids(offsets)
    run_indices = (np.arange(len(runs)) - offsets[text_indices]).view(np.uint64)
    run_seeds = mix64(seeds[text_indices] + run_indices * GOLDEN_GAMMA)
    entry_nodes = lattice.entries[encoded.indices.to_numpy()]
    draws = [
        lattice.draw(entry_nodes, run_seeds + sample) for sample in range(n_samples)
    ]

    results = []
    for row, (first, last) in enumerate(itertools.pairwise(offsets.tolist())):
        completions = [(edges, starts[first : last + 1]) for edges, starts in draws]
        top_samples = _BestFirstSearch(lattice, Random(int(seeds[row]))).top(
            completions
        )
        results += [(row, rank, *sample) for rank, sample in enumerate(top_samples)]
    rows, ranks, paths, log_probs, log_inclusions = map(list, zip(*results))
    ids = to_list_array(
        lattice.piece[np.concatenate(paths)], lengths_to_offsets(list(map(len, paths)))
    )
    texts = chunk["text"].take(rows).cast(pa.binary())
    return pa.record_batch(
        {
            "id": chunk["id"].take(rows),
            "sample": pa.array(ranks, pa.int32()),
            "ids": ids,
            "log_prob": log_probs,
            "log_inclusion": log_inclusions,
            "round_trip": pc.equal(vocabulary.decode(ids), texts),
        }
    )


class _Hypothesis(NamedTuple):
    """The segmentations that share the first ``step`` edges of an emitted ``path`` and diverge later.

    The shared prefix completes ``run`` runs and has log probability ``log_prefix``. If ``edge`` is
    set, only segmentations that diverge immediately through that edge are included. ``ahead`` holds
    the log probability of the path's remaining suffix at each step.
    """

    path: np.ndarray
    ahead: np.ndarray
    step: int
    run: int
    log_prefix: float
    edge: int | None = None


class _BestFirstSearch:
    """Best-first search that prioritizes each hypothesis by its maximum Gumbel-perturbed score."""

    def __init__(self, lattice: Lattice, rng: Random):
        self.lattice, self.random = lattice, rng
        self.agenda: list[tuple[float, int, _Hypothesis]] = []
        self.arrivals = itertools.count()

    def top(
        self, completions: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> list[tuple[np.ndarray, float, float]]:
        """Return the top ``(path, log_prob, log_inclusion)`` tuples, at most one per completion."""
        lattice, emitted = self.lattice, []
        priority = self._gumbel(0.0)
        prefix = []
        step = 0
        run = 0
        log_prefix = 0.0
        completed_runs = 0
        for edges, starts in completions:
            if emitted:
                if not self.agenda:
                    break
                priority, (path, _, step, run, log_prefix, edge) = (
                    self._next_departure()
                )
                run_suffix = lattice.walk(lattice.target.item(edge), self.random)
                prefix = [*path[:step], edge, *run_suffix]
                completed_runs = run + 1
                step = step + 1
                run = run + (lattice.target[edge] == lattice.end)
                log_prefix += lattice.log_prob[edge]
            remaining_edges = edges[starts[completed_runs] : starts[-1]]
            path = np.concatenate([np.array(prefix, np.intp), remaining_edges])
            suffix_log_probs = np.zeros(len(path) + 1)
            np.cumsum(lattice.log_prob[path[::-1]], out=suffix_log_probs[:-1][::-1])
            emitted.append((path, float(suffix_log_probs[0])))
            remainder = _Hypothesis(path, suffix_log_probs, step, run, log_prefix)
            if (log_mass := self._log_mass(remainder)) > -math.inf:
                self._push(self._below(priority, log_mass), remainder)

        threshold = -self.agenda[0][0] if self.agenda else -math.inf
        return [
            (path, score, _log_inclusion_probability(score - threshold))
            for path, score in emitted
        ]

    def _next_departure(self) -> tuple[float, _Hypothesis]:
        """Expand hypotheses in priority order until the best diverges from its path, and return it."""
        lattice = self.lattice
        while True:
            neg_priority, _, best = heapq.heappop(self.agenda)
            if best.edge is not None:
                return -neg_priority, best
            path, suffix_log_probs, step, run, log_prefix, _ = best
            path_edge = path.item(step)
            node = lattice.source.item(path_edge)
            children = [
                _Hypothesis(path, suffix_log_probs, step, run, log_prefix, edge)
                for edge in range(
                    lattice.first.item(node), lattice.first.item(node + 1)
                )
                if edge != path_edge
            ]
            run += lattice.target.item(path_edge) == lattice.end
            log_prefix += lattice.log_prob.item(path_edge)
            children.append(
                _Hypothesis(path, suffix_log_probs, step + 1, run, log_prefix)
            )
            log_masses = [self._log_mass(child) for child in children]
            # One child, sampled by probability mass, inherits the parent's maximum. The others
            # get Gumbel scores truncated at that maximum.
            argmax = max(
                range(len(children)), key=lambda index: self._gumbel(log_masses[index])
            )
            for index, (child, log_mass) in enumerate(zip(children, log_masses)):
                if log_mass > -math.inf:
                    self._push(
                        (
                            -neg_priority
                            if index == argmax
                            else self._below(-neg_priority, log_mass)
                        ),
                        child,
                    )

    def _log_mass(self, hypothesis: _Hypothesis) -> float:
        if hypothesis.edge is not None:
            return hypothesis.log_prefix + self.lattice.log_prob.item(hypothesis.edge)
        diverge_prob = -math.expm1(hypothesis.ahead.item(hypothesis.step))
        return (
            hypothesis.log_prefix + math.log(diverge_prob)
            if diverge_prob > 0
            else -math.inf
        )

    def _push(self, priority: float, hypothesis: _Hypothesis) -> None:
        heapq.heappush(self.agenda, (-priority, next(self.arrivals), hypothesis))

    def _gumbel(self, location: float) -> float:
        return location - math.log(self.random.expovariate(1) or math.ulp(0))

    def _below(self, upper_bound: float, location: float) -> float:
        """Sample from a Gumbel distribution truncated at ``upper_bound``."""
        untruncated = self._gumbel(location)
        return min(upper_bound, untruncated) - math.log1p(
            math.exp(-abs(upper_bound - untruncated))
        )


def _log_inclusion_probability(margin: float) -> float:
    """Return the log probability that a Gumbel sample exceeds its location minus ``margin``."""
    return margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36))))
