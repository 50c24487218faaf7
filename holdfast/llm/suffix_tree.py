"""Score texts with a word-level probabilistic suffix tree.

Based on Ron, Singer and Tishby, "The power of amnesia" (1996). A *state* is a context of up to ``depth`` tokens. Its
parent is the same context without its oldest token, and state 0 is the empty context. Tokens are identified by 64-bit
hashes.

The tree is stored in two parts, and the split does not affect scores. The *trunk* holds the frequent contexts; it is
bounded in size and is broadcast. Its next-token counts are stored in a table sharded by next token. Every other
context belongs to a *branch*, whose root is the context's shortest suffix outside the trunk. Branches grow with the
corpus and are stored in a table sharded by root. Tokens to be scored are shuffled to both tables.

A token with its context is several times larger than its text, so the large shuffles run in *waves*. Each wave handles
a subset of the tasks and deletes its shuffle files before the next one starts. Texts are tokenized and matched against
the trunk only once, and every wave reads the resulting *walks* from a compact temporary table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.llm import batches
from holdfast.llm.frames import (
    PACKED_SCHEMA,
    Columns,
    map_batches,
    map_groups,
    map_pairs,
    map_slices,
    deduplicate_by_key,
    pack_by_id,
    compute_num_partitions,
    materialize_and_clean_shuffle,
    sum_by_id,
)
from holdfast.session import get_checkpoint_dir
from holdfast.sources.files import scratch_folder

SHARD_TOKENS = 2_000_000
# Each wave rescans all walks, but shuffles only its own subset of the walks and of the model.
TRAINING_WAVES = 3
SCORING_WAVES = 4
# Candidate weights for the parent's distribution, as multiples of a state's own observation count.
# One pseudo-count is always added, which is enough for a context with a deterministic next token.
PRIOR_RATIOS = np.array([0, *4.0 ** np.arange(-3, 5)])

# End-of-text token. It also serves as the context of a text's first word.
_END = np.uint64(1)
_UNRETAINED = 1e30
# A context's bitmap index is close to its root key shifted right by this many bits. A false positive costs a lookup.
_MARK_SHIFT = 38
_MARK_SPREAD = 512


@dataclass(frozen=True)
class TrunkTree:
    """Trunk states, parents first. A state's distribution is its counts plus ``prior`` times its parent's."""

    keys: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    total: np.ndarray
    prior: np.ndarray
    retained: np.ndarray

    def walk(self, tokens: np.ndarray) -> "Walk":
        """Find, for each token, the longest state that is a suffix of the preceding text."""
        order, index = self._index
        states = np.zeros(len(tokens), np.int64)

        def match_states(
            positions: np.ndarray, keys: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            matched, key_indices = index.find(keys)
            states[positions[matched]] = order[key_indices]
            return matched

        for chunk in batches.pieces(len(tokens)):
            _extend_contexts(
                tokens, np.arange(chunk.start, chunk.stop), self.depth[-1], match_states
            )
        return Walk(self, tokens, states)

    def probability(
        self, counts: "Counts", ranks: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return the smoothed probability of each token in its state, with ``left_out`` occurrences held out."""
        observed = counts.without_context[ranks]
        pseudo_counts = np.ones(len(states))
        non_root = np.flatnonzero(states != 0)
        if len(non_root):
            child_ranks = ranks[non_root]
            child_states = states[non_root]
            parent_probs = self.probability(
                counts, child_ranks, self.parent[child_states], left_out
            )
            pseudo_counts[non_root] = self.prior[child_states] * parent_probs
            observed[non_root] = counts.of(child_ranks, child_states)
        return (observed - left_out + pseudo_counts) / (
            self.total[states] - left_out + self.prior[states]
        )

    @cached_property
    def longest_retained(self) -> np.ndarray:
        """The longest retained suffix of each state, which has the same distribution as the state."""
        states = np.arange(len(self.keys))
        for _ in range(self.depth[-1]):
            states = np.where(self.retained[states], states, self.parent[states])
        return states

    @cached_property
    def newest_code(self) -> np.ndarray:
        """The code of each state's most recent token: 1 plus the state whose context is that token alone."""
        states = np.arange(len(self.keys))
        for _ in range(self.depth[-1]):
            states = np.where(self.depth[states] > 1, self.parent[states], states)
        return _downcast_ints(states + 1)

    @cached_property
    def _index(self) -> tuple[np.ndarray, batches.HashIndex]:
        order, sorted_keys = batches.stable_sort_with_indices(self.keys)
        return order, batches.HashIndex(sorted_keys)


@dataclass(frozen=True)
class Walk:
    """The ``tokens`` of a batch of complete texts, and the longest matching trunk state before each token."""

    tree: TrunkTree
    tokens: np.ndarray
    states: np.ndarray

    @classmethod
    def unpack(cls, tree: TrunkTree, block: bytes) -> Self:
        states, rare_tokens = batches.unpack(block)
        next_states = np.roll(states, -1)
        tokens = tree.keys[tree.newest_code - 1].take(next_states)
        tokens[np.flatnonzero(next_states == 0)] = rare_tokens.view(np.uint64)
        return cls(tree, tokens, states)

    def pack(self) -> bytes:
        """Serialize the walk. A state implies the preceding token, so only tokens before state 0 store a hash."""
        rare_tokens = self.tokens.compress(np.roll(self.states == 0, -1))
        return batches.pack(_downcast_ints(self.states), rare_tokens.view(np.uint8))

    @cached_property
    def codes(self) -> np.ndarray:
        """Dictionary codes for the tokens: 1 plus the state whose context is the token alone, or 1 if none exists."""
        return np.roll(self.tree.newest_code.take(self.states), -1)

    def histories(self, depth: int) -> np.ndarray:
        """Return the full context length of each token: ``depth``, or less near the start of a text."""
        lengths = np.full(len(self.tokens), depth, np.min_scalar_type(depth))
        ends = np.flatnonzero(self.tokens == _END)
        for length in reversed(range(1, depth)):
            lengths.put(ends + length, length, mode="wrap")
        return lengths

    def branches(
        self, depth: int, num_tasks: int, wave: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions whose context extends into a branch assigned to ``wave``, and those branches' roots."""
        tree, results = self.tree, []
        mixed_keys = batches.mix64(tree.keys)
        is_extendable = (tree.depth < depth) & (
            tree.keys != mixed_keys[tree.parent] + _END
        )
        for chunk in batches.pieces(len(self.tokens)):
            states = self.states[chunk].astype(np.int64)
            roots = self.tokens.take(
                np.arange(chunk.start - 1, chunk.stop - 1) - tree.depth[states],
                mode="wrap",
            )
            roots += mixed_keys[states]
            positions = _find_indices_in_shards(roots, num_tasks, wave)
            positions = positions.compress(is_extendable[states[positions]])
            results.append((chunk.start + positions, roots[positions]))
        return tuple(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class Counts:
    """Next-token counts by state.

    ``entries`` is sorted. Each entry holds a token's rank in ``tokens`` in its high 32 bits and a state in its low 32.
    """

    tokens: np.ndarray
    entries: np.ndarray
    amounts: np.ndarray

    @classmethod
    def summed(
        cls, tokens: np.ndarray, entries: np.ndarray, amounts: np.ndarray
    ) -> Self:
        order = _argsort_entries(entries)
        starts = batches.find_run_boundaries(entries[order])[:-1]
        return cls(
            tokens, entries[order[starts]], np.add.reduceat(amounts[order], starts)
        )

    @classmethod
    def merged(cls, blocks: pa.ChunkedArray) -> Self:
        parts = [cls.unpack(block.as_py()) for block in blocks]
        if len(parts) == 1:
            return parts[0]
        ranks, tokens = batches.factorize_sorted(
            np.concatenate([part.tokens for part in parts])
        )
        starts = batches.offsets(np.array([len(part.tokens) for part in parts]))
        entries = np.concatenate(
            [
                ranks[start + part.ranks] << 32 | part.states
                for start, part in zip(starts, parts)
            ]
        )
        return cls.summed(
            tokens, entries, np.concatenate([part.amounts for part in parts])
        )

    @classmethod
    def unpack(cls, block: bytes) -> Self:
        tokens, run_lengths, states, amounts = batches.unpack(block)
        return cls(
            tokens,
            batches.lengths_to_run_ids(run_lengths).astype(np.int64) << 32 | states,
            amounts.astype(np.int64),
        )

    def pack(self) -> bytes:
        ranks = self.ranks
        bounds = batches.find_run_boundaries(ranks)
        return batches.pack(
            self.tokens[ranks[bounds[:-1]]],
            *map(_downcast_ints, (np.diff(bounds), self.states, self.amounts)),
        )

    @property
    def ranks(self) -> np.ndarray:
        return self.entries >> 32

    @property
    def states(self) -> np.ndarray:
        return self.entries & 0xFFFFFFFF

    @cached_property
    def without_context(self) -> np.ndarray:
        """Unigram (state 0) counts by rank, with a trailing 0 for unknown tokens (rank -1)."""
        amounts = np.zeros(len(self.tokens) + 1, np.int64)
        unigrams = np.flatnonzero(self.states == 0)
        amounts[self.entries[unigrams] >> 32] = self.amounts[unigrams]
        return amounts

    def with_suffixes(self, tree: TrunkTree) -> Self:
        """Roll up counts recorded at the longest matching states into all of their ancestors."""
        levels = [self]
        while (non_root := levels[-1].states > 0).any():
            last = levels[-1]
            entries = last.ranks[non_root] << 32 | tree.parent[last.states[non_root]]
            levels.append(self.summed(self.tokens, entries, last.amounts[non_root]))
        entries, amounts = zip(*((level.entries, level.amounts) for level in levels))
        return self.summed(
            self.tokens, np.concatenate(entries), np.concatenate(amounts)
        )

    def ranks_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the rank of each token, or -1 for unknown tokens."""
        return _search_sorted_exact(self.tokens, tokens)

    def of(self, ranks: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        indices = _search_sorted_exact(self.entries, ranks << 32 | states)
        return (
            np.where(indices >= 0, self.amounts[indices], 0)
            if len(self.entries)
            else np.zeros(len(ranks), np.int64)
        )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained suffix tree. Texts are tokenized into words, with A-Z lowercased, followed by an end-of-text token."""

    tree: TrunkTree
    #: ``shard, block``: the packed counts, one row per shard.
    counts: DataFrame
    #: Shard ``s`` is handled by tasks ``parts[s]:parts[s + 1]``. A shard skewed by a frequent token gets several.
    parts: np.ndarray
    #: ``part, block``: the packed keys and weights of the retained contexts outside the trunk, by task.
    branches: DataFrame
    #: Fixed-size bitmap filter of every retained branch context and its suffixes down to the branch root.
    marks: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        depth: int = 4,
        trunk_share: float = 1e-5,
        min_count: int = 4,
        min_divergence: float = 5.0,
        shard_tokens: int = SHARD_TOKENS,
    ) -> Self:
        """Train a model on the ``text`` of every row.

        Every context that occurs at least ``min_count`` times is a candidate. It is retained if its next-token
        distribution diverges from its parent's by at least ``min_divergence`` nats over all its occurrences; otherwise
        it backs off to its parent. The divergence is a leave-one-out estimate, so sampling noise does not count. The
        same estimate selects the state's smoothing strength. The empty context uses add-one smoothing, with one extra
        pseudo-count for unknown tokens.

        Contexts that precede at least ``trunk_share`` of all tokens go in the trunk. Like ``shard_tokens``, this only
        affects how the work is distributed.
        """
        texts = docs.select("text")
        tree, parts = _build_trunk(texts, depth, trunk_share, min_count, shard_tokens)
        spark = docs.sparkSession
        num_tasks = int(parts[-1])

        def fit_branches(wave: range) -> DataFrame:
            with scratch_folder(spark, get_checkpoint_dir(spark)) as wave_dir:
                candidates = materialize_and_clean_shuffle(
                    _build_branches(walks, tree, num_tasks, wave, depth, min_count),
                    wave_dir,
                )
                trunk_probs = _lookup_trunk_probabilities(
                    candidates, fitted_tree, counts, parts
                )
                return materialize_and_clean_shuffle(
                    _fit_branch_weights(candidates, trunk_probs, parts, min_divergence)
                )

        with scratch_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
            walks = materialize_and_clean_shuffle(
                _compute_walks(texts, tree), scratch_dir
            )
            counts = materialize_and_clean_shuffle(
                _count_next_tokens(walks, tree, parts)
            )
            fitted_tree = _fit_trunk_priors(tree, counts, min_count, min_divergence)
            branches = reduce(
                DataFrame.union,
                map(fit_branches, _split_into_waves(num_tasks, TRAINING_WAVES)),
            )
        marks = np.zeros(1 << 64 - _MARK_SHIFT - 3, np.uint8)
        for start, segment in branches.select("marks_start", "marks").collect():
            marks[start : start + len(segment)] |= np.frombuffer(segment, np.uint8)
        return cls(
            fitted_tree, counts, parts, branches.select("part", "block"), marks, depth
        )

    @property
    def train_tokens(self) -> int:
        return int(self.tree.total[0])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each document.

        ``base_score`` and ``score`` are log10 probabilities without and with context. ``n_known`` counts the tokens
        seen in training. A null or empty text consists of just the end-of-text token. A model trained on an empty
        corpus gives every token probability 1. Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        tree_bc, marks_bc = map(
            docs.sparkSession.sparkContext.broadcast, (self.tree, self.marks)
        )
        parts = self.parts
        num_tasks = int(self.parts[-1])
        depth = self.depth

        def build_requests(wave: range, walk: Walk, texts: bytes) -> Iterator[Columns]:
            tree, tokens, states, (ids, lengths) = (
                walk.tree,
                walk.tokens,
                walk.states,
                batches.unpack(texts),
            )
            token_docs = batches.lengths_to_run_ids(lengths)
            request_rows = []

            def encode_doc_ids(doc_indices: np.ndarray) -> tuple[bytes, np.ndarray]:
                present = np.zeros(len(ids), bool)
                present.put(doc_indices, True)
                return batches.pack(ids.compress(present)), _downcast_ints(
                    batches.offsets(present)
                ).take(doc_indices)

            in_wave = _find_indices_in_shards(
                tokens, len(parts) - 1, _get_wave_shards(wave, parts)
            )
            distinct, entries = _entries(
                tokens[in_wave], tree.longest_retained.take(states[in_wave])
            )
            order = _argsort_entries(entries)
            doc_indices = token_docs[in_wave][order]
            entries = entries[order]
            salts = (batches.mix64(ids.view(np.uint64)) >> 32).take(doc_indices)
            for part, entry_indices in _partition_entries(
                distinct, entries, salts, parts
            ):
                if part in wave:
                    packed_ids, doc_codes = encode_doc_ids(doc_indices[entry_indices])
                    request_rows.append(
                        (
                            part,
                            Counts(distinct, entries[entry_indices], doc_codes).pack(),
                            packed_ids,
                            False,
                        )
                    )

            positions, roots = walk.branches(depth, num_tasks, wave)
            max_lengths = _find_longest_candidate_contexts(
                marks_bc.value,
                tokens,
                positions,
                roots,
                tree.depth.take(states[positions]) + 1,
                depth,
            )
            candidates = np.flatnonzero(max_lengths > 0)
            for part, indices in _partition_by_root(
                candidates, roots[candidates], num_tasks
            ):
                packed_ids, doc_codes = encode_doc_ids(token_docs[positions[indices]])
                request_rows.append(
                    (
                        part,
                        _pack_windows(
                            walk,
                            positions[indices],
                            max_lengths[indices],
                            depth,
                            doc_codes,
                        ),
                        packed_ids,
                        True,
                    )
                )
            if request_rows:
                yield dict(
                    zip(
                        ["part", "block", "ids", "branch"],
                        map(list, zip(*request_rows)),
                    )
                )

        def score_partition(model: pa.Table, requests: pa.Table) -> Columns:
            model_blocks = dict(
                zip(model["branch"].to_pylist(), model["block"].to_pylist())
            )
            counts = Counts.unpack(model_blocks[False])
            results = []
            keys, weights = (
                batches.unpack(model_blocks[True])
                if True in model_blocks
                else (np.zeros(0, np.uint64), np.zeros(0))
            )
            index = batches.HashIndex(keys)
            for ids, block, is_branch in zip(
                requests["ids"], requests["block"], requests["branch"].to_pylist()
            ):
                if is_branch:
                    sums = _score_windows(tree_bc.value, index, weights, block.as_py())
                else:
                    sums = _score_block(
                        tree_bc.value, counts, Counts.unpack(block.as_py())
                    )
                results.append((*batches.unpack(ids.as_py()), *sums))
            ids, *metrics = map(np.concatenate, zip(*results))
            doc_codes, ids = pd.factorize(ids)
            return pack_by_id(
                num_sum_partitions,
                ids,
                *(
                    np.bincount(doc_codes, metric).astype(metric.dtype)
                    for metric in metrics
                ),
            )

        spark = docs.sparkSession
        unique_docs = deduplicate_by_key(docs, "text")
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        num_sum_partitions = compute_num_partitions(num_tasks, SCORING_WAVES)

        def score_wave(wave: range) -> DataFrame:
            shards = _get_wave_shards(wave, parts)
            trunk = _replicate_counts(
                self.counts.where(col("shard").between(shards[0], shards[-1])), parts
            )
            model = trunk.withColumn("branch", lit(False)).union(
                self.branches.withColumn("branch", lit(True))
            )
            requests = _map_walks(
                walks,
                tree_bc,
                partial(build_requests, wave),
                f"{PACKED_SCHEMA}, ids binary, branch boolean",
            )
            partial_scores = map_pairs(
                model.where(col("part").between(wave[0], wave[-1])),
                requests,
                num_tasks,
                score_partition,
                PACKED_SCHEMA,
            )
            return sum_by_id(partial_scores, num_sum_partitions, schema)

        with scratch_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
            walks = materialize_and_clean_shuffle(
                _compute_walks(unique_docs, self.tree), scratch_dir
            )
            waves = _split_into_waves(num_tasks, SCORING_WAVES)
            sums = reduce(
                DataFrame.union,
                [
                    materialize_and_clean_shuffle(score_wave(wave), scratch_dir)
                    for wave in waves
                ],
            )
            return materialize_and_clean_shuffle(
                sums.groupBy("doc_id").agg(
                    *(F.sum(name).alias(name) for name in sums.columns[1:])
                )
            )


def _build_trunk(
    texts: DataFrame, depth: int, trunk_share: float, min_count: int, shard_tokens: int
) -> tuple[TrunkTree, np.ndarray]:
    """Return a tree of all frequent contexts and the task offsets of each shard, using one pass with a small shuffle.

    Each slice emits only a context's surplus: its count in excess of ``trunk_share / 2`` of the slice's tokens. A
    frequent context's total surplus is at least the other half, which at most ``2 / trunk_share`` contexts of each
    length can reach.
    """

    def compute_surpluses(batch: pa.RecordBatch) -> list[Columns]:
        tokens, _ = _tokenize(batch["text"])
        levels = [
            {"depth": [0], "key": [0], "parent": [0], "surplus": [float(len(tokens))]}
        ]

        def record_frequent(
            _: np.ndarray, keys: np.ndarray, parents: np.ndarray
        ) -> np.ndarray:
            order, sorted_keys = batches.stable_sort_with_indices(keys)
            bounds = batches.find_run_boundaries(sorted_keys)
            threshold = trunk_share / 2 * len(tokens)
            frequent_runs = np.flatnonzero(np.diff(bounds) > threshold)
            starts = bounds[frequent_runs]
            sizes = bounds[frequent_runs + 1] - bounds[frequent_runs]
            columns = {
                "key": sorted_keys[starts].view(np.int64),
                "parent": parents[order[starts]].view(np.int64),
            }
            levels.append(
                columns
                | {
                    "depth": np.full(len(frequent_runs), len(levels)),
                    "surplus": sizes - threshold,
                }
            )
            is_frequent = np.zeros(len(keys), bool)
            is_frequent[order[batches.concat_ranges(starts, sizes)]] = True
            return np.flatnonzero(is_frequent)

        _extend_contexts(tokens, np.arange(len(tokens)), depth, record_frequent)
        return levels

    surpluses = map_slices(
        texts, compute_surpluses, "depth int, key long, parent long, surplus double"
    )
    contexts = materialize_and_clean_shuffle(
        surpluses.groupBy("depth", "key", "parent").agg(
            F.sum("surplus").alias("surplus")
        )
    )
    num_tokens = contexts.where("depth = 0").agg(F.sum("surplus")).first()[0] or 0
    min_surplus = (
        max(min_count, trunk_share * num_tokens) - trunk_share / 2 * num_tokens
    )
    # The tolerance shrinks with depth so that rounding can never keep a context while dropping its parent.
    frequent = contexts.where(
        (col("depth") > 0)
        & (col("surplus") >= min_surplus * (1 - 1e-6 / (col("depth") + 1)))
    )
    table = frequent.toArrow().sort_by(
        [("depth", "ascending"), ("surplus", "descending"), ("key", "ascending")]
    )
    depths, keys, parents, surplus = (
        np.insert(column.to_numpy(), 0, 0) for column in table.columns
    )
    keys, zeros = keys.view(np.uint64), np.zeros(len(keys))
    tree = TrunkTree(
        keys,
        pd.Index(keys).get_indexer(parents.view(np.uint64)),
        depths,
        zeros,
        zeros,
        zeros == 0,
    )

    num_shards = compute_num_partitions(num_tokens, shard_tokens)
    shard_load = np.bincount(
        batches.hash_to_shard(keys[depths == 1], num_shards),
        surplus[depths == 1],
        num_shards,
    )
    return tree, batches.offsets(1 + (shard_load // shard_tokens).astype(np.int64))


def _compute_walks(docs: DataFrame, tree: TrunkTree) -> DataFrame:
    """Return a packed ``walk`` per slice. If ``docs`` has ids, ``texts`` holds the packed ids and token counts."""
    tree_bc = docs.sparkSession.sparkContext.broadcast(tree)
    has_ids = "doc_id" in docs.columns

    def walk_slice(batch: pa.RecordBatch) -> Iterator[Columns]:
        tokens, lengths = _tokenize(batch["text"])
        doc_metadata = (
            {"texts": [batches.pack(batch["doc_id"].to_numpy(), lengths)]}
            if has_ids
            else {}
        )
        yield {"walk": [tree_bc.value.walk(tokens).pack()]} | doc_metadata

    return map_slices(
        docs, walk_slice, "walk binary, texts binary" if has_ids else "walk binary"
    )


def _map_walks(
    walks: DataFrame,
    tree: Broadcast,
    func: Callable[..., Iterator[Columns]],
    columns: str,
) -> DataFrame:
    """Call ``func`` on each row of :func:`_compute_walks`, passing the unpacked walk and any remaining columns."""

    def map_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in record_batches:
            for walk, *extra_values in zip(*batch.columns):
                yield from func(
                    Walk.unpack(tree.value, walk.as_py()),
                    *(value.as_py() for value in extra_values),
                )

    return map_batches(walks, map_partition, columns)


def _count_next_tokens(
    walks: DataFrame, tree: TrunkTree, parts: np.ndarray
) -> DataFrame:
    """Return ``shard, block`` for every shard, aggregating counts by slice, then by task, then by shard."""
    spark = walks.sparkSession
    num_shards = len(parts) - 1
    tree_bc = spark.sparkContext.broadcast(tree)

    def count_slice(walk: Walk) -> Iterator[Columns]:
        tokens, entries = _entries(walk.tokens, walk.states)
        entries, amounts = np.unique(entries, return_counts=True)
        by_task = dict(_partition_entries(tokens, entries, entries & 0xFFFFFFFF, parts))
        yield {
            "part": list(by_task),
            "block": [
                Counts(tokens, entries[idx], amounts[idx]).pack()
                for idx in by_task.values()
            ],
        }

    def merge_partition(blocks: pa.Table) -> Columns:
        shard = np.searchsorted(parts, blocks["part"][0].as_py(), side="right") - 1
        return {
            "shard": [shard],
            "block": [
                Counts.merged(blocks["block"]).with_suffixes(tree_bc.value).pack()
            ],
        }

    def merge_shard(blocks: pa.Table) -> Columns:
        return {
            "shard": blocks["shard"][:1],
            "block": [Counts.merged(blocks["block"]).pack()],
        }

    empty_block = Counts(
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ).pack()
    placeholders = spark.range(int(parts[-1]), numPartitions=1).select(
        col("id").cast("int"), lit(empty_block)
    )
    slice_counts = _map_walks(walks, tree_bc, count_slice, PACKED_SCHEMA).union(
        placeholders
    )
    task_counts = map_groups(
        slice_counts.repartitionById(int(parts[-1]), "part"),
        ["part"],
        merge_partition,
        "shard int, block binary",
    )
    return map_groups(
        task_counts.repartitionById(num_shards, "shard"),
        ["shard"],
        merge_shard,
        "shard int, block binary",
    )


def _fit_trunk_priors(
    tree: TrunkTree, counts: DataFrame, min_count: int, min_divergence: float
) -> TrunkTree:
    """Return the tree with state totals filled in and priors fitted for the states that pass the divergence test."""

    def count_by_state(shard: Counts) -> np.ndarray:
        return np.stack(
            [
                np.bincount(shard.states, weights, len(tree.keys))
                for weights in (shard.amounts, None)
            ]
        )

    total, distinct_counts = _sum_by_state(counts, count_by_state, (2, len(tree.keys)))
    prior = np.concatenate(
        [distinct_counts[:1] + 1, np.full(len(total) - 1, _UNRETAINED)]
    )
    fitted = replace(tree, total=total, prior=prior)
    frequent = total >= min_count
    for level in np.unique(tree.depth[frequent])[1:]:
        gains = _sum_by_state(
            counts, _make_divergence_fn(fitted, level), (len(PRIOR_RATIOS), len(total))
        )
        passed = frequent & (tree.depth == level) & (gains.max(0) >= min_divergence)
        fitted = replace(
            fitted,
            prior=np.where(
                passed, PRIOR_RATIOS[gains.argmax(0)] * total + 1, fitted.prior
            ),
        )

    retained = fitted.prior < _UNRETAINED
    for _ in range(tree.depth[-1]):
        retained[tree.parent[retained]] = True
    return replace(fitted, retained=retained)


def _make_divergence_fn(tree: TrunkTree, level: int) -> Callable[[Counts], np.ndarray]:
    """Return a function that computes a shard's log-likelihood gains by prior ratio and state at depth ``level``."""

    def compute_gains(shard: Counts) -> np.ndarray:
        at_level = (tree.depth == level)[shard.states]
        states = shard.states[at_level]
        amounts = shard.amounts[at_level]
        parent_probs = tree.probability(
            shard, shard.ranks[at_level], tree.parent[states], left_out=1
        )
        return _compute_log_likelihood_gains(states, amounts, parent_probs, tree.total)

    return compute_gains


def _compute_log_likelihood_gains(
    states: np.ndarray,
    amounts: np.ndarray,
    parent_probs: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Return the leave-one-out log-likelihood gain over the parent distribution, indexed by prior ratio and state."""
    # Next tokens seen only once all contribute the same gain to their state, so counting them is enough.
    singleton_counts = np.bincount(states[amounts == 1])
    singleton_states = np.flatnonzero(singleton_counts)
    repeated = np.flatnonzero(amounts > 1)
    scaled_counts = np.concatenate(
        [
            np.zeros(len(singleton_states)),
            (amounts[repeated] - 1) / parent_probs[repeated],
        ]
    )
    states, amounts = np.concatenate(
        [singleton_states, states[repeated]]
    ), np.concatenate([singleton_counts[singleton_states], amounts[repeated]])
    total = totals[states]
    likelihood_ratios = (
        (scaled_counts + ratio * total + 1) / (total + ratio * total)
        for ratio in PRIOR_RATIOS
    )
    return np.stack(
        [
            np.bincount(states, amounts * np.log(ratio), len(totals))
            for ratio in likelihood_ratios
        ]
    )


def _replicate_counts(counts: DataFrame, parts: np.ndarray) -> DataFrame:
    """Return ``part, block`` with each shard's counts replicated to all of its tasks."""

    def replicate(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in record_batches:
            for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
                yield from (
                    {"part": [part], "block": [block]}
                    for part in range(*parts[shard : shard + 2])
                )

    return map_batches(counts, replicate, PACKED_SCHEMA)


def _build_branches(
    walks: DataFrame,
    tree: TrunkTree,
    num_tasks: int,
    wave: range,
    depth: int,
    min_count: int,
) -> DataFrame:
    """Count the next tokens of all contexts outside the trunk that occur at least ``min_count`` times.

    Returns ``part, block, questions``. ``questions`` holds the trunk lookup requests: the (token, trunk state) pairs
    that the roots back off to. For each level from the roots, ``block`` holds the context keys and, for each entry, its
    context, its parent (an entry of the previous level, or a request) and its count. Only the branches assigned to the
    tasks in ``wave`` are built.
    """
    tree_bc = walks.sparkSession.sparkContext.broadcast(tree)

    def partition_windows(walk: Walk) -> Iterator[Columns]:
        by_task = dict(
            _partition_by_root(*walk.branches(depth, num_tasks, wave), num_tasks)
        )
        context_lengths = walk.histories(depth)
        blocks = [
            _pack_windows(walk, positions, context_lengths[positions], depth)
            for positions in by_task.values()
        ]
        yield {"part": list(by_task), "block": blocks}

    def find_frequent_keys(
        keys: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order, sorted_keys = batches.stable_sort_with_indices(keys)
        bounds = batches.find_run_boundaries(sorted_keys)
        frequent_runs = np.flatnonzero(np.diff(bounds) >= min_count)
        starts = bounds[frequent_runs]
        sizes = bounds[frequent_runs + 1] - bounds[frequent_runs]
        return (
            order[batches.concat_ranges(starts, sizes)],
            batches.lengths_to_run_ids(sizes).astype(np.int64),
            sorted_keys[starts],
        )

    def build_partition(blocks: pa.Table) -> Columns:
        unpacked = (
            _unpack_windows(tree_bc.value, block.as_py()) for block in blocks["block"]
        )
        windows, states = (np.concatenate(column, axis=-1) for column in zip(*unpacked))
        positions = np.arange(len(states))
        keys = tree_bc.value.keys[states]
        level_arrays = []
        for column in windows[1:]:
            oldest_tokens = column[positions]
            active = np.flatnonzero(oldest_tokens != 0)
            frequent, codes, contexts = find_frequent_keys(
                (batches.mix64(keys) + oldest_tokens)[active]
            )
            frequent = active[frequent]
            positions = positions[frequent]
            keys = contexts[codes]
            if not level_arrays:
                ranks, tokens = batches.factorize_sorted(windows[0][positions])
                parent_indices, ranks, trunk_states = _factorize_pairs(
                    ranks, states[positions]
                )
                request_entries = ranks << 32 | trunk_states
            else:
                parent_indices = parent_indices[frequent]
            parent_indices, *entry_columns = _factorize_pairs(codes, parent_indices)
            level_arrays += [
                contexts,
                *map(_downcast_ints, (*entry_columns, np.bincount(parent_indices))),
            ]
        requests = Counts(tokens, request_entries, np.arange(len(request_entries)))
        return {
            "part": blocks["part"][:1],
            "block": [batches.pack(*level_arrays)],
            "questions": [requests.pack()],
        }

    partitioned = _map_walks(
        walks, tree_bc, partition_windows, PACKED_SCHEMA
    ).repartitionById(num_tasks, "part")
    return map_groups(
        partitioned, ["part"], build_partition, f"{PACKED_SCHEMA}, questions binary"
    )


def _lookup_trunk_probabilities(
    candidates: DataFrame, tree: TrunkTree, counts: DataFrame, parts: np.ndarray
) -> DataFrame:
    """Return ``part, block`` with each request's index and its leave-one-out and full trunk probabilities."""
    tree_bc = candidates.sparkSession.sparkContext.broadcast(tree)

    def route_requests(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in record_batches:
            for source_part, packed_requests in zip(
                batch["part"].to_pylist(), batch["questions"]
            ):
                request = Counts.unpack(packed_requests.as_py())
                by_task = dict(
                    _partition_entries(
                        request.tokens, request.entries, request.amounts, parts
                    )
                )
                blocks = [
                    Counts(request.tokens, request.entries[idx], idx).pack()
                    for idx in by_task.values()
                ]
                yield {
                    "part": list(by_task),
                    "block": blocks,
                    "asker": [source_part] * len(by_task),
                }

    def lookup_probabilities(model: pa.Table, requests: pa.Table) -> Columns:
        shard, blocks = Counts.merged(model["block"]), []
        for request in (Counts.unpack(block.as_py()) for block in requests["block"]):
            ranks = shard.ranks_of(request.tokens)[request.ranks]
            probs = (
                tree_bc.value.probability(shard, ranks, request.states, left_out)
                for left_out in (1, 0)
            )
            blocks.append(batches.pack(_downcast_ints(request.amounts), *probs))
        return {"part": requests["asker"], "block": blocks}

    requests = map_batches(
        candidates.select("part", "questions"),
        route_requests,
        f"{PACKED_SCHEMA}, asker int",
    )
    return map_pairs(
        _replicate_counts(counts, parts),
        requests,
        int(parts[-1]),
        lookup_probabilities,
        PACKED_SCHEMA,
    )


def _fit_branch_weights(
    candidates: DataFrame,
    trunk_probs: DataFrame,
    parts: np.ndarray,
    min_divergence: float,
) -> DataFrame:
    """Return ``part, block, marks_start, marks``: the contexts that pass the divergence test and their bitmap segment.

    A token's log10 probability in such a context is its log10 probability in the parent plus two weights: the
    context's backoff weight and, if the token was observed after the context, the (context, token) pair's weight.
    """

    def fit_partition(branches: pa.Table, responses: pa.Table) -> Columns:
        requests = Counts.unpack(branches["questions"][0].as_py())
        request_indices, *response_probs = map(
            np.concatenate,
            zip(*(batches.unpack(block.as_py()) for block in responses["block"])),
        )
        tokens, (loo_probs, probs) = requests.tokens[requests.ranks], np.empty(
            (2, len(request_indices))
        )
        loo_probs[request_indices], probs[request_indices] = response_probs
        keys, weights, bit_indices, suffix_bits, roots = [], [], [], [], None
        for contexts, states, parent_indices, amounts in batched(
            batches.unpack(branches["block"][0].as_py()), 4
        ):
            tokens = tokens[parent_indices]
            loo_probs = loo_probs[parent_indices]
            probs = probs[parent_indices]
            roots = contexts[states] if roots is None else roots[parent_indices]
            total = np.bincount(states, amounts)
            gains = _compute_log_likelihood_gains(states, amounts, loo_probs, total)
            passed = gains.max(0) >= min_divergence
            prior = np.where(
                passed, PRIOR_RATIOS[gains.argmax(0)] * total + 1, _UNRETAINED
            )
            retained, pseudo_counts, denominator = (
                passed[states],
                prior[states] * probs,
                (total + prior)[states],
            )
            keys += [
                contexts[passed],
                _hash_pairs(contexts[states[retained]], tokens[retained]),
            ]
            weights += [
                (prior / (total + prior))[passed],
                1 + amounts[retained] / pseudo_counts[retained],
            ]
            suffix_bits = [
                *(bits[parent_indices] for bits in suffix_bits),
                _get_bitmap_indices(roots, contexts[states]),
            ]
            bit_indices += [bits[retained] for bits in suffix_bits]
            loo_probs = (amounts - 1 + prior[states] * loo_probs) / (denominator - 1)
            probs = (amounts + pseudo_counts) / denominator

        bit_indices = np.concatenate(bit_indices)
        start_byte = int(bit_indices.min()) // 8 if len(bit_indices) else 0
        marks = np.zeros(bit_indices.max(initial=0) + 1 - 8 * start_byte, bool)
        marks[bit_indices - 8 * start_byte] = True
        order, keys = batches.stable_sort_with_indices(np.concatenate(keys))
        run_starts = batches.find_run_boundaries(keys)[:-1]
        return {
            "part": branches["part"],
            "block": [
                batches.pack(
                    keys[run_starts],
                    np.log10(np.concatenate(weights)[order[run_starts]]),
                )
            ],
            "marks_start": [start_byte],
            "marks": [np.packbits(marks, bitorder="little").tobytes()],
        }

    return map_pairs(
        candidates,
        trunk_probs,
        int(parts[-1]),
        fit_partition,
        f"{PACKED_SCHEMA}, marks_start long, marks binary",
    )


def _sum_by_state(
    counts: DataFrame, stats_fn: Callable[[Counts], np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Sum the per-state statistics returned by ``stats_fn`` over all shards."""

    def sum_partition(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        blocks = (
            Counts.unpack(block.as_py())
            for batch in record_batches
            for block in batch["block"]
        )
        sums = sum(map(stats_fn, blocks), np.zeros(shape)).ravel()
        yield {"cell": np.flatnonzero(sums), "amount": sums[sums != 0]}

    cells = (
        map_batches(counts, sum_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in cells.columns), math.prod(shape)
    ).reshape(shape)


def _score_block(
    tree: TrunkTree, counts: Counts, request: Counts
) -> tuple[np.ndarray, ...]:
    """Return ``n_tokens, n_known, base_score, score`` per document. ``request.amounts`` holds document indices."""
    bounds = batches.find_run_boundaries(request.entries)
    local_ranks = request.ranks
    states = request.states[bounds[:-1]]
    ranks = counts.ranks_of(request.tokens)
    base_score = np.log10(tree.probability(counts, ranks, np.zeros_like(ranks)))
    score = np.repeat(
        np.log10(tree.probability(counts, ranks[local_ranks[bounds[:-1]]], states)),
        np.diff(bounds),
    )
    n_known, base_score, score = (
        np.bincount(request.amounts, values)
        for values in ((ranks >= 0)[local_ranks], base_score[local_ranks], score)
    )
    return np.bincount(request.amounts), n_known.astype(np.int64), base_score, score


def _score_windows(
    tree: TrunkTree, index: batches.HashIndex, weights: np.ndarray, block: bytes
) -> tuple[np.ndarray, ...]:
    """Return the branches' contribution to the :func:`_score_block` sums. ``weights`` is aligned with ``index``."""
    windows, states, doc_codes = _unpack_windows(tree, block)
    keys = tree.keys[states]
    token_scores = np.zeros(len(states))
    for oldest_tokens in windows[1:]:
        positions = np.flatnonzero(oldest_tokens != 0)
        keys[positions] = batches.mix64(keys[positions]) + oldest_tokens[positions]
        context_matches, weight_indices = index.find(keys[positions])
        positions = positions[context_matches]
        token_scores[positions] += weights[weight_indices]
        pair_matches, weight_indices = index.find(
            _hash_pairs(keys[positions], windows[0][positions])
        )
        token_scores[positions[pair_matches]] += weights[weight_indices]
    score = np.bincount(doc_codes, token_scores)
    return *np.zeros((2, len(score)), np.int64), np.zeros(len(score)), score


def _hash_pairs(contexts: np.ndarray, next_tokens: np.ndarray) -> np.ndarray:
    return batches.mix64(batches.mix64(contexts) + next_tokens)


def _get_bitmap_indices(roots: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return ((roots >> _MARK_SHIFT) ^ (keys & _MARK_SPREAD - 1)).astype(np.int32)


def _find_longest_candidate_contexts(
    marks: np.ndarray,
    tokens: np.ndarray,
    positions: np.ndarray,
    roots: np.ndarray,
    lengths: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the length of each position's longest possibly retained context, or 0. ``lengths`` are root lengths."""
    max_lengths = np.zeros(len(positions), np.int32)
    active = np.arange(len(positions))
    keys = roots
    while len(active):
        bit_indices = _get_bitmap_indices(roots[active], keys)
        hits = np.flatnonzero(
            marks.take(bit_indices >> 3) >> (bit_indices & 7) & 1 == 1
        )
        active = active[hits]
        keys = keys[hits]
        lengths = lengths[hits]
        max_lengths[active], context_starts = lengths, positions[active] - lengths
        extendable = np.flatnonzero(
            (lengths < depth) & (tokens[context_starts] != _END)
        )
        active = active[extendable]
        lengths = lengths[extendable] + 1
        keys = batches.mix64(keys[extendable]) + tokens[context_starts[extendable] - 1]
    return max_lengths


def _pack_windows(
    walk: Walk,
    positions: np.ndarray,
    lengths: np.ndarray,
    depth: int,
    *extra_arrays: np.ndarray,
) -> bytes:
    """Serialize the token at each position and the tokens before its trunk state, most recent first, zero-padded.

    Common tokens are dictionary-encoded as :attr:`Walk.codes`, so a block stores hashes only for rare tokens.
    ``lengths`` gives the length of each context, which is at most ``depth``.
    """
    states = walk.states[positions]
    steps = np.arange(depth + 1)[:, None]
    trunk_depths = walk.tree.depth.take(states)
    source_positions = positions - trunk_depths - steps
    source_positions[0] = positions
    windows = walk.codes.take(source_positions, mode="wrap")
    windows *= steps <= lengths - trunk_depths
    rare_codes, rare_hashes = pd.factorize(
        walk.tokens[source_positions.take(np.flatnonzero(windows == 1))]
    )
    # Hashes are stored in order of first occurrence, so only repeats need an explicit index.
    back_refs = (rare_codes + 1) * (
        np.diff(np.maximum.accumulate(rare_codes), prepend=-1) == 0
    )
    return batches.pack(
        rare_hashes.view(np.uint8),
        windows.ravel(),
        *map(_downcast_ints, (back_refs, states, *extra_arrays)),
    )


def _unpack_windows(tree: TrunkTree, block: bytes) -> tuple[np.ndarray, ...]:
    rare_hashes, codes, back_refs, states, *extra_arrays = batches.unpack(block)
    windows = tree.keys.take(codes - 1, mode="clip")
    is_first = back_refs == 0
    windows[np.flatnonzero(codes == 1)] = rare_hashes.view(np.uint64)[
        is_first.cumsum() * is_first + back_refs - 1
    ]
    return windows.reshape(-1, len(states)), states, *extra_arrays


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens of all texts and the token count of each text."""
    hashes, bounds = batches.hash_text_words(texts)
    return np.insert(hashes, bounds[1:], _END), np.diff(bounds) + 1


def _entries(tokens: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and the :class:`Counts` entry for each (token, state) pair."""
    ranks, distinct = batches.factorize_sorted(tokens)
    return distinct, ranks << 32 | states


def _argsort_entries(entries: np.ndarray) -> np.ndarray:
    states = entries & 0xFFFFFFFF
    return batches.stable_sort_with_indices(
        entries >> 32 << int(states.max(initial=0)).bit_length() | states
    )[0]


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dense rank of each pair, followed by the two components of the sorted distinct pairs."""
    bits = int(second.max(initial=0)).bit_length()
    ranks, distinct = batches.factorize_sorted(first << bits | second)
    return ranks, distinct >> bits, distinct & (1 << bits) - 1


def _extend_contexts(
    tokens: np.ndarray,
    positions: np.ndarray,
    depth: int,
    visit: Callable[..., np.ndarray],
) -> None:
    """Extend contexts one token at a time, continuing with the indices ``visit(positions, keys, parents)`` returns."""
    parents = np.zeros(len(positions), np.uint64)
    for length in range(1, depth + 1):
        oldest_tokens = tokens[positions - length]
        keys = batches.mix64(parents) + oldest_tokens if length > 1 else oldest_tokens
        active = visit(positions, keys, parents)
        active = active[oldest_tokens[active] != _END]
        positions = positions[active]
        parents = keys[active]


def _partition_entries(
    tokens: np.ndarray, entries: np.ndarray, salts: np.ndarray, parts: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each task with its indices into the sorted ``entries``. ``salts`` spread a shard across its tasks."""
    ranks = batches.hash_to_shard(tokens, len(parts) - 1).searchsorted(
        np.arange(len(parts))
    )
    bounds = entries.searchsorted(ranks << 32)
    for shard in np.flatnonzero(np.diff(bounds)):
        (start, stop), (first_task, end_task) = (
            bounds[shard : shard + 2],
            parts[shard : shard + 2].tolist(),
        )
        if end_task - first_task == 1:
            yield first_task, np.arange(start, stop)
        else:
            yield from _group_by_task(
                first_task
                + salts[start:stop].astype(np.int64) % (end_task - first_task),
                np.arange(start, stop),
            )


def _partition_by_root(
    positions: np.ndarray, roots: np.ndarray, num_tasks: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition ``positions`` by branch root, yielding each task with its positions."""
    return _group_by_task(batches.hash_to_shard(roots, num_tasks), positions)


def _group_by_task(
    task_ids: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    task_ids = _downcast_ints(task_ids)
    order = np.argsort(task_ids, kind="stable")
    bounds = batches.find_run_boundaries(task_ids[order])
    for start, stop in zip(bounds, bounds[1:]):
        yield int(task_ids[order[start]]), positions[order[start:stop]]


def _split_into_waves(num_tasks: int, count: int) -> list[range]:
    """Split the tasks into at most ``count`` contiguous ranges."""
    wave_size = compute_num_partitions(num_tasks, count)
    return [
        range(start, min(start + wave_size, num_tasks))
        for start in range(0, num_tasks, wave_size)
    ]


def _get_wave_shards(wave: range, parts: np.ndarray) -> range:
    """Return the shards handled by the tasks in ``wave``."""
    first, last = (parts.searchsorted([wave[0], wave[-1]], side="right") - 1).tolist()
    return range(first, last + 1)


def _find_indices_in_shards(
    hashes: np.ndarray, num_shards: int, shard_range: range
) -> np.ndarray:
    """Return the indices of the hashes that :func:`batches.hash_to_shard` assigns to a shard in ``shard_range``."""
    low, high = (
        -(-(shard << 32) // num_shards) << 32
        for shard in (shard_range.start, shard_range.stop)
    )
    return np.flatnonzero((hashes >= low) & (hashes <= high - 1))


def _search_sorted_exact(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def _downcast_ints(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-int(values.max(initial=0)) - 1))
