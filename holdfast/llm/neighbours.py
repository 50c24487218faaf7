"""Approximate nearest neighbour search by Euclidean distance, using sharded proximity graphs.

Input rows are ``vec_id, embedding``. Null, empty and all-zero vectors, vectors with null or non-finite values, and rows
with a null id are dropped. The rest are deduplicated by id. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from holdfast.llm.batches import offsets, lengths_to_run_ids, concat_ranges
from holdfast.llm.frames import (
    Columns,
    map_groups,
    map_pairs,
    deduplicate_by_key,
    compute_num_partitions,
    materialize,
)
from holdfast.llm.proximity_graph import BATCH_SIZE, beam_search, build_graph

SHARD_VECTORS = 4096
BLOCK_QUERIES = 16_384

_NODES = "shard int, dimensions int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"

# Maps a shard's points, its edges and a batch of query vectors to each query's reranking candidates, padded with -1.
type Proposer = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class GraphIndex:
    """A vector index with one proximity graph per hash-partitioned shard."""

    #: ``shard, dimensions, node, vec_ids, embedding, neighbours``. Duplicate vectors within a shard share one node.
    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 32,
        beam_width: int = 48,
        alpha: float = 1.2,
        shard_vectors: int = SHARD_VECTORS,
    ) -> Self:
        """Index all valid vectors. Sharding by a hash of the id spreads dense regions and duplicates evenly."""
        valid_df = _filter_valid_vectors(vectors)
        num_shards = compute_num_partitions(valid_df.count(), shard_vectors)
        sharded_df = valid_df.withColumns(
            {
                "shard": pmod(xxhash64("vec_id"), lit(num_shards)).cast("int"),
                "dimensions": size("embedding"),
                "draw": F.hash("vec_id"),
            }
        )

        def build_shard(shard: pa.Table) -> Columns:
            shard = shard.sort_by([("draw", "ascending"), ("vec_id", "ascending")])
            ids = shard["vec_id"].to_numpy()
            embeddings = _to_matrix(shard["embedding"])
            _, first_indices, inverse = np.unique(
                embeddings, axis=0, return_index=True, return_inverse=True
            )
            unique_rows, node_ids = np.unique(
                first_indices[inverse], return_inverse=True
            )
            edges = build_graph(
                _normalize_to_float32(embeddings[unique_rows], embeddings[unique_rows]),
                degree,
                beam_width,
                alpha,
            )
            return {
                "shard": shard["shard"].take(unique_rows),
                "dimensions": shard["dimensions"].take(unique_rows),
                "node": np.arange(len(unique_rows)),
                "vec_ids": _lists(
                    ids[np.lexsort([ids, node_ids])], np.bincount(node_ids)
                ),
                "embedding": shard["embedding"].take(unique_rows),
                "neighbours": _lists(edges[edges >= 0], (edges >= 0).sum(1)),
            }

        nodes = map_groups(
            sharded_df.repartitionById(num_shards, "shard"),
            ["shard", "dimensions"],
            build_shard,
            _NODES,
        )
        return cls(materialize(nodes), num_shards)

    def search(
        self, queries: DataFrame, k: int = 10, beam_width: int = 128
    ) -> DataFrame:
        """Beam search every shard and return ``query_id, rank, vec_id, score`` for each query's top ``k`` neighbours.

        ``score`` is the exact distance in double precision. A query's own id is excluded; ties go to the smaller id.
        """

        def propose(
            points: np.ndarray, edges: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            candidates, _ = beam_search(
                _normalize_to_float32(points, points),
                edges,
                _normalize_to_float32(query_vectors, points),
                max(beam_width, k + 1),
            )
            return candidates[:, : 2 * (k + 1)]

        return self._nearest(queries, k, propose)

    def search_exactly(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like :meth:`search`, but by brute force."""

        def propose(
            points: np.ndarray, _: np.ndarray, query_vectors: np.ndarray
        ) -> np.ndarray:
            return np.stack(
                [
                    np.argsort(np.square(points - query).sum(1))[: 2 * (k + 1)]
                    for query in query_vectors
                ]
            )

        return self._nearest(queries, k, propose)

    def recall(self, queries: DataFrame, k: int = 10, beam_width: int = 128) -> float:
        """Return the recall@k of :meth:`search` against exact search, or 1 if there are no true neighbours."""
        retrieved = self.search(queries, k, beam_width).select(
            "query_id", "vec_id", lit(1.0).alias("found")
        )
        ground_truth = self.search_exactly(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]

    def _nearest(self, queries: DataFrame, k: int, propose: Proposer) -> DataFrame:
        """Run each block of queries against every shard and merge the per-shard top ``k`` results."""
        queries = _filter_valid_vectors(queries)
        num_blocks = compute_num_partitions(queries.count(), BLOCK_QUERIES)
        block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        num_partitions = num_blocks * self.shards
        shard_results = map_pairs(
            self.nodes.withColumn(
                "part",
                explode(sequence("shard", lit(num_partitions - 1), lit(self.shards))),
            ),
            queries.withColumn(
                "part",
                explode(sequence(block * self.shards, (block + 1) * self.shards - 1)),
            ),
            num_partitions,
            partial(_search_shard, k=k, propose=propose),
            "query_id long, vec_id long, score double",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return shard_results.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    valid_df = vectors.filter(is_finite & exists(embedding, lambda value: value != 0))
    return deduplicate_by_key(
        valid_df.select("vec_id", embedding.alias("embedding")),
        "embedding",
        key="vec_id",
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, propose: Proposer
) -> Columns:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    query_dims = queries["embedding"].combine_chunks().value_lengths().to_numpy()
    node_dims = nodes["dimensions"].to_numpy()
    for dim in np.intersect1d(query_dims, node_dims):
        graph = nodes.filter(node_dims == dim).sort_by("node")
        matching_queries = queries.filter(query_dims == dim)
        points = _to_matrix(graph["embedding"])
        members = graph["vec_ids"].combine_chunks()
        neighbours = graph["neighbours"].combine_chunks()
        degrees = neighbours.value_lengths().to_numpy()
        edges = np.full((len(graph), degrees.max()), -1, np.int32)
        edges[np.arange(degrees.max()) < degrees[:, None]] = (
            neighbours.flatten().to_numpy()
        )
        for start in range(0, len(matching_queries), BATCH_SIZE):
            batch = matching_queries.slice(start, BATCH_SIZE)
            query_vectors = _to_matrix(batch["embedding"])
            candidates = propose(points, edges, query_vectors)
            results.append(
                _rerank_top_k(
                    batch["vec_id"].to_numpy(),
                    query_vectors,
                    candidates,
                    points,
                    members,
                    k,
                )
            )
    return dict(
        zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*results)))
    )


def _rerank_top_k(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    points: np.ndarray,
    members: pa.ListArray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rerank the candidate nodes by exact distance and keep each query's ``k`` nearest ids, excluding its own."""
    rows = np.nonzero(candidates >= 0)[0]
    nodes = candidates[candidates >= 0]
    scores = np.sqrt(np.square(points[nodes] - query_vectors[rows]).sum(1))
    # Among duplicate vectors, only the k + 1 smallest ids can reach the top k (one may be the query's own id).
    id_counts = np.minimum(members.value_lengths().to_numpy()[nodes], k + 1)
    ids = members.values.to_numpy()[
        concat_ranges(members.offsets.to_numpy()[nodes], id_counts)
    ]
    rows = rows[lengths_to_run_ids(id_counts)]
    scores = scores[lengths_to_run_ids(id_counts)]
    order = np.lexsort([ids, scores, rows])
    order = order[ids[order] != query_ids[rows[order]]]
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return query_ids[rows[order]], ids[order], scores[order]


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _normalize_to_float32(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Cast to float32 for graph traversal, centring and scaling by the shard's ``points`` to limit precision loss."""
    centre = np.median(points, axis=0)
    scale = np.median(np.abs(points - centre).max(1)) or 1.0
    return ((vectors - centre) / scale).clip(-1e15, 1e15).astype(np.float32)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)
