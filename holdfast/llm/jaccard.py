"""Exact Jaccard similarity join on word shingles, using T-occurrence search over a partitioned inverted index.

1. Collapse exact duplicates into one representative.
2. Prune representatives that share too few shingles with the rest of the corpus to have a match.
3. Index the remaining shingle sets in blocks of bounded size, co-locating similar sets.
4. Route each query only to the blocks that hold one of its shortest posting lists, and find matches with DivideSkip.

Connected components only need one edge into each other component. A first pass therefore finds one match per document
in nearby blocks, and the exact pass only searches for edges between the resulting groups. A very large cluster of near
duplicates then costs about one search per member instead of one comparison per pair.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log2,
    md5,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from holdfast.llm.components import connected_components
from holdfast.llm.divide_skip import InvertedIndex, divide_skip
from holdfast.llm.frames import (
    WORD_PATTERN,
    Columns,
    map_pairs,
    deduplicate_by_key,
    compute_num_partitions,
    materialize,
)
from holdfast.llm.shingles import count_shared_shingles, build_shingle_sets
from holdfast.operators.skew import broadcast_if_small, join_group_values

SHINGLES_PER_BLOCK = 1 << 18
QUERIES_PER_TASK = 400
NUM_ANCHORS = 3


@dataclass(frozen=True)
class JaccardIndex:
    """A corpus indexed for the Jaccard similarity join.

    Two documents match if their shingle sets have a Jaccard similarity of at least ``threshold``. A text that is null
    or has no words has an empty set and matches nothing, not even other empty sets. Rows with a null id are dropped,
    and the rest are deduplicated by id.
    """

    threshold: Fraction
    block_shingles: int
    blocks: int
    set_count: int
    #: ``representative, n_shingles, n_copies``: the smallest id for each text, and its number of exact duplicates.
    classes: DataFrame
    #: ``doc_id, representative``: maps each exact duplicate to its representative.
    copies: DataFrame
    #: ``doc_id, shingles``: the shingle sets of the representatives that may have a match.
    sets: DataFrame
    #: ``doc_id, size, block, home``: the home block that indexes each set, and other blocks that may hold similar sets.
    places: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.75,
        block_shingles: int = SHINGLES_PER_BLOCK,
    ) -> Self:
        """Index the ``width``-word shingles of ``docs``. ``block_shingles`` affects task size but not the results."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be at least 1, and the threshold above 0 and at most 1"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        docs = deduplicate_by_key(docs, "text")
        digest = when(col("text").rlike(WORD_PATTERN), unhex(md5("text")))
        hashed = materialize(
            docs.select(
                "doc_id", digest.alias("md5"), octet_length("text").alias("bytes")
            )
        )
        num_rows, total_bytes = hashed.agg(count("*"), F.sum("bytes")).first()
        duplicates = materialize(_find_exact_duplicates(hashed, num_rows))
        duplicate_ids = broadcast_if_small(
            duplicates.select("doc_id"), duplicates.count()
        )
        shingle_counts = materialize(
            count_shared_shingles(
                docs.join(duplicate_ids, "doc_id", "left_anti"), width, total_bytes or 0
            )
        )

        duplicate_counts = duplicates.groupBy(
            col("representative").alias("doc_id")
        ).agg(count("*").alias("n_copies"))
        representatives = (
            hashed.join(duplicate_ids, "doc_id", "left_anti")
            .join(shingle_counts, "doc_id", "left")
            .join(duplicate_counts, "doc_id", "left")
            .select(col("doc_id").alias("representative"), "n_shingles", "n_copies")
            .fillna(0)
        )
        eligible = shingle_counts.filter(
            col("n_shared") >= _min_overlap(col("n_shingles"), ratio)
        )
        num_sets, num_shingles = eligible.agg(count("*"), F.sum("n_shingles")).first()
        candidates = docs.join(
            broadcast_if_small(eligible.select("doc_id"), num_sets),
            "doc_id",
            "left_semi",
        )
        sets = materialize(build_shingle_sets(candidates, width))
        num_blocks = compute_num_partitions(num_shingles or 0, block_shingles)
        assignments = _assign_blocks(sets, num_sets, num_blocks, block_shingles)
        return cls(
            ratio,
            block_shingles,
            num_blocks,
            num_sets,
            representatives,
            duplicates,
            sets,
            assignments,
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id, representative, n_shingles``, mapping each document to the smallest id with its text."""
        return self._per_document(self.classes).select(
            "doc_id", "representative", "n_shingles"
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id, other_id, jaccard`` for each matching pair of representatives, with the larger id first."""
        return self._links_between(self._homes().withColumn("rank", col("doc_id")))

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links``: the number of other documents each one matches, including exact duplicates."""
        pairs = materialize(self.pairs())
        symmetric_pairs = pairs.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (own, representative)"
        )
        num_matches = F.sum(col("n_copies") + 1).alias("others")
        match_counts = (
            symmetric_pairs.join(self.classes, "representative")
            .groupBy("own")
            .agg(num_matches)
        )
        counts = self.classes.join(
            match_counts.withColumnRenamed("own", "representative"),
            "representative",
            "left",
        )
        return self._per_document(counts).selectExpr(
            "doc_id", "n_copies + coalesce(others, 0) AS n_links"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, representative``, labelling each component by its smallest id."""
        home_blocks = self._homes()
        local_edges = self._search(
            home_blocks.withColumn("rank", lit(0)),
            self.places.withColumn("rank", lit(1)),
        )
        groups = connected_components(materialize(local_edges.drop("jaccard")))

        # Rank larger groups first, so members of a very large group are only search targets and never issue queries.
        sizes = materialize(
            groups.groupBy("component_id").agg(count("*").alias("members")),
            self.set_count,
        )
        with_sizes = join_group_values(
            groups, sizes, ["component_id"], "members", self.set_count
        )
        size_rank = 63 - floor(log2(coalesce("members", lit(1))))
        group_hash = shiftrightunsigned(xxhash64(coalesce("component_id", "doc_id")), 7)
        ranked = home_blocks.join(with_sizes, "doc_id", "left").withColumn(
            "rank", shiftleft(size_rank, 57) + group_hash
        )
        ranked = materialize(
            ranked.select(*home_blocks.columns, "rank"), self.set_count
        )
        cross_group_edges = materialize(self._links_between(ranked).drop("jaccard"))
        if not cross_group_edges.isEmpty():
            groups = connected_components(groups.union(cross_group_edges))

        labelled = self.classes.join(
            groups.withColumnRenamed("doc_id", "representative"),
            "representative",
            "left",
        )
        component_id = coalesce("component_id", "representative").alias("component_id")
        return self._per_document(labelled).select(
            "doc_id", "n_shingles", component_id, "representative"
        )

    def _per_document(self, representatives: DataFrame) -> DataFrame:
        """Expand each row to the representative and all its exact duplicates, salting large groups in the join."""
        representatives = materialize(representatives)
        duplicated = representatives.filter("n_copies > 0")
        duplicate_rows = join_group_values(
            self.copies, duplicated, ["representative"], "n_copies", duplicated.count()
        )
        return representatives.withColumn("doc_id", col("representative")).unionByName(
            duplicate_rows
        )

    def _homes(self) -> DataFrame:
        return self.places.filter("home").drop("home")

    def _links_between(self, ranked: DataFrame) -> DataFrame:
        """For each set, return one edge into every group of lower ``rank`` that contains a match."""
        ranks = broadcast_if_small(ranked, self.set_count)
        max_rows = self.blocks * self.block_shingles
        posting_stats = materialize(
            self.sets.join(ranks, "doc_id")
            .select("rank", explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                count("*").alias("length"),
                F.min("rank").alias("first"),
                F.max("rank").alias("last"),
            )
            .filter("first < last")
            .drop("last"),
            max_rows,
        )
        # Prefix filter: only posting lists that span groups matter, and a set needs at least `min_overlap` of them. Of
        # its lists that contain a lower rank, every match appears in one that is not among the `min_overlap - 1` longest.
        has_lower_rank = col("first") < col("rank")
        doc_window = Window.partitionBy("doc_id").orderBy(
            has_lower_rank.desc(), "length", "shingle"
        )
        full_window = doc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        min_overlap = _min_overlap(col("size"), self.threshold)
        postings = materialize(
            self.sets.select("doc_id", explode("shingles").alias("shingle"))
            .join(posting_stats, "shingle")
            .join(ranks, "doc_id")
            .withColumn("enough", count("*").over(full_window) >= min_overlap)
            .withColumn(
                "short",
                row_number().over(doc_window)
                <= count_if(has_lower_rank).over(full_window) - min_overlap + 1,
            )
            .filter("enough")
            .select("doc_id", "shingle", "block", "short"),
            max_rows,
        )
        shingle_blocks = postings.select("shingle", "block").distinct()
        routes = (
            postings.filter("short")
            .drop("block")
            .join(shingle_blocks, "shingle")
            .select("doc_id", "block")
            .distinct()
        )
        probes = materialize(routes.join(ranks.drop("block"), "doc_id"), max_rows)
        return self._search(
            ranked.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"),
            probes,
        )

    def _search(self, indexed: DataFrame, probes: DataFrame) -> DataFrame:
        """Run each probe against the sets indexed in its block, replicating hot blocks to spread the load."""
        load = greatest(
            F.sum("size") / (2 * self.block_shingles), count("*") / QUERIES_PER_TASK
        )
        replicas = probes.groupBy("block").agg(ceil(load).cast("int").alias("replicas"))
        replicas, num_probes = broadcast_if_small(replicas, self.blocks), probes.count()
        partition_id = (
            (col("replica") * self.blocks + col("block")).cast("int").alias("part")
        )

        def join_shingle_sets(
            df: DataFrame, num_rows: int, replica: Column
        ) -> DataFrame:
            joined = self.sets.join(broadcast_if_small(df, num_rows), "doc_id").join(
                replicas, "block"
            )
            return joined.withColumn("replica", replica).select(
                partition_id, "doc_id", "rank", "shingles"
            )

        return map_pairs(
            join_shingle_sets(
                indexed, self.set_count, explode(sequence(lit(0), col("replicas") - 1))
            ),
            join_shingle_sets(
                probes, num_probes, pmod(xxhash64("doc_id", "block"), col("replicas"))
            ),
            self.blocks + compute_num_partitions(num_probes, QUERIES_PER_TASK),
            partial(_search_block, threshold=self.threshold),
            "doc_id long, other_id long, jaccard double",
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns."""
    unique_docs = deduplicate_by_key(
        docs, "text", *(name for name in docs.columns if name not in ("doc_id", "text"))
    )
    components = JaccardIndex.build(unique_docs, width, threshold).components()
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    deduplicated = unique_docs.join(
        broadcast_if_small(duplicates, duplicates.count()), "doc_id", "left_anti"
    )
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of this size must share with any match."""
    return ceil(size.cast("long") * threshold.numerator / threshold.denominator)


def _find_exact_duplicates(hashed: DataFrame, num_rows: int) -> DataFrame:
    """Return ``doc_id, representative`` for documents that contain words and have the same text as a smaller id."""
    non_empty = hashed.filter("md5 IS NOT NULL")
    hash_groups = non_empty.groupBy("md5").agg(
        F.min("doc_id").alias("representative"), count("*").alias("n")
    )
    duplicate_groups = materialize(hash_groups.filter("n > 1"), num_rows)
    members = join_group_values(
        non_empty, duplicate_groups, ["md5"], "n", duplicate_groups.count()
    )
    return members.filter("doc_id != representative").select("doc_id", "representative")


def _assign_blocks(
    sets: DataFrame, num_sets: int, num_blocks: int, block_shingles: int
) -> DataFrame:
    """Assign each set a home block based on its minimum hash, or *anchor*, which near duplicates usually share.

    Skewed anchors are salted across several blocks. Each set also probes the first block of its own anchor, and the
    first block of any anchor among its next smallest hashes.
    """
    prefixes = sets.select(
        "doc_id",
        F.size("shingles").alias("size"),
        F.slice("shingles", 1, NUM_ANCHORS).alias("anchors"),
    )
    prefixes = prefixes.select(
        "doc_id", "size", posexplode("anchors").alias("order", "anchor")
    )
    num_salts = ceil(F.sum("size") / block_shingles).alias("spread")
    anchors = materialize(
        prefixes.filter("order = 0")
        .groupBy("anchor")
        .agg(num_salts, count("*").alias("n")),
        num_sets,
    )

    def build_assignment(salt: Column, is_home: bool) -> Column:
        block = pmod(xxhash64("anchor", salt.cast("long")), lit(num_blocks)).cast("int")
        return struct(block.alias("block"), lit(is_home).alias("home"))

    first = build_assignment(lit(0), False)
    home = build_assignment(pmod(xxhash64("doc_id"), col("spread")), True)
    return materialize(
        join_group_values(prefixes, anchors, ["anchor"], "n", num_sets)
        .select(
            "doc_id",
            "size",
            inline(when(col("order") == 0, array(first, home)).otherwise(array(first))),
        )
        .groupBy("doc_id", "size", "block")
        .agg(F.max("home").alias("home")),
        num_sets * (NUM_ANCHORS + 1),
    )


def _search_block(indexed: pa.Table, queries: pa.Table, threshold: Fraction) -> Columns:
    """For each query, return the first match within each rank below its own."""
    indexed = indexed.sort_by([("rank", "ascending"), ("doc_id", "ascending")])
    ids = indexed["doc_id"].to_numpy()
    ranks = indexed["rank"].to_numpy()
    sets = indexed["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    index = InvertedIndex(sets.flatten().to_numpy(), sizes)
    next_rank_start = np.searchsorted(ranks, ranks, side="right")
    numerator = threshold.numerator
    denominator = threshold.denominator

    edges = {"doc_id": [], "other_id": [], "jaccard": []}
    for doc_id, rank, query in zip(
        queries["doc_id"].to_numpy(), queries["rank"].to_numpy(), queries["shingles"]
    ):
        size = len(query)
        stop = int(np.searchsorted(ranks, rank))
        required_overlap = -(
            -(size + sizes[:stop]) * numerator // (numerator + denominator)
        )
        required_overlap[(required_overlap > sizes[:stop]) | (ids[:stop] == doc_id)] = (
            size + 1
        )
        min_overlap = int(required_overlap.min(initial=size + 1))
        start = 0
        posting_lists = index.of(query.values.to_numpy())
        required_overlap = required_overlap.tolist()
        while start < stop and (
            match := divide_skip(
                posting_lists, min_overlap, required_overlap, start, stop
            )
        ):
            match_idx, overlap = match
            edges["doc_id"].append(doc_id)
            edges["other_id"].append(ids[match_idx])
            edges["jaccard"].append(overlap / (size + sizes[match_idx] - overlap))
            start = int(next_rank_start[match_idx])
    return edges
