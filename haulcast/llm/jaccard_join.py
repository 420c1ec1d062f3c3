"""Exact Jaccard similarity self-join over the word shingles of distinct texts.

Texts that share a prefix signature are candidates. Candidate pairs are never materialized, as a
cluster of near duplicates has far too many. Instead, texts are grouped by neighbourhood into blocks
of bounded size. Two blocks that share a signature form a tile, which one task verifies as a matrix.

Connected components take two passes. The first links each neighbourhood via a tree of its blocks.
The second verifies only tiles that could merge two components, so large clusters take linear work.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import Columns, map_text_groups, with_text_fields
from haulcast.llm.counting import count_keys, get_most_frequent_keys
from haulcast.llm.scratch import ScratchTables
from haulcast.llm.shingles import CLASS_COUNTS, PrefixSigner, Similarity
from haulcast.operators.graphs import connected_components
from haulcast.operators.hot_keys import skew_join

BLOCK_SHINGLES = 1 << 17
FREQUENT_SHINGLES = 1 << 20

# Fixed overhead added to each text's shingle count, which also bounds the texts per block.
_TEXT_WEIGHT = 256
_TREE_FANOUT = 16


class JaccardJoin:
    """Signature index over materialized ``texts`` with a unique long ``node`` and a ``text``.

    ``sizes`` holds each node's ``n_shingles``. Results are valid for the lifetime of ``scratch``.
    ``max_block_shingles`` and ``max_frequent_shingles`` affect only performance, never the result.
    """

    def __init__(
        self,
        texts: DataFrame,
        similarity: Similarity,
        scratch: ScratchTables,
        max_block_shingles: int = BLOCK_SHINGLES,
        max_frequent_shingles: int = FREQUENT_SHINGLES,
    ) -> None:
        self._similarity = similarity
        self._scratch = scratch
        self._block_shingles = max_block_shingles
        texts = texts.select("node", "text")
        signatures = scratch.store(self._signed(texts, max_frequent_shingles))
        self.sizes = signatures.select("node", "n_shingles")

        postings = signatures.select(
            "node", "n_shingles", F.explode("signatures").alias("signature")
        )
        shared = (
            postings.groupBy("signature")
            .count()
            .filter(F.col("count") > 1)
            .drop("count")
        )
        postings = scratch.store(skew_join(postings, shared, ["signature"]))
        self._postings = scratch.store(self._with_like_sized_holder(postings))
        candidates = self._postings.groupBy("node").agg(
            F.min("first_node").alias("neighbourhood"),
            (F.min("n_shingles") + _TEXT_WEIGHT).alias("weight"),
        )
        self._candidates = scratch.store(candidates.join(texts, "node"))

    def pairs(self) -> DataFrame:
        """Return each similar pair once, as ``node``, a smaller ``target`` and ``similarity``."""
        singletons = self._candidates.withColumn("component", F.col("node"))
        return self._verify(
            self._tiles_between_components(singletons), spanning=False
        ).distinct()

    def components(self) -> DataFrame:
        """Map each non-root ``node`` to its ``component``, whose root and id is its lowest node."""
        initial = self._connect(
            self._verify(self._neighbourhood_tiles(), spanning=True)
        )
        labelled = self._candidates.drop("text").join(initial, "node", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        cross_edges = self._verify(
            self._tiles_between_components(labelled), spanning=True
        )
        return self._connect(cross_edges.select("node", "target").union(initial))

    def _signed(self, texts: DataFrame, max_frequent_shingles: int) -> DataFrame:
        similarity = self._similarity
        counts = count_keys(
            texts,
            lambda batch: np.concatenate(similarity.shingle_sets(batch)),
            min_per_tally=2,
        )
        frequent = self._scratch.store(counts.filter(F.col("count") >= CLASS_COUNTS[0]))
        signer = PrefixSigner(
            similarity, *get_most_frequent_keys(frequent, max_frequent_shingles)
        )

        def compute_signatures(batch: list[bytes]) -> Columns:
            sets = similarity.shingle_sets(batch)
            return list(map(len, sets)), list(map(signer.signatures, sets))

        return with_text_fields(
            texts, "n_shingles long, signatures array<long>", compute_signatures
        ).drop("text")

    def _with_like_sized_holder(self, postings: DataFrame) -> DataFrame:
        """Keep postings whose signature is shared by similar-sized texts; add their lowest node.

        Size bands are wide enough that similar texts always fall in the same or adjacent bands.
        """
        band = F.floor(F.log(100.1 / self._similarity.percent, "n_shingles")).alias(
            "band"
        )
        adjacent_bands = F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))
        band_stats = (
            postings.groupBy("signature", band)
            .agg(F.count("*").alias("holders"), F.min("node").alias("node"))
            .withColumn("band", adjacent_bands)
            .groupBy("signature", "band")
            .agg(F.sum("holders").alias("holders"), F.min("node").alias("first_node"))
        )
        shared_bands = band_stats.filter(F.col("holders") > 1).drop("holders")
        return skew_join(
            postings.select("*", band), shared_bands, ["signature", "band"]
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each ``unit`` into ``n_parts`` block-sized ``part``s."""
        n_parts = F.ceil(F.sum("weight") / self._block_shingles).alias("n_parts")
        with_n_parts = skew_join(
            members, members.groupBy("unit").agg(n_parts), ["unit"]
        )
        return with_n_parts.withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))

    def _neighbourhood_tiles(self) -> DataFrame:
        """Assign nodes to ``tile``s that pair each block of a neighbourhood with its parent."""
        members = self._candidates.select(
            "node", "weight", F.col("neighbourhood").alias("unit")
        )
        first_child = F.col("part") * _TREE_FANOUT + 1
        last_child = F.least(first_child + _TREE_FANOUT, F.col("n_parts")) - 1
        children = F.when(
            first_child <= last_child, F.sequence(first_child, last_child)
        )
        parts = F.explode(F.array_prepend(children.otherwise(F.array()), F.col("part")))
        assignments = self._in_blocks(members).select(
            "node", "unit", parts.alias("part")
        )
        return assignments.select("node", F.xxhash64("unit", "part").alias("tile"))

    def _tiles_between_components(self, labelled: DataFrame) -> DataFrame:
        """Assign nodes to ``tile``s that cover every cross-component candidate pair."""
        node_blocks = self._scratch.store(self._placed(labelled))
        block_postings = (
            self._postings.join(node_blocks, "node")
            .groupBy("signature", "block", "large_group")
            .agg(
                F.bit_or("bit").alias("bits"),
                *[
                    F.min(name).alias(f"least_{name}")
                    for name in ("n_shingles", "component")
                ],
                *[
                    F.max(name).alias(f"most_{name}")
                    for name in ("n_shingles", "component")
                ],
            )
        )
        tile_blocks = self._block_pairs(self._scratch.store(block_postings))
        in_mask = F.col("bit").bitwiseAND(F.col("bits")) != 0
        return (
            skew_join(node_blocks, tile_blocks, ["block"])
            .filter(in_mask)
            .select("node", "tile")
        )

    def _placed(self, labelled: DataFrame) -> DataFrame:
        """Assign each node a ``block`` and one of 64 ``bit``s, so tiles can select by bitmask.

        A component larger than one block is marked as a ``large_group`` and gets dedicated blocks.
        """
        totals = labelled.groupBy("component").agg(F.sum("weight").alias("total"))
        large = F.when(
            F.col("total") > self._block_shingles, F.struct("total", "component")
        )
        members = skew_join(labelled, totals, ["component"]).withColumn(
            "large_group", large
        )
        unit = F.when(large.isNull(), F.col("neighbourhood")).otherwise(
            F.bitwise_not("component")
        )
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("node"), F.lit(64))
        )
        block = F.struct("unit", "part")
        return self._in_blocks(members.withColumn("unit", unit)).select(
            "node", "component", "large_group", block.alias("block"), bit.alias("bit")
        )

    def _block_pairs(self, block_postings: DataFrame) -> DataFrame:
        """Return each ``tile``'s one or two ``block``s, with a ``bits`` mask of the nodes needed.

        A signature's largest group is on only one side of the join, so it is never self-joined.
        """
        largest = block_postings.groupBy("signature").agg(
            F.max("large_group").alias("largest")
        )
        with_largest = skew_join(block_postings, largest, ["signature"])
        in_largest = F.coalesce(F.col("large_group") == F.col("largest"), F.lit(False))
        left_df = with_largest.filter(~in_largest).select(
            "signature", F.struct("*").alias("one")
        )
        right_df = block_postings.select("signature", F.struct("*").alias("other"))
        left, right = F.col("one"), F.col("other")
        is_canonical = (left.block <= right.block) | (right.large_group == left.largest)
        is_cross_component = (left.least_component != right.most_component) | (
            left.most_component != right.least_component
        )
        tiles = (
            skew_join(left_df, right_df, ["signature"])
            .filter(
                is_canonical
                & is_cross_component
                & self._large_enough(left, right)
                & self._large_enough(right, left)
            )
            .groupBy(F.array(left.block, right.block).alias("block"))
            .agg(F.array(F.bit_or(left.bits), F.bit_or(right.bits)).alias("bits"))
        )
        tile = F.xxhash64(F.sort_array("block")).alias("tile")
        return tiles.select(
            tile, F.inline(F.array_distinct(F.arrays_zip("block", "bits")))
        )

    def _large_enough(self, posting: Column, other: Column) -> Column:
        return (
            100 * posting.most_n_shingles
            >= self._similarity.percent * other.least_n_shingles
        )

    def _verify(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Return each tile's edges. If ``spanning``, link nodes only to their component minimum."""
        similarity = self._similarity

        def verify_tiles(groups: list[list[tuple]]) -> Iterator[tuple]:
            texts = {node: text for group in groups for text, node in group}
            sets = dict(zip(texts, similarity.shingle_sets(list(texts.values()))))
            for group in groups:
                nodes = sorted({node for _, node in group})
                if len(nodes) > 1:
                    yield from _find_similarity_edges(
                        nodes, [sets[node] for node in nodes], similarity, spanning
                    )

        members = skew_join(tiles, self._candidates.select("node", "text"), ["node"])
        schema = "node long, target long, similarity double"
        return map_text_groups(members, "tile", schema, verify_tiles, also=["node"])

    def _connect(self, pairs: DataFrame) -> DataFrame:
        edges = self._scratch.store(
            pairs.select(F.lit(0).alias("graph"), "node", "target")
        )
        return connected_components(edges).drop("graph")


def _find_similarity_edges(
    nodes: list[int],
    shingle_sets: list[np.ndarray],
    similarity: Similarity,
    spanning: bool,
) -> Iterator[tuple]:
    overlaps = similarity.overlaps(shingle_sets)
    if spanning:
        unvisited = overlaps.any(axis=0)
        while unvisited.any():
            component = [unvisited.argmax()]
            unvisited[component] = False
            for member in component:
                neighbours = np.flatnonzero(unvisited & (overlaps[member] > 0))
                unvisited[neighbours] = False
                component += neighbours.tolist()
            yield from (
                (nodes[member], nodes[component[0]], None) for member in component[1:]
            )
    else:
        for i, j in zip(*np.nonzero(np.tril(overlaps))):
            union_size = len(shingle_sets[i]) + len(shingle_sets[j]) - overlaps[i, j]
            yield nodes[i], nodes[j], overlaps[i, j] / union_size
