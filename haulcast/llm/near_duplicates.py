"""Find and remove near-duplicate documents by the Jaccard similarity of their word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. Null or blank texts match nothing, not
even each other. Exact duplicates are collapsed before the join, so a million copies cost the same
as one. Ids need not be unique, and null ids sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.llm.batches import text_digest
from haulcast.llm.jaccard_join import JaccardJoin
from haulcast.llm.scratch import ScratchTables, materialize
from haulcast.llm.shingles import Similarity
from haulcast.operators.hot_keys import skew_join


def find_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``group_size`` for each row.

    A group is a connected component of the similarity graph, identified by its smallest id.
    """
    with ScratchTables() as scratch:
        texts = scratch.store(_deduplicate_texts(docs.select("doc_id", "text")))
        join = JaccardJoin(texts, similarity, scratch)
        members = _with_components(
            texts.select("node", "digest", "doc_id", "copies"), join
        )
        groups = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id"), F.sum("copies").alias("group_size")
        )
        enriched = skew_join(members.join(join.sizes, "node"), groups, ["component"])
        by_text = materialize(
            enriched.select("digest", "n_shingles", "component_id", "group_size")
        )
    return skew_join(_select_digests(docs), by_text, ["digest"], "left").select(
        "doc_id",
        F.zeroifnull("n_shingles").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Each pair has a ``text_id``, a greater ``other_text_id`` and their ``similarity``. A text's id
    is the smallest ``doc_id`` among its exact duplicates. The mapping gives the ``doc_id`` and
    ``text_id`` of each non-blank row. The number of pairs is quadratic in the size of a
    near-duplicate group, which ``find_duplicate_groups`` avoids.
    """
    with ScratchTables() as scratch:
        texts = scratch.store(_deduplicate_texts(docs.select("doc_id", "text")))
        text_ids = materialize(
            texts.select("node", "digest", F.col("doc_id").alias("text_id"))
        )
        pairs = materialize(JaccardJoin(texts, similarity, scratch).pairs())
    for join_key in ("node", "target"):
        pairs = skew_join(
            pairs, text_ids.drop("digest").toDF(join_key, f"{join_key}_id"), [join_key]
        )
    pairs = pairs.select(
        F.least("node_id", "target_id").alias("text_id"),
        F.greatest("node_id", "target_id").alias("other_text_id"),
        "similarity",
    )
    return pairs, skew_join(_select_digests(docs), text_ids, ["digest"]).select(
        "doc_id", "text_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the full row with the smallest id in each group, breaking ties deterministically."""
    texts = materialize(_deduplicate_texts(docs))
    with ScratchTables() as scratch:
        ranked = texts.select(
            "node", F.struct(*_id_sort_keys(), "digest").alias("rank")
        )
        members = _with_components(ranked, JaccardJoin(texts, similarity, scratch))
        canonical = members.groupBy("component").agg(
            F.min_by("node", "rank").alias("node")
        )
        # Duplicates are far fewer, so Spark can often anti-join them without shuffling any text.
        duplicates = materialize(
            ranked.select("node").join(canonical, "node", "left_anti")
        )
    deduplicated = texts.join(duplicates, "node", "left_anti").select(
        "text", "others.*"
    )
    return docs.filter(~_has_words()).unionByName(deduplicated)


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Keep the lowest-id row per non-blank ``text``. Materialize it for stable ``node`` ids."""
    other_columns = F.struct("*").dropFields("text").alias("others")
    non_blank = docs.filter(_has_words()).select(
        text_digest(), "doc_id", "text", other_columns
    )
    sort_key = F.struct(*_id_sort_keys(), F.col("others").cast("string"))
    first_row = F.min_by(F.struct("doc_id", "text", "others"), sort_key).alias("first")
    texts = non_blank.groupBy("digest").agg(first_row, F.count("*").alias("copies"))
    node_id = F.monotonically_increasing_id().alias("node")
    return texts.select(node_id, "digest", "copies", "first.*")


def _with_components(nodes: DataFrame, join: JaccardJoin) -> DataFrame:
    labelled = nodes.join(join.components(), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _select_digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest())


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))


def _id_sort_keys() -> tuple[Column, Column]:
    return F.isnull("doc_id").alias("unnamed"), F.col("doc_id")
