"""Pipeline stages: functions of ``(spark, docs, data_dir)`` that apply an operator's results.

``data_dir`` holds the auxiliary tables. Every stage except ``tokenize`` returns its input columns.
Null texts stay null, and ``n_chars`` is recomputed whenever a text changes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import bpe
from haulcast.llm.corpus import BPE_FILE, read_table, tokenizer_path
from haulcast.llm.decontamination import find_leaks
from haulcast.llm.near_duplicates import drop_near_duplicates
from haulcast.llm.scratch import ScratchTables, materialize
from haulcast.llm.secret_scan import find_secrets
from haulcast.llm.toxicity import classify_toxicity

MAX_LEAKED_PERCENT = 50

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a toxicity classifier trained on the ``labels`` table."""
    classified = classify_toxicity(
        _wrap_documents(docs, "doc_id", "lang"), read_table(spark, data_dir, "labels")
    )
    return classified.filter(~F.col("rejected")).select("doc.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Clusters are built from pairs with at least 80% Jaccard similarity over five-word shingles.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop mostly contaminated documents."""
    scanned = find_leaks(
        _wrap_documents(docs), read_table(spark, data_dir, "benchmark")
    )
    within_leak_limit = 100 * F.col("n_hit") <= MAX_LEAKED_PERCENT * F.col("n_words")
    return _unwrap_with_text(scanned.filter(within_leak_limit), F.col("clean_text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a redaction marker. No documents are dropped."""
    return _unwrap_with_text(
        find_secrets(_wrap_documents(docs)), F.col("redacted_text")
    )


def tokenize(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    Existing columns with these names are replaced.
    """
    codec = bpe.BytePairCodec.from_file(tokenizer_path(BPE_FILE, tokenizer_dir))
    wrapped = _wrap_documents(docs.drop("token_ids", "n_tokens", "round_trips"))
    return bpe.encode(wrapped, codec, round_trip=True).select(
        "doc.*",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded_text") == F.coalesce("doc.text", F.lit(""))).alias(
            "round_trips"
        ),
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each output for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    *upstream_stages, (_, final_stage) = stages
    with ScratchTables() as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))


def _wrap_documents(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in ``doc`` to avoid column collisions."""
    return docs.select("text", *input_cols, F.struct("*").alias("doc"))


def _unwrap_with_text(wrapped: DataFrame, new_text: Column) -> DataFrame:
    updated_doc = F.col("doc").withField("text", new_text)
    if "n_chars" in wrapped.schema["doc"].dataType.names:
        updated_doc = updated_doc.withField("n_chars", F.length(new_text))
    doc = F.when(new_text != F.col("text"), updated_doc).otherwise(F.col("doc"))
    return wrapped.select(F.inline(F.array(doc)))
