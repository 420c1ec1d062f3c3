"""Jobs that run each corpus operator on a directory of tables and report one row per document.

Reports contain counts, verdicts and SHA-256 digests instead of text, so runs are cheap to compare.
Call the operators directly to get the texts, spans and ids.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import bpe, toxicity
from haulcast.llm.corpus import BPE_FILE, WORD_PIECE_FILE, read_table, tokenizer_path
from haulcast.llm.decontamination import find_leaks
from haulcast.llm.language_model import fit_language_model, score_texts
from haulcast.llm.near_duplicates import find_duplicate_groups
from haulcast.llm.quality import LINE_REJECTION_REASONS, clean_lines
from haulcast.llm.repeats import PASSAGE_WORDS, remove_repeats
from haulcast.llm.scratch import materialize
from haulcast.llm.secret_scan import find_secrets
from haulcast.llm.shingles import Similarity
from haulcast.llm.token_counts import count_tokens, load_word_pieces
from haulcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    classify_urls,
    mine_block_rules,
)

URL_LIST = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_LIST``, falling back to rules mined from its verdicts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labelled = apply_url_rules(pages, URL_LIST).withColumn(
        "blocked", F.col("verdict") == BLOCK
    )
    return classify_urls(pages, URL_LIST, mine_block_rules(labelled)).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line counts, and whether it is kept."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lost_words",
        *[f"n_{reason}_lines" for reason in LINE_REJECTION_REASONS],
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    Repeated passages of over 50 words are also reported, even if they are too short to be removed.
    """
    docs = read_table(spark, data_dir, "documents")
    return remove_repeats(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_passage_words",
        (F.col("n_passage_words") > 0).alias("has_repeated_passage"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with at least 90% similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_duplicate_groups(docs, Similarity(shingle_words=3, percent=90))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels.

    ``predicted`` uses the default threshold, while ``rejected`` uses the per-language threshold.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    return toxicity.apply_thresholds(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document. The digest covers only pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        _array_size(filter_by_kind("entropy")).alias("n_entropy"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = load_word_pieces(tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids (as little-endian 32-bit integers) and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    codec = bpe.BytePairCodec.from_file(tokenizer_path(BPE_FILE, tokenizer_dir))
    return bpe.encode(docs, codec, packed=True, round_trip=True).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def sql_definition(job_name: str) -> str:
    """Return the equivalent DuckDB query for a job that has a file in the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )


def _array_size(array: Column | str) -> Column:
    return F.size(array).cast("long")


def _in_fold(fold: int, of: int) -> Column:
    """Check if the CRC-32 of the id string, modulo ``of``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
