"""Train a toxicity classifier on labelled texts and reject texts using per-language thresholds.

The classifier is fitted on a bounded sample of the labelled texts. Every text is scored in full
without a shuffle, and thresholds are calibrated on all labels. A score depends only on the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.frames import create_dataframe
from haulcast.llm.batches import utf8_bytes, with_text_fields
from haulcast.llm.scratch import ScratchTables, materialize
from haulcast.llm.text_cnn import TextCnn
from haulcast.operators.hot_keys import skew_join

SAMPLE_TEXTS, SAMPLE_BYTES = 8_000, 24 << 20
DEFAULT_THRESHOLD = 0.3

_THRESHOLD_STEPS = 100


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> TextCnn:
    """Fit the classifier using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Whole labelled texts are sampled in id hash order, up to ``sample_texts`` texts and
    ``sample_bytes`` bytes in total. Null labels and ids are ignored, an id with conflicting labels
    is treated as toxic, and texts are deduplicated by id.
    """
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        _clean_labels(labels).orderBy(id_hash, "doc_id").limit(sample_texts)
    )
    with ScratchTables() as scratch:
        # The limit above bounds both broadcasts and the rows collected to the driver.
        texts = docs.select("doc_id", utf8_bytes()).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = scratch.store(
            texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        )
        sizes = texts.select(id_hash, "doc_id", F.length("text")).collect()
        remaining_bytes, selected_ids = sample_bytes, []
        for _, doc_id, size in sorted(sizes):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_ids.append((doc_id,))
        selected_ids_df = create_dataframe(
            docs.sparkSession, selected_ids, texts.select("doc_id").schema
        )
        sample = texts.join(F.broadcast(selected_ids_df), "doc_id").collect()
    sample.sort(key=lambda row: row.doc_id)
    model = TextCnn()
    model.fit([bytes(row.text) for row in sample], [row.toxic for row in sample])
    return model


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add ``score``, the probability that each text is toxic. A null text is treated as empty."""
    return with_text_fields(docs, "score double", lambda texts: [model.scores(texts)])


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_labels: int = 20,
) -> DataFrame:
    """Return the ``threshold`` on ``score`` that maximises F1 over all labels of each ``lang``.

    Thresholds are searched in steps of 0.01, with ties going to the one nearest ``default``. Null
    languages and those with fewer than ``min_labels`` texts in either class are omitted.
    """
    step = F.col("step")
    is_toxic = F.col("toxic") == 1
    labelled = skew_join(
        scored.select("doc_id", "lang", "score"), _clean_labels(labels), ["doc_id"]
    )
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.count_if(is_toxic).alias("n_toxic"), F.count_if(~is_toxic).alias("n_clean")
    )

    def sum_rejected(count_col: str) -> Column:
        return F.sum(F.when(F.col("bin") >= step, F.col(count_col)).otherwise(0))

    true_positives = sum_rejected("n_toxic")
    total_toxic = F.sum("n_toxic")
    candidates = (
        histogram.withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", (step / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(
                2 * true_positives,
                true_positives + sum_rejected("n_clean") + total_toxic,
            ).alias("f1"),
            F.least(total_toxic, F.sum("n_clean")).alias("labels"),
        )
        .filter(F.col("lang").isNotNull() & (F.col("labels") >= min_labels))
    )
    ranking_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    return materialize(
        candidates.groupBy("lang").agg(
            F.max_by("threshold", ranking_key).alias("threshold")
        )
    )


def apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add each row's language ``threshold`` (``default`` if missing) and a ``rejected`` flag."""
    wrapped = scored.drop("threshold", "rejected").select(
        "lang", F.struct("*").alias("row")
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return skew_join(wrapped, thresholds, ["lang"], "left").select(
        "row.*",
        threshold.alias("threshold"),
        (F.col("row.score") >= threshold).alias("rejected"),
    )


def classify_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit, score and calibrate, returning ``docs`` with ``score``, ``threshold`` and ``rejected``.

    If there are no usable labels, every score is 0 and nothing is rejected.
    """
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return apply_thresholds(scored, calibrate_thresholds(scored, labels))


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
