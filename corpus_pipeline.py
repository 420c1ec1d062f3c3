"""Training corpus pipeline: filter, deduplicate, clean and tokenize raw documents."""

from pyspark.sql import DataFrame, SparkSession

from haulcast.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_near_copies),
    ("decontamination", stages.cut_benchmark_leaks),
    ("secrets", stages.redact_secrets),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents in ``data_dir`` that pass all stages, with clean text and token IDs."""
    return stages.run_stages(spark, data_dir, STAGES)
