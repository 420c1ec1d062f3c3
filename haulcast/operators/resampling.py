"""Deterministic sampling and bootstrap intervals, independent of row order and partitioning."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.draws import uniform_draw
from haulcast.functions.scoring import risk_bucket
from haulcast.functions.statistics import pearson_from_sums
from haulcast.operators.hot_keys import running_total
from haulcast.operators.validation import drop_missing_score_or_delay
from haulcast.workspace import materialize

_SAMPLE_COLUMNS = (
    "shipment_id",
    "event_timestamp",
    "delay_risk_score",
    "delay_minutes",
)
_CELL_BATCH_SIZE = 512
_FIRST_REACH = 2


def stratified_sample(
    facts: DataFrame, per_bucket: int = 1000, seed: int = 42
) -> DataFrame:
    """Sample up to ``per_bucket`` facts from each risk bucket and add their sampling weights.

    Each fact gets an exponential waiting time derived from a hash of its values, and the smallest
    times are selected. Duplicates need distinct times, or they would be sampled all together or
    not at all. They are counted, and only their ``per_bucket`` smallest times are generated, using
    the known spacings between exponential order statistics.
    """
    valid_facts = drop_missing_score_or_delay(facts)
    bucket = risk_bucket(F.col("delay_risk_score"))
    fact_counts = valid_facts.groupBy(
        *_SAMPLE_COLUMNS, bucket.alias("risk_bucket")
    ).agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    copy_no = F.col("copy_no")
    bucket_size = F.col("bucket_size")
    bucket_sizes = materialize(
        valid_facts.groupBy(bucket.alias("risk_bucket")).agg(
            F.count("*").alias("bucket_size")
        )
    )
    target_size = sum(min(size, per_bucket) for _, size in bucket_sizes.collect())

    def draw_spacing(copy_index: Column) -> Column:
        uniform = uniform_draw(F.struct(*_SAMPLE_COLUMNS, copy_index), "sample", seed)
        return -F.log1p(-uniform) / (copies - copy_index + 1)

    def estimate_rank(waiting_time: Column) -> Column:
        return -F.expm1(-waiting_time) * bucket_size

    # Limit the sort to facts whose expected rank, given their waiting time, is within the cutoff.
    # In the unlikely case that too few remain, retry with a larger cutoff.
    capped_copies = F.least(copies, F.lit(per_bucket)).cast("int")
    rank_window = Window.partitionBy("risk_bucket").orderBy(
        "waiting_time", *_SAMPLE_COLUMNS
    )
    weight = F.greatest(bucket_size / per_bucket, F.lit(1.0)).alias("sample_weight")
    rank_cutoff = _FIRST_REACH * per_bucket
    while True:
        sample = materialize(
            fact_counts.join(F.broadcast(bucket_sizes), "risk_bucket")
            .where(estimate_rank(draw_spacing(F.lit(1))) <= rank_cutoff)
            .withColumn("copy_no", F.explode(F.sequence(F.lit(1), capped_copies)))
            .withColumn(
                "waiting_time",
                running_total(draw_spacing(copy_no), _SAMPLE_COLUMNS, [copy_no]),
            )
            .where(estimate_rank(F.col("waiting_time")) <= rank_cutoff)
            .withColumn("place", F.row_number().over(rank_window))
            .where(F.col("place") <= per_bucket)
            .select("risk_bucket", *_SAMPLE_COLUMNS, weight)
        )
        if sample.count() >= target_size:
            return sample
        rank_cutoff *= 4


def bootstrap_weather_gain(
    facts: DataFrame,
    replicates: int = 2000,
    confidence_level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Estimate the correlations of delay with score and with difficulty, and their difference.

    Confidence intervals use a Poisson bootstrap. Facts are first grouped into cells by score,
    difficulty and delay. A cell of n facts gets a Poisson(n) weight in each replicate, so the cost
    of resampling doesn't grow with the number of facts. Replicate 0 is the original data.
    """
    # Integer values sum exactly, regardless of task completion order.
    variables = {
        "score": F.rint(F.col("delay_risk_score") * 100),
        "difficulty": F.col("route_difficulty_index").cast("double"),
        "delay": F.col("delay_minutes").cast("double"),
    }
    cells = (
        drop_missing_score_or_delay(facts)
        .groupBy(*[value.alias(name) for name, value in variables.items()])
        .agg(F.count("*").alias("facts"))
    )
    delay = F.col("delay")
    terms = {"n": F.lit(1.0), "y": delay, "yy": delay * delay}
    for name in ("score", "difficulty"):
        x = F.col(name)
        terms |= {f"{name}_x": x, f"{name}_xx": x * x, f"{name}_xy": x * delay}
    sums = _compute_bootstrap_sums(
        cells, terms, F.xxhash64(F.lit(seed), *variables), replicates
    )

    def compute_correlation(name: str) -> Column:
        sum_columns = ("n", f"{name}_x", "y", f"{name}_xx", "yy", f"{name}_xy")
        n, x, y, xx, yy, xy = map(F.col, sum_columns)
        has_variance = (n * xx > x * x * (1 + 1e-12)) & (n * yy > y * y * (1 + 1e-12))
        return F.when(has_variance, pearson_from_sums(n, x, y, xx, yy, xy))

    score_corr = compute_correlation("score")
    difficulty_corr = compute_correlation("difficulty")
    is_resampled = F.col("replicate") > 0
    tail_probability = (1 - confidence_level) / 2
    rows = [
        F.struct(
            F.lit(name).alias("statistic"),
            F.max(F.when(~is_resampled, value)).alias("estimate"),
            F.percentile(F.when(is_resampled, value), tail_probability).alias(
                "lower_bound"
            ),
            F.percentile(F.when(is_resampled, value), 1 - tail_probability).alias(
                "upper_bound"
            ),
        )
        for name, value in dict(
            score=score_corr,
            difficulty=difficulty_corr,
            gain=score_corr - difficulty_corr,
        ).items()
    ]
    return sums.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _compute_bootstrap_sums(
    cells: DataFrame, terms: dict[str, Column], cell_seed: Column, replicates: int
) -> DataFrame:
    """Sum each term over the cells for every replicate, weighted by the cells' bootstrap counts."""
    term_names = list(terms)
    chunk_size = _CELL_BATCH_SIZE

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((replicates + 1, len(term_names)))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.iloc[start : start + chunk_size]
                draws = [
                    np.random.default_rng(seed % 2**64).poisson(fact_count, replicates)
                    for seed, fact_count in zip(
                        chunk["seed"].tolist(), chunk["facts"].tolist()
                    )
                ]
                weights = np.column_stack([chunk["facts"], draws]).astype(float)
                sums += weights.T @ chunk[term_names].to_numpy()
        yield pd.DataFrame(sums, columns=term_names).assign(
            replicate=np.arange(replicates + 1)
        )

    term_columns = [term.alias(name) for name, term in terms.items()]
    schema = ", ".join([*[f"{name} double" for name in term_names], "replicate long"])
    return (
        cells.select("facts", cell_seed.alias("seed"), *term_columns)
        .repartition(cells.sparkSession.sparkContext.defaultParallelism, "seed")
        .mapInPandas(resample, schema)
        .groupBy("replicate")
        .agg(*[F.sum(name).alias(name) for name in term_names])
    )
