"""Track each route's streaks of significantly delayed reports across batches."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulcast.functions.scoring import is_delayed
from haulcast.functions.wall_time import MINUTE, time_slot
from haulcast.operators.hot_keys import (
    HotGroups,
    skew_join,
    running_total,
    with_bucketed_running_total,
)
from haulcast.schemas import INT, LONG, ROUTE_KEYS, STRING, TIMESTAMP_NTZ, build_schema
from haulcast.workspace import ScratchFolder, cached

ALERT_STREAK_LENGTH = 5
ALERTS_SCHEMA = build_schema(
    origin=STRING,
    destination=STRING,
    alert_no=INT,
    raised_at=TIMESTAMP_NTZ,
    shipment_id=STRING,
    delay_sum=LONG,
)
# Per-route state kept between batches: the alert count and totals for the open streak's prefix.
ROUTE_STATE_SCHEMA = build_schema(
    origin=STRING, destination=STRING, alerts=LONG, open_reports=INT, open_delay=LONG
)

_REPORT_ORDER = ("landed_at", "event_timestamp", "shipment_id", "delay_minutes")


@contextmanager
def advance_streaks(
    reports: DataFrame, state: DataFrame, alert_length: int = ALERT_STREAK_LENGTH
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the alerts raised by newly landed ``reports`` and the updated route state.

    Each streak raises one alert on reaching ``alert_length`` reports. All ``reports`` must have
    landed after those reflected in ``state``. Shared intermediate data is cached until exit.
    """
    reports = reports.dropna(subset=[*ROUTE_KEYS, "delay_minutes"]).select(
        *ROUTE_KEYS, *_REPORT_ORDER
    )
    with ScratchFolder(reports.sparkSession, "table") as scratch_dir:
        hot_routes = HotGroups(reports, ROUTE_KEYS, scratch_dir)
        with cached(
            _extend_streaks(
                _get_streak_prefixes(reports, hot_routes, alert_length),
                state,
                alert_length,
            )
        ) as streaks:
            yield _build_alerts(streaks, hot_routes), _compute_next_state(
                streaks, state
            )


def _extend_streaks(
    prefixes: DataFrame, state: DataFrame, alert_length: int
) -> DataFrame:
    """Count each streak up to ``alert_length``; ``trigger`` is the new report that reaches it, if any."""

    def get_prior_value(name: str) -> Column:
        return F.coalesce(F.when(F.col("streak") == 0, F.col(name)), F.lit(0))

    remaining = alert_length - get_prior_value("open_reports")
    added_reports = F.slice("first_reports", 1, remaining)
    added_delay = F.aggregate(
        added_reports["delay_minutes"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return skew_join(prefixes, state, ROUTE_KEYS, "left").select(
        *ROUTE_KEYS,
        "streak",
        F.coalesce("alerts", F.lit(0)).alias("earlier_alerts"),
        (get_prior_value("open_reports") + F.size(added_reports)).alias("open_reports"),
        (get_prior_value("open_delay") + added_delay).alias("open_delay"),
        F.get("first_reports", remaining - 1).alias("trigger"),
    )


def _build_alerts(streaks: DataFrame, hot_routes: HotGroups) -> DataFrame:
    triggered = streaks.dropna(subset="trigger").select("*", "trigger.*")
    return _add_running_count(
        triggered, "new_alerts", F.lit(True), hot_routes, ["streak"]
    ).select(
        *ROUTE_KEYS,
        (F.col("earlier_alerts") + F.col("new_alerts")).cast("int").alias("alert_no"),
        F.col("landed_at").alias("raised_at"),
        "shipment_id",
        F.col("open_delay").alias("delay_sum"),
    )


def _compute_next_state(streaks: DataFrame, state: DataFrame) -> DataFrame:
    return (
        streaks.withColumn("alerts", F.col("trigger").isNotNull().cast("long"))
        .unionByName(state.withColumn("streak", F.lit(-1)), allowMissingColumns=True)
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.sum("alerts").alias("alerts"),
            F.max_by("open_reports", "streak").alias("open_reports"),
            F.max_by("open_delay", "streak").alias("open_delay"),
        )
    )


def _get_streak_prefixes(
    reports: DataFrame, hot_routes: HotGroups, alert_length: int
) -> DataFrame:
    """Collect the first delayed reports of each streak into a sorted array.

    Every report that isn't delayed starts a new, possibly empty, streak. Streak 0 continues the
    streak that was open at the start of the batch.
    """
    # Duplicate reports sort together, so copies beyond ``alert_length`` don't affect the result.
    copy_indices = F.sequence(F.lit(1), F.least("count", F.lit(alert_length)))
    regular_rows, hot_rows = hot_routes.split(reports)
    capped_rows = hot_rows.groupBy(*reports.columns).count()
    capped_rows = capped_rows.withColumn("copy", F.explode(copy_indices)).select(
        *reports.columns
    )

    delayed = is_delayed(F.col("delay_minutes"))
    numbered = _add_running_count(
        regular_rows.union(capped_rows), "streak", ~delayed, hot_routes, _REPORT_ORDER
    )
    streak_window = Window.partitionBy(*ROUTE_KEYS, "streak").orderBy(*_REPORT_ORDER)
    first_reports = F.sort_array(
        F.collect_list(F.when(delayed, F.struct(*_REPORT_ORDER)))
    )
    return (
        numbered.withColumn("place", F.row_number().over(streak_window))
        .filter(F.col("place") <= 1 + alert_length)
        .groupBy(*ROUTE_KEYS, "streak")
        .agg(first_reports.alias("first_reports"))
    )


def _add_running_count(
    df: DataFrame,
    output_col: str,
    condition: Column,
    hot_routes: HotGroups,
    order: Sequence[str],
) -> DataFrame:
    """Add a per-route running count of rows matching ``condition``, bucketing hot routes by time."""
    increment = condition.cast("int")
    regular_rows, hot_rows = hot_routes.split(df)
    time_bucket = F.struct("landed_at", time_slot(F.col("event_timestamp"), MINUTE))
    return regular_rows.withColumn(
        output_col, running_total(increment, ROUTE_KEYS, order)
    ).unionByName(
        with_bucketed_running_total(
            hot_rows,
            output_col,
            increment,
            keys=ROUTE_KEYS,
            slices=time_bucket,
            order=order,
        )
    )
