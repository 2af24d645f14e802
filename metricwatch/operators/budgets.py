"""Error budgets: burn rates, remaining budget and the budget impact of anomalies."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricwatch.functions.numbers import clamp_to_unit_interval
from metricwatch.functions.times import (
    DAY,
    HOUR,
    MICROS,
    MINUTE,
    floor_micros,
    floor_time,
    grid_between,
    add_seconds,
)
from metricwatch.operators.availability import (
    AVAILABILITY_TARGET,
    POD_AVAILABILITY,
    TICK_MINUTES,
)
from metricwatch.operators.grid import explode_to_ticks
from metricwatch.operators.history import SLICE, explode_to_slices
from metricwatch.operators.ordering import add_row_numbers, add_running_totals
from metricwatch.operators.requests import LATENCY_TARGET, SUCCESS_TARGET
from metricwatch.sources.storage import materialize
from metricwatch.vocabulary import DETECTION_SECONDS, NAMESPACE, RULE_SECONDS

BUDGET_SECONDS = 30 * DAY

# Windows and factors of the multi-window burn rate alerts in "The Site Reliability Workbook", chapter 5.
BURN_WINDOWS = {
    "burn_5m": 5 * MINUTE,
    "burn_30m": 30 * MINUTE,
    "burn_1h": HOUR,
    "burn_6h": 6 * HOUR,
}
FAST_BURN = 14.4
SLOW_BURN = 6.0


def budget_minutes(target: Column) -> Column:
    """Return the downtime that a target allows over 30 days, rounded to whole minutes."""
    return F.round((1 - target) * (BUDGET_SECONDS // MINUTE)).cast("int")


def build_sli_series(
    availability: DataFrame,
    success: DataFrame,
    latency: DataFrame,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Union the three SLIs into (slo, scope, target, tick, value, loss) rows, dropping null values."""
    objectives = (
        (availability, POD_AVAILABILITY, F.lit(namespace), AVAILABILITY_TARGET, "sli"),
        (
            success,
            "http-availability",
            F.col("service"),
            SUCCESS_TARGET,
            "availability",
        ),
        (latency, "http-latency", F.col("service"), LATENCY_TARGET, "share_fast"),
    )
    series = [
        df.select(F.lit(slo), scope, F.lit(target), "tick", value_col).toDF(
            "slo", "scope", "target", "tick", "value"
        )
        for df, slo, scope, target, value_col in objectives
    ]
    sli_values = reduce(DataFrame.unionByName, series).filter(F.isnotnull("value"))
    return sli_values.withColumn(
        "loss", F.round(clamp_to_unit_interval(1 - F.col("value")), 12)
    )


def compute_burn_rates(series: DataFrame) -> DataFrame:
    """Compute burn rates over four trailing windows and the resulting alert severity per SLI and tick.

    A burn rate of 1 exhausts the budget in exactly 30 days. Both a short and a long window must exceed
    the threshold, so alerts ignore transient spikes and resolve quickly after recovery.
    """
    micros = F.col("micros")
    time_window = Window.partitionBy("slo", "scope", SLICE).orderBy(micros)
    burn_rates = {
        name: F.avg("loss").over(time_window.rangeBetween(1 - seconds * MICROS, 0))
        / (1 - F.col("target"))
        for name, seconds in BURN_WINDOWS.items()
    }

    def both_exceed(short_col: str, long_col: str, threshold: float) -> Column:
        return F.round(F.least(short_col, long_col), 6) > threshold

    severity = (
        F.when(both_exceed("burn_5m", "burn_1h", FAST_BURN), "critical")
        .when(both_exceed("burn_30m", "burn_6h", SLOW_BURN), "warning")
        .otherwise("ok")
    )
    return (
        explode_to_slices(
            series,
            "tick",
            reach_seconds=max(BURN_WINDOWS.values()),
            slice_seconds=4 * DAY,
        )
        .withColumn("micros", F.unix_micros("tick"))
        .withColumns(burn_rates)
        .filter(micros >= F.col(SLICE))
        .select("slo", "scope", "tick", *BURN_WINDOWS, severity.alias("severity"))
    )


def build_budget_report(series: DataFrame) -> DataFrame:
    """Report attainment and budget minutes per SLI for the 30 days up to the latest tick across all SLIs."""
    series = materialize(series)
    window_start = series.agg(add_seconds(F.max("tick"), -BUDGET_SECONDS)).scalar()
    return (
        series.filter(F.col("tick") > window_start)
        .groupBy("slo", "scope", "target")
        .agg(
            budget_minutes(F.col("target")).alias("budget_minutes"),
            F.count("*").alias("n_ticks"),
            F.count_if(F.round("value", 9) < F.col("target")).alias("breach_ticks"),
            (1 - F.avg("loss")).alias("attainment"),
            (F.sum("loss") * TICK_MINUTES).alias("spent_minutes"),
        )
        .withColumn(
            "budget_remaining",
            F.greatest(
                1 - F.col("spent_minutes") / F.col("budget_minutes"), F.lit(0.0)
            ),
        )
    )


def compute_trailing_budget(
    availability: DataFrame, target: float = AVAILABILITY_TARGET
) -> DataFrame:
    """Compute the availability error budget consumed over the trailing 30 days at each recorded tick.

    Each loss is added at its tick and subtracted 30 days later, so a running total replaces an
    8,640-row sliding window. Decimal arithmetic makes the two deltas cancel exactly.
    """
    loss = F.zeroifnull(F.col("unavailability").cast("decimal(22,20)"))
    tick_count = F.isnotnull("sli").cast("int")
    fields = ("tick", "is_recorded", "count", "loss")
    entry_delta = (F.col("tick"), F.lit(True), tick_count, loss)
    expiry_delta = (
        add_seconds("tick", BUDGET_SECONDS),
        F.lit(False),
        -tick_count,
        -loss,
    )
    delta_pair = F.array(
        *[
            F.struct(*map(Column.alias, delta, fields))
            for delta in (entry_delta, expiry_delta)
        ]
    )
    deltas = materialize(availability.select(F.inline(delta_pair)))
    sum_columns = {"n_ticks": F.col("count"), "lost": F.col("loss")}
    downtime = F.col("lost").cast("double") * TICK_MINUTES
    consumed = F.least(downtime / budget_minutes(F.lit(target)), F.lit(1.0))
    return (
        add_running_totals(
            deltas, [], floor_time("tick", DAY), ["tick", "is_recorded"], sum_columns
        )
        .filter("is_recorded")
        .select(
            "tick",
            "n_ticks",
            downtime.alias("downtime_minutes"),
            consumed.alias("budget_consumed"),
            (1 - consumed).alias("budget_remaining"),
        )
    )


def with_budget_impact(
    anomalies: DataFrame,
    availability: DataFrame,
    interval_seconds: int = DETECTION_SECONDS,
    target: float = AVAILABILITY_TARGET,
    salt_buckets: int = 1,
) -> DataFrame:
    """Join each anomaly to the latest availability recorded in the five minutes up to its tick.

    Forward-filling availability to every detector tick turns the as-of join into an equi-join.
    Supports batch inputs or two streams with watermarks on ``tick``. Streaming has no adaptive skew
    handling, so use ``salt_buckets`` to distribute each tick's anomalies across that many join keys.
    """
    candidates = availability.select(
        F.col("tick").alias("known_from"),
        add_seconds("tick", 0).alias("ts"),
        "sli",
        "budget_remaining",
    )
    latest_availability = (
        explode_to_ticks(candidates, interval_seconds, "known_from")
        .groupBy("tick")
        .agg(
            F.max("ts").alias("sli_tick"),
            *[F.max_by(name, "ts").alias(name) for name in ("sli", "budget_remaining")]
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    )
    sli = F.col("sli")
    impact = (
        F.when(sli.isNull(), "unknown")
        .when(sli < target, "breaching")
        .when(sli < 1, "burning")
        .otherwise("none")
    )
    return (
        anomalies.select(
            "tick",
            "pod",
            "anomaly_score",
            "severity",
            F.pmod(F.hash("pod"), F.lit(salt_buckets)).alias("salt"),
        )
        .join(latest_availability, ["tick", "salt"], "left")
        .drop("salt")
        .withColumn("impact", impact)
    )


def prioritize_incidents(
    episodes: DataFrame,
    availability: DataFrame,
    interval_seconds: int = DETECTION_SECONDS,
    target: float = AVAILABILITY_TARGET,
) -> DataFrame:
    """Rank incidents by the downtime recorded during each one; ``priority`` 1 has the most downtime.

    Exploding each incident to the rule ticks it overlaps turns the interval join into an equi-join.
    """
    start = F.unix_micros("first_hit")
    end = F.unix_micros("last_hit") + interval_seconds * MICROS
    tick = F.col("tick")
    overlap_minutes = (
        F.least(end, tick + RULE_SECONDS * MICROS) - F.greatest(start, tick)
    ) / (MINUTE * MICROS)
    incident_downtime = materialize(
        episodes.withColumn(
            "tick",
            F.explode(
                grid_between(floor_micros(start, RULE_SECONDS), end - 1, RULE_SECONDS)
            ),
        )
        .join(
            availability.select(F.unix_micros("tick").alias("tick"), "unavailability"),
            "tick",
            "left",
        )
        .groupBy("pod", "first_hit", "last_hit", "peak_score")
        .agg(
            F.sum(F.zeroifnull("unavailability") * overlap_minutes).alias(
                "downtime_minutes"
            )
        )
        .withColumn(
            "budget_share", F.col("downtime_minutes") / budget_minutes(F.lit(target))
        )
    )
    priority_order = [
        F.round("downtime_minutes", 9).desc(),
        F.col("peak_score").desc(),
        "pod",
        "first_hit",
    ]
    return add_row_numbers(incident_downtime, priority_order, "priority")
