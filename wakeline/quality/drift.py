"""Data drift between delivered and stored measures: unit changes, null spikes and distribution shifts.

All statistics are exact. Value counts are pre-aggregated before the shuffle, and no task sorts a whole column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.combining import union_all
from wakeline.operators.ranking import with_running_totals
from wakeline.session import materialize
from wakeline.sources.emission_files import (
    DEFAULT_YEARS,
    select_files,
    decode_reports,
    report_rows,
)
from wakeline.sources.forecasts import classify_responses, explode_forecasts
from wakeline.sources.messages import (
    Subscription,
    deduplicate_per_second,
    parse_messages,
)
from wakeline.sources.tables import read_delivery, read_table

SIDES = STORED, NEW = "stored", "new"
MEASURE_KEY = ["source", "column_name"]


def _cells(source: str, stored: DataFrame, new: DataFrame) -> DataFrame:
    """Unpivot the measures of both sides. A placeholder row with a null `side` keeps empty measures in the report."""
    measures = [name for name, data_type in new.dtypes if data_type == "double"]
    side_dfs = [
        df.select(F.lit(side).alias("side"), *measures)
        for side, df in zip(SIDES, (stored, new))
    ]
    cells = union_all([*side_dfs, new.sparkSession.range(1).drop("id")]).unpivot(
        "side", measures, "column_name", "value"
    )
    return cells.withColumn("source", F.lit(source))


def _median(side: str) -> Column:
    """Build an aggregate for a side's median from running totals, averaging the middle two for an even count."""
    count_below = F.col(f"{side}_below")
    median_index = (F.col(f"{side}_total") - 1) / 2
    low, high = (
        F.max(
            F.when(
                (count_below <= index) & (index < count_below + F.col(side)),
                F.col("value"),
            )
        )
        for index in (F.floor(median_index), F.ceil(median_index))
    )
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def measure_drift(sources: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare each source's (stored, new) DataFrames on every double column of the new one.

    Counts and medians cover all non-null values, including duplicates and outliers. The null share is null
    for an empty side. `distribution_gap` is the Kolmogorov-Smirnov distance: the maximum difference between
    the two empirical CDFs. It is null unless both sides have a non-null value.
    """
    cells = union_all(_cells(source, *dfs) for source, dfs in sources.items())
    is_null = F.col("value").isNull()
    counts = cells.groupBy(*MEASURE_KEY, "value").agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in SIDES)
    )
    null_count_columns = [f"{side}_nulls" for side in SIDES]
    counts = materialize(counts).select(
        *MEASURE_KEY,
        "value",
        *(F.when(is_null, 0).otherwise(F.col(side)).alias(side) for side in SIDES),
        *(
            F.when(is_null, F.col(side)).otherwise(0).alias(name)
            for side, name in zip(SIDES, null_count_columns)
        ),
    )

    def empirical_cdf(side: str) -> Column:
        return F.try_divide(F.col(f"{side}_below") + F.col(side), f"{side}_total")

    def null_share(side: str) -> Column:
        return F.try_divide(
            F.sum(f"{side}_nulls"), F.sum(f"{side}_nulls") + F.sum(side)
        )

    by_measure = with_running_totals(
        counts, MEASURE_KEY, "value", [*SIDES, *null_count_columns]
    ).groupBy(*MEASURE_KEY)
    return by_measure.agg(
        *(F.sum(side).alias(f"{side}_count") for side in SIDES),
        *(null_share(side).alias(f"{side}_null_share") for side in SIDES),
        *(_median(side).alias(f"{side}_median") for side in SIDES),
        F.max(F.abs(empirical_cdf(STORED) - empirical_cdf(NEW))).alias(
            "distribution_gap"
        ),
    )


def delivery_drift(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    subscription: Subscription = Subscription(),
) -> DataFrame:
    """Compare every incoming measure with the stored data, without running the loads."""
    files, messages, responses = (
        read_delivery(spark, data_dir, name)
        for name in ("emission_files", "ais_messages", "forecast_responses")
    )
    delivered = {
        "raw_emissions": report_rows(decode_reports(select_files(files, years))),
        "raw_positions": deduplicate_per_second(parse_messages(messages, subscription)),
        "raw_weather": explode_forecasts(classify_responses(responses)),
    }
    return measure_drift(
        {
            name: (read_table(spark, data_dir, name), df)
            for name, df in delivered.items()
        }
    )
