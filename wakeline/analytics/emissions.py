"""Trends, rankings, rollups and anomaly detection for the annual emission reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions.marine import co2_per_dwt_nm, kg_per_nm
from wakeline.operators.aggregates import count_distinct_vessels
from wakeline.operators.combining import broadcast_if_small, null_safe_join
from wakeline.operators.ranking import group_quantiles
from wakeline.operators.selection import all_positive, all_present, top_per_key
from wakeline.plans.marts import PEER_GROUP, derive_efficiency, filter_positive_distance
from wakeline.plans.staging import filter_valid_emissions, stg_emissions, stg_registry
from wakeline.sources.tables import read_table


def report_intensity() -> Column:
    """Return a report's unrounded CO2 intensity in kg per nautical mile."""
    return kg_per_nm(F.col("total_co2_emissions_mt"), F.col("distance_travelled_nm"))


def pooled_intensity() -> Column:
    """Return an aggregate expression for total CO2 divided by total distance, in kg per nautical mile."""
    return kg_per_nm(F.sum("total_co2_emissions_mt"), F.sum("distance_travelled_nm"))


def distance_weighted_intensity(emissions_df: DataFrame) -> DataFrame:
    """Compute each vessel's annual CO2 intensity and its ratios to the previous and first reported years."""
    reports_df = filter_positive_distance(emissions_df).filter(
        all_present("reporting_period")
    )
    annual_df = reports_df.groupBy("imo_number", "reporting_period").agg(
        pooled_intensity().alias("co2_kg_per_nm")
    )
    vessel_window = Window.partitionBy("imo_number").orderBy("reporting_period")
    intensity = F.col("co2_kg_per_nm")
    return annual_df.withColumns(
        {
            "previous_period": F.lag("reporting_period").over(vessel_window),
            "ratio_to_previous": F.try_divide(
                intensity, F.lag(intensity).over(vessel_window)
            ),
            "ratio_to_first": F.try_divide(
                intensity, F.first(intensity).over(vessel_window)
            ),
        }
    )


def compute_intensity_trends(emissions_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` best and worst vessels per ship type and year, ranked by minimum CO2 per tonne-mile."""
    intensity = co2_per_dwt_nm(
        *map(
            F.col,
            ("total_co2_emissions_mt", "distance_travelled_nm", "deadweight_tonnes"),
        )
    )
    vessels_df = (
        emissions_df.filter(all_positive("distance_travelled_nm", "deadweight_tonnes"))
        .groupBy(*PEER_GROUP, "imo_number")
        .agg(F.min(intensity).alias("co2_g_per_dwt_nm"))
    )
    # Negate the intensity for the "worst" rows so that one ranking yields both the top and bottom N.
    candidates_df = vessels_df.select(
        "*", F.explode(F.expr("map('best', 1, 'worst', -1)")).alias("side", "sign")
    )
    candidates_df = candidates_df.withColumn(
        "standing", F.col("co2_g_per_dwt_nm") * F.col("sign")
    )
    ranked_df = top_per_key(
        candidates_df, [*PEER_GROUP, "side"], ["standing", "imo_number"], top_n, "place"
    )
    return ranked_df.select(
        *PEER_GROUP, "side", "place", "imo_number", "co2_g_per_dwt_nm"
    )


def rank_best_and_worst_vessels(
    efficiency_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Aggregate registered fleet metrics by owner and year. A vessel with two owners counts fully for both."""
    vessel_owners_df = (
        registry_df.filter(all_present("imo_number", "owner"))
        .select("imo_number", "owner")
        .distinct()
    )
    reports_df = filter_positive_distance(efficiency_df).filter(
        all_present("reporting_period") & F.col("is_registry_design")
    )
    return (
        reports_df.join(vessel_owners_df, "imo_number")
        .groupBy("owner", "reporting_period")
        .agg(
            count_distinct_vessels().alias("vessel_count"),
            count_distinct_vessels(where="has_x_bow").alias("x_bow_vessel_count"),
            F.sum("total_co2_emissions_mt").alias("total_co2_mt"),
            pooled_intensity().alias("co2_kg_per_nm"),
            F.avg("efficiency_rank_pct").alias("avg_efficiency_rank"),
        )
    )


def roll_up_emissions(emissions_df: DataFrame) -> DataFrame:
    """Roll up totals by year, ship type and port of registry; `depth` is the number of active grouping keys."""
    group_keys = ["reporting_period", "ship_type", "port_of_registry"]
    totals_df = emissions_df.rollup(*group_keys).agg(
        (len(group_keys) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("report_count"),
        count_distinct_vessels().alias("vessel_count"),
        F.sum("total_co2_emissions_mt").alias("total_co2_mt"),
        F.sum("total_fuel_consumption_mt").alias("total_fuel_mt"),
        *(
            F.sum(name).alias(name)
            for name in ("co2_at_berth_mt", "co2_between_eu_ports_mt")
        ),
    )
    return totals_df.select(
        "depth", *(name for name in totals_df.columns if name != "depth")
    )


def find_intensity_outliers(
    emissions_df: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return reports with an intensity over `iqr_multiplier` IQRs outside their peer group's exact quartiles."""
    reports_df = filter_positive_distance(emissions_df).select(
        "imo_number", *PEER_GROUP, report_intensity().alias("co2_kg_per_nm")
    )
    quartiles_df = broadcast_if_small(
        group_quantiles(
            reports_df, PEER_GROUP, "co2_kg_per_nm", {"q1": 0.25, "q3": 0.75}
        )
    )
    intensity, q1, q3 = map(F.col, ("co2_kg_per_nm", "q1", "q3"))
    outlier_side = F.when(intensity < q1 - iqr_multiplier * (q3 - q1), "low").when(
        intensity > q3 + iqr_multiplier * (q3 - q1), "high"
    )
    return (
        null_safe_join(reports_df, quartiles_df, PEER_GROUP)
        .withColumn("side", outlier_side)
        .filter(all_present("side"))
    )


def find_declared_mismatches(
    raw_emissions_df: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Return reports whose declared and computed CO2 intensities differ by more than the relative `tolerance`."""
    declared_intensity = F.col("annual_average_co2_kg_per_nm")
    total_fuel = F.col("a_total_fuel_consumption_mt")

    def matches_declared(computed: Column) -> Column:
        return F.abs(declared_intensity - computed) <= tolerance * computed

    matches_fuel_intensity = (total_fuel > 0) & matches_declared(
        kg_per_nm(total_fuel, F.col("distance_travelled_nm"))
    )
    return (
        filter_positive_distance(filter_valid_emissions(raw_emissions_df))
        .filter(~matches_declared(report_intensity()))
        .select(
            "imo_number",
            "reporting_period",
            "verifier_name",
            declared_intensity.alias("declared_kg_per_nm"),
            report_intensity().alias("computed_kg_per_nm"),
            matches_fuel_intensity.eqNullSafe(True).alias("looks_like_fuel"),
        )
    )


def efficiency_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vessel's carbon intensity with its previous and first reported years."""
    return distance_weighted_intensity(stg_emissions(spark, data_dir))


def efficiency_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the best and worst vessels by CO2 per tonne-mile for each ship type and year."""
    return compute_intensity_trends(stg_emissions(spark, data_dir), top_n)


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's annual emissions, intensity and average efficiency rank among peers."""
    return rank_best_and_worst_vessels(
        derive_efficiency(spark, data_dir), stg_registry(spark, data_dir)
    )


def emissions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2 and fuel by year, ship type and port of registry, with subtotals."""
    return roll_up_emissions(stg_emissions(spark, data_dir))


def intensity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are intensity outliers within their peer group and skew the fleet averages."""
    return find_intensity_outliers(stg_emissions(spark, data_dir))


def declared_intensity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose declared intensity does not match their totals, including fuel reported as CO2."""
    return find_declared_mismatches(read_table(spark, data_dir, "raw_emissions"))
