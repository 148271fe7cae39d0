"""Jobs that each compute one group of statistics per training vessel, from raw reports unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, dayofmonth, min_by

from wakeline.columns import COORDINATES, MEASURES, VESSEL_KEY
from wakeline.functions.speeds import count_bands
from wakeline.functions.times import is_daytime
from wakeline.operators import profiles
from wakeline.operators.cleaning import clean_reports
from wakeline.operators.episodes import voyages
from wakeline.operators.features import unpivot_features
from wakeline.operators.lookup import Lookup
from wakeline.operators.places import place_profile, position_code_table
from wakeline.operators.points import with_ratios, with_time
from wakeline.operators.steps import with_changes
from wakeline.operators.summaries import summarise
from wakeline.plans.inputs import read_train_points, train_reports, read_train_tracks
from wakeline.sources.workspace import cut_lineage


def dwell_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each track, then compute its point and stop counts, modal position and maximum implied speed."""
    cleaned_tracks = clean_reports(train_reports(spark, folder))
    return cleaned_tracks.combine(
        lambda df: place_profile(df, peaks=["implied_speed"])
    ).select(
        "vessel_id",
        "point_count",
        "stop_count",
        "modal_x",
        "modal_y",
        "modal_count",
        "implied_speed_max",
    )


def position_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fourteen statistics of each coordinate per vessel."""
    return summarise(read_train_tracks(spark, folder), profiles.POSITION_PROFILE)


def bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the extent, slope and area of each track's bounding box."""
    bounds_df = (
        read_train_points(spark, folder)
        .groupBy(*VESSEL_KEY)
        .agg(*profiles.bounding_box_aggregates())
    )
    return profiles.with_formulas(bounds_df, profiles.BOUNDING_BOX).select(
        *VESSEL_KEY, *profiles.BOUNDING_BOX
    )


def motion_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven statistics each for speed and heading per vessel."""
    return summarise(read_train_tracks(spark, folder), profiles.MOTION_PROFILE)


def quantile_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six exact quantiles and the interquartile range of each vessel's position, speed and heading."""
    return summarise(read_train_tracks(spark, folder), profiles.QUANTILE_PROFILE)


def delta_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each vessel's position, speed and heading deltas between consecutive reports."""
    return summarise(
        with_changes(read_train_tracks(spark, folder)), profiles.DELTA_PROFILE
    )


def ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each vessel's x/y, speed/x and speed/y ratios."""
    return summarise(
        read_train_tracks(spark, folder).transform(with_ratios), profiles.RATIO_PROFILE
    )


def step_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fourteen statistics of the distance between consecutive reports per vessel."""
    return summarise(
        with_changes(read_train_tracks(spark, folder)), profiles.STEP_PROFILE
    )


def implied_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vessel's maximum, mean and median speed as derived from positions and timestamps."""
    return summarise(
        with_changes(read_train_tracks(spark, folder)), profiles.IMPLIED_SPEED_PROFILE
    )


def report_interval_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each vessel's reporting intervals to detect irregular or out-of-order reports."""
    return profiles.interval_profile(read_train_tracks(spark, folder))


def trimmed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute robust statistics per vessel and measure, excluding the five lowest and five highest values."""
    return profiles.trimmed_statistics(read_train_tracks(spark, folder))


def stop_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports, stops and their distinct positions per vessel. Many distinct stops suggest wind drift."""
    profile_df = place_profile(read_train_points(spark, folder))
    return profile_df.select(
        "vessel_id", "point_count", "stop_count", "distinct_positions", "distinct_stops"
    )


def modal_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact position that each vessel reports most often, usually its berth."""
    return place_profile(read_train_points(spark, folder)).select(
        "vessel_id", "modal_x", "modal_y", "modal_count"
    )


def daytime_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vessel's report count, mean speed and mean heading during daytime hours."""
    daytime_count = count_if(is_daytime(col("ts"))).alias("day_points")
    return (
        read_train_points(spark, folder)
        .groupBy(*VESSEL_KEY)
        .agg(daytime_count, *profiles.daytime_averages())
    )


def speed_bin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and fraction of each vessel's reports in each of the five speed bands."""
    counts_df = (
        train_reports(spark, folder)
        .groupBy(*VESSEL_KEY)
        .agg(profiles.count_points(), *count_bands())
    )
    return profiles.with_formulas(counts_df, profiles.SPEED_SHARES).drop("point_count")


def cross_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute differences, sums, products and quotients of seven location features per vessel, in long format."""
    base_stats = [
        stat
        for stat in profiles.RATIO_PROFILE + profiles.POSITION_PROFILE
        if stat.name in profiles.CROSSED_FEATURES
    ]
    summary_df = summarise(
        read_train_tracks(spark, folder).transform(with_ratios), base_stats, places=True
    )
    cross_exprs = profiles.crosses(with_quotients=True)
    return unpivot_features(
        profiles.with_formulas(summary_df, cross_exprs), VESSEL_KEY, list(cross_exprs)
    ).drop("feature_no")


def extra_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute optional track features: mean absolute values, extra motion statistics, and start day and position."""
    tracks = read_train_tracks(spark, folder)
    first_report_aggs = [
        min_by(name, "seq").alias(name) for name in ("report_time", *COORDINATES)
    ]
    summary_df = cut_lineage(
        summarise(
            tracks,
            profiles.EXTRA_MOTION_PROFILE,
            profiles.absolute_averages() + first_report_aggs,
        )
    )
    codes_df = position_code_table(read_train_points(spark, folder))
    first_codes_df = codes_df.join(
        summary_df.select(*COORDINATES).distinct(), list(COORDINATES)
    )
    return with_time(
        Lookup.of(first_codes_df, COORDINATES).join_onto(summary_df, "left")
    ).select(
        "vessel_id",
        *(f"{measure}_abs_mean" for measure in MEASURES),
        *(stat.name for stat in profiles.EXTRA_MOTION_PROFILE),
        dayofmonth("ts").alias("first_day"),
        col("position_code").alias("first_position_code"),
    )


def voyage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each vessel's reports into voyages at gaps of over six hours, and summarise each voyage."""
    return voyages(train_reports(spark, folder))
