"""Gear labels declared by each vessel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from wakeline.functions.gear import class_code


def declared_labels(reports: DataFrame) -> DataFrame:
    """Return each vessel's first ``label``, its ``class_code``, and counts of distinct labels and conflicting reports."""
    label_counts = reports.groupBy("vessel_id", "label").agg(
        F.min("seq").alias("first_seq"), count("*").alias("reports")
    )
    first_label = min_by("label", "first_seq")
    return label_counts.groupBy("vessel_id").agg(
        first_label.alias("label"),
        class_code(first_label).alias("class_code"),
        count("label").alias("distinct_labels"),
        (F.sum("reports") - min_by("reports", "first_seq")).alias("other_reports"),
    )


def vessel_classes(reports: DataFrame) -> DataFrame:
    """Return ``vessel_id`` and ``class_code`` for vessels whose first label is a known gear type."""
    return (
        declared_labels(reports)
        .select("vessel_id", "class_code")
        .filter(col("class_code").isNotNull())
    )
