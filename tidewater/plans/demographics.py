"""Mortality and baby-name jobs over ``death_records`` and ``baby_names``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import ages, deaths, names
from tidewater.session import read_table


def _deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "death_records")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "baby_names")


def mortality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths.mortality_report(_deaths(spark, tables_dir))


def deaths_by_month_men(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths.deaths_by_month(_deaths(spark, tables_dir), sex="M")


def peak_weekday_men_over_50(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths.peak_weekday(_deaths(spark, tables_dir), sex="M", older_than=50)


def baby_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.baby_name_report(_names(spark, tables_dir))


def births_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.births_by_id(_names(spark, tables_dir))


def top_names_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.top_names_by_total(_names(spark, tables_dir), gender="M", k=10)


def rarest_female_name_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.rarest_name_by_total(_names(spark, tables_dir), gender="F")


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.approx_distinct_names(_names(spark, tables_dir))


def mary_female_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return names.name_share_by_year(_names(spark, tables_dir), name="Mary", gender="F")


def births_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Girls born per year."""
    return names.births_by_year(_names(spark, tables_dir), gender="F")


def top_state_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state with most births in 1946."""
    return names.top_state_in_year(_names(spark, tables_dir), year=1946)


def age_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Births, living bearers and their median age per name and gender."""
    return ages.age_by_name(_names(spark, tables_dir), _deaths(spark, tables_dir))
