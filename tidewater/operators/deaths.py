"""Mortality questions over typed death records.

The seven-question report first condenses the records into counts per
(month, weekday, age) — at most a few thousand groups, however many records —
with one partial-then-final aggregate, and stores that summary. Every answer
is then read off the small summary, so the records are scanned and shuffled
once.

A null field fails every test on it; codes compare case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.functions.filters import cohort
from tidewater.session import materialize_if_costly

def _months(spark: SparkSession) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def _in_ages(lo: int, hi: int) -> Column:
    return (F.col("age") >= lo) & (F.col("age") < hi)


def death_summary(deaths: DataFrame) -> DataFrame:
    """Counts per (month, weekday, age) that every report answer is built from."""
    sex, married = F.col("sex"), F.col("marital_status")
    return deaths.groupBy(F.col("month_of_death").alias("month"), "day_of_week", "age").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(sex == "F").alias("n_women"),
        F.count_if((sex == "M") & (married == "M")).alias("n_married_men"),
        F.count_if(F.col("autopsy") == "Y").alias("n_autopsy"),
        F.count_if(F.col("manner_of_death") == 1).alias("n_accident"),
    )


def _by_month(spark: SparkSession, counts: DataFrame, value: str) -> DataFrame:
    """Twelve rows, NULL for a month without rows.

    Only months 1-12 are kept before the broadcast, so the broadcast side has
    at most twelve rows whatever the data holds.
    """
    bounded = counts.where(F.col("month").between(1, 12))
    return (_months(spark).join(F.broadcast(bounded), "month", "left")
            .select("month", F.col(value)))


def mortality_report(deaths: DataFrame) -> DataFrame:
    """All seven answers as ``(question, key, value)`` rows."""
    spark = deaths.sparkSession
    # The summary is stored once: each answer prunes it differently, which
    # would otherwise stop Spark from sharing one scan across the answers.
    s = materialize_if_costly(death_summary(deaths), "death-summary")
    scalar = s.agg(
        F.sum(F.when(F.col("month") == 6, F.col("n_women"))).alias("women_june"),
        F.sum("n_autopsy").alias("autopsied"),
        F.sum("n_accident").alias("accidents"),
        F.count_distinct("age").alias("distinct_ages"),
    )
    scalars = scalar.select(F.inline(F.array(*[
        F.struct(F.lit(q).alias("question"), F.lit(None).cast("int").alias("key"),
                 F.coalesce(F.col(q), F.lit(0)).cast("double").alias("value"))
        for q in ["women_june", "autopsied", "accidents", "distinct_ages"]])))

    peak = (s.where(F.col("age") > 50).groupBy("day_of_week").agg(F.sum("n").alias("n"))
            .agg(F.max(F.struct("n", (-F.col("day_of_week")).alias("neg_day"))).alias("b"))
            .where(F.col("b").isNotNull())
            .select(F.lit("peak_weekday_over_50").alias("question"),
                    (-F.col("b.neg_day")).cast("int").alias("key"),
                    F.col("b.n").cast("double").alias("value")))

    mid = s.where(_in_ages(45, 65) & F.col("month").isNotNull())
    monthly = mid.groupBy("month").agg(F.sum("n").alias("n"), F.sum("n_married_men").alias("m"))
    by_month = (_by_month(spark, monthly.where(F.col("n") > 0), "n")
                .select(F.lit("deaths_45_64_by_month").alias("question"),
                        F.col("month").alias("key"), F.col("n").cast("double").alias("value")))
    married = monthly.where(F.col("m") > 0)
    share = married.select("month", (F.col("m") / F.sum("m").over(Window.partitionBy())).alias("share"))
    by_share = (_by_month(spark, share, "share")
                .select(F.lit("married_men_45_64_month_share").alias("question"),
                        F.col("month").alias("key"), F.col("share").alias("value")))
    return scalars.unionByName(peak).unionByName(by_month).unionByName(by_share)


def deaths_by_month(deaths: DataFrame, sex: str | None = "M", ages: tuple[int, int] = (45, 65)
                    ) -> DataFrame:
    """Deaths per month for ``ages[0] <= age < ages[1]``; twelve rows, NULL when none."""
    chosen = deaths.where(cohort({} if sex is None else {"sex": sex}, {"age": ages}) & F.col("month_of_death").isNotNull())
    counts = chosen.groupBy(F.col("month_of_death").alias("month")).agg(
        F.count(F.lit(1)).alias("n_deaths"))
    return _by_month(deaths.sparkSession, counts, "n_deaths")


def peak_weekday(deaths: DataFrame, sex: str | None = "M", older_than: int = 50) -> DataFrame:
    """The weekday code with most deaths above an age; ties to the smallest code."""
    chosen = deaths.where((F.col("age") > older_than) & cohort({} if sex is None else {"sex": sex}))
    per_day = chosen.groupBy("day_of_week").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.agg(F.max(F.struct("n", (-F.col("day_of_week")).alias("neg"))).alias("b"))
            .where(F.col("b").isNotNull())
            .select((-F.col("b.neg")).cast("int").alias("day_of_week"), F.col("b.n").alias("n_deaths")))


def count_where(deaths: DataFrame, test: Column, name: str = "n") -> DataFrame:
    """One row counting records that pass ``test``; a NULL field fails the test."""
    return deaths.agg(F.count_if(F.coalesce(test, F.lit(False))).alias(name))


def deaths_by_sex_in_month(deaths: DataFrame, sex: str = "F", month: int = 6) -> DataFrame:
    return count_where(deaths, (F.col("sex") == sex) & (F.col("month_of_death") == month), "n_deaths")


def deaths_autopsied(deaths: DataFrame, code: str = "Y") -> DataFrame:
    """Records whose autopsy code is exactly ``code`` (case-sensitive)."""
    return count_where(deaths, F.col("autopsy") == code, "n_deaths")


def deaths_by_manner(deaths: DataFrame, manner: int = 1) -> DataFrame:
    return count_where(deaths, F.col("manner_of_death") == manner, "n_deaths")


def deaths_distinct_ages(deaths: DataFrame) -> DataFrame:
    return deaths.agg(F.count_distinct("age").alias("n_ages"))


def married_male_month_share(deaths: DataFrame, ages: tuple[int, int] = (45, 65)) -> DataFrame:
    """Each month's share of all married men who died aged ``ages[0]..ages[1]-1``; NULL for an empty month."""
    chosen = deaths.where(cohort({"sex": "M", "marital_status": "M"}, {"age": ages}) & F.col("month_of_death").isNotNull())
    counts = chosen.groupBy(F.col("month_of_death").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    share = counts.where(F.col("month").between(1, 12)).select(
        "month", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))
    return _by_month(deaths.sparkSession, share, "share")
