"""How old the living bearers of a first name probably are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def age_by_name(names: DataFrame, deaths: DataFrame) -> DataFrame:
    """``(name, gender, births, living, median_age)`` in the latest year of the deaths.

    The share of a sex that reaches an age is that of its deaths at this age or later. People
    of one name and gender share the divisor of these shares, so the median is found from
    whole numbers: births times deaths. Years of birth and ages are few, so only the first
    sums touch all rows.
    """
    now = deaths.agg(F.max("data_year").alias("now"))
    born = (names.groupBy("name", "gender", "year").agg(F.sum("count").alias("births"))
            .crossJoin(F.broadcast(now))  # one row
            .withColumn("age", F.col("now") - F.col("year")).where(F.col("age") >= 0))
    died = deaths.where(F.col("age").isNotNull()).groupBy(F.col("sex").alias("gender"), F.col("age").alias("died_at")).agg(
        F.count(F.lit(1)).alias("n"))
    reached = (born.select("gender", "age").distinct().join(died, "gender").groupBy("gender", "age").agg(
        F.sum(F.when(F.col("died_at") >= F.col("age"), F.col("n")).otherwise(0)).alias("survivors"), F.sum("n").alias("deaths")))
    alive = born.join(reached, ["gender", "age"]).withColumn("weight", F.col("births").cast(EXACT) * F.col("survivors"))
    person = Window.partitionBy("name", "gender")
    so_far = F.sum("weight").over(person.orderBy("age"))
    steps = alive.withColumn("so_far", so_far).withColumn("all", F.sum("weight").over(person))
    half = (F.col("all") > 0) & (F.col("so_far") + F.col("so_far") >= F.col("all"))
    return steps.groupBy("name", "gender").agg(
        F.sum("births").alias("births"), (F.sum("weight").cast("double") / F.max("deaths")).alias("living"),
        F.min(F.when(half, F.col("age"))).cast("int").alias("median_age"))
