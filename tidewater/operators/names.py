"""Baby-name questions over ``(id, name, year, gender, state, count)`` records.

Names, genders and states compare exactly: case and trailing spaces matter.
Rankings break ties on the stated keys so results never depend on the order
rows arrive in. Per-name and per-year sums are partial-then-final aggregates,
which keeps a very frequent name or state from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.session import materialize_if_costly

NAME_FIELDS = ["id", "name", "year", "gender", "state", "count"]


def parsed_names(names: DataFrame) -> DataFrame:
    """Drop records with a field that did not parse (stored as NULL)."""
    ok = F.lit(True)
    for c in NAME_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return names.where(ok)


def births_by_id(names: DataFrame) -> DataFrame:
    return names.groupBy("id").agg(F.sum("count").cast("bigint").alias("births"))


def name_totals(names: DataFrame, gender: str) -> DataFrame:
    return (names.where(F.col("gender") == gender).groupBy("name")
            .agg(F.sum("count").cast("bigint").alias("births")))


def top_names_by_total(names: DataFrame, gender: str = "M", k: int = 10) -> DataFrame:
    """The k names with most births; ties to the smaller name in byte order."""
    top = name_totals(names, gender).orderBy(F.desc("births"), F.asc("name")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("births"), F.asc("name")))
    return top.select(rank.cast("int").alias("rank"), "name", "births")


def rarest_name_by_total(names: DataFrame, gender: str = "F") -> DataFrame:
    return name_totals(names, gender).orderBy(F.asc("births"), F.asc("name")).limit(1)


def approx_distinct_names(names: DataFrame, rsd: float = 0.01) -> DataFrame:
    return names.agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("n_names"))


def name_share_by_year(names: DataFrame, name: str = "Mary", gender: str | None = "F") -> DataFrame:
    """Per year: births, births with ``name`` and their percentage."""
    rows = names if gender is None else names.where(F.col("gender") == gender)
    per_year = rows.groupBy("year").agg(
        F.sum("count").cast("bigint").alias("births"),
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("count"))), F.lit(0)).cast("bigint")
        .alias("mary_births"))
    return per_year.withColumn("pct", F.lit(100.0) * F.col("mary_births") / F.col("births"))


def _record_order(first: F.Column) -> list[F.Column]:
    return [first, F.asc("id"), F.asc("name"), F.asc("state"), F.asc("year")]


def baby_name_report(names: DataFrame) -> DataFrame:
    """All seven answers as ``(question, rank, key, value)`` rows."""
    rows = parsed_names(names)
    one = F.lit(1).cast("int").alias("rank")

    rarest = (rows.where(F.col("gender") == "F").orderBy(*_record_order(F.asc("count"))).limit(1)
              .select(F.lit("rarest_female_record").alias("question"), one,
                      F.col("name").alias("key"), F.col("count").cast("double").alias("value")))
    top_order = _record_order(F.desc("count"))
    top = (rows.where(F.col("gender") == "M").orderBy(*top_order).limit(10)
           .select(F.lit("top_male_records").alias("question"),
                   F.row_number().over(Window.orderBy(*top_order)).cast("int").alias("rank"),
                   F.col("name").alias("key"), F.col("count").cast("double").alias("value")))
    # One stored summary per (year, state) serves the per-year, per-state and
    # total answers; record rankings and the distinct-name count read the rows.
    summary = materialize_if_costly(rows.groupBy("year", "state").agg(
        F.sum(F.when(F.col("gender") == "F", F.col("count"))).alias("girls"),
        F.sum(F.when(F.col("name") == "Mary", F.col("count"))).alias("mary"),
        F.sum("count").alias("births")), "name-summary")
    state = (summary.where(F.col("year") == 1946).groupBy("state").agg(F.sum("births").alias("n"))
             .orderBy(F.desc("n"), F.asc("state")).limit(1)
             .select(F.lit("top_state_1946").alias("question"), one,
                     F.col("state").alias("key"), F.col("n").cast("double").alias("value")))
    per_year = summary.groupBy("year").agg(F.sum("girls").alias("girls"), F.sum("mary").alias("mary"),
                                           F.sum("births").alias("births"))
    by_year = Window.orderBy("year")
    year_rank = F.row_number().over(by_year).cast("int").alias("rank")
    girls = (per_year.where(F.col("girls").isNotNull())
             .select(F.lit("girls_by_year").alias("question"), year_rank,
                     F.col("year").cast("string").alias("key"), F.col("girls").cast("double").alias("value")))
    mary = per_year.select(
        F.lit("mary_share_by_year").alias("question"), year_rank,
        F.col("year").cast("string").alias("key"),
        (F.lit(100.0) * F.coalesce(F.col("mary"), F.lit(0)) / F.col("births")).alias("value"))
    total = summary.agg(F.sum("births").alias("births")).select(
        F.lit("total_births").alias("question"), one,
        F.lit(None).cast("string").alias("key"), F.col("births").cast("double").alias("value"))
    distinct = rows.agg(F.count_distinct("name").alias("names")).select(
        F.lit("distinct_names").alias("question"), one,
        F.lit(None).cast("string").alias("key"), F.col("names").cast("double").alias("value"))
    return (rarest.unionByName(top).unionByName(state).unionByName(girls)
            .unionByName(mary).unionByName(total).unionByName(distinct))


def births_total(names: DataFrame) -> DataFrame:
    return names.agg(F.sum("count").cast("bigint").alias("births"))


def births_by_year(names: DataFrame, gender: str | None = "F") -> DataFrame:
    """Births per year, of one gender or (``None``) of all."""
    rows = names if gender is None else names.where(F.col("gender") == gender)
    return rows.groupBy("year").agg(F.sum("count").cast("bigint").alias("births"))


def distinct_names(names: DataFrame) -> DataFrame:
    return names.agg(F.count_distinct("name").alias("n_names"))


def top_state_in_year(names: DataFrame, year: int = 1946) -> DataFrame:
    """The state with most births (both genders) in ``year``; ties to the smaller state."""
    return (names.where(F.col("year") == year).groupBy("state")
            .agg(F.sum("count").cast("bigint").alias("births"))
            .orderBy(F.desc("births"), F.asc("state")).limit(1))


def top_names(names: DataFrame, gender: str = "M", k: int = 10, level: str = "record") -> DataFrame:
    """The k largest counts: single records (``level="record"``, ties by id, name,
    state, year) or per-name totals (``level="name"``)."""
    if level == "name":
        return top_names_by_total(names, gender, k)
    order = _record_order(F.desc("count"))
    top = names.where(F.col("gender") == gender).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *NAME_FIELDS)


def rarest_name(names: DataFrame, gender: str = "F", level: str = "record") -> DataFrame:
    if level == "name":
        return rarest_name_by_total(names, gender)
    return names.where(F.col("gender") == gender).orderBy(*_record_order(F.asc("count"))).limit(1)
