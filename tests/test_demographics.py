import pytest

from conftest import table_dirs
from oracle import assert_same
from tidewater.operators import deaths, names
from tidewater.operators import demographics_sql as S
from tidewater.plans import demographics as P

CASES = [
    (P.mortality_report, S.MORTALITY_REPORT_SQL),
    (P.deaths_by_month_men, S.DEATHS_BY_MONTH_MEN_SQL),
    (P.peak_weekday_men_over_50, S.PEAK_WEEKDAY_MEN_OVER_50_SQL),
    (P.baby_name_report, S.BABY_NAME_REPORT_SQL),
    (P.births_by_id, S.BIRTHS_BY_ID_SQL),
    (P.top_names_by_total, S.TOP_NAMES_BY_TOTAL_SQL),
    (P.rarest_female_name_by_total, S.RAREST_FEMALE_NAME_BY_TOTAL_SQL),
    (P.mary_female_share_by_year, S.MARY_FEMALE_SHARE_BY_YEAR_SQL),
    (P.births_by_year, S.BIRTHS_BY_YEAR_SQL),
    (P.top_state_in_year, S.TOP_STATE_IN_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_demographic_jobs_match_sql(spark, data_root, job, sql):
    for d in table_dirs(data_root):
        assert_same(job(spark, d), d, sql)


DEATH_COLS = ("record_id bigint, month_of_death int, sex string, age int, marital_status string, "
              "day_of_week int, manner_of_death int, autopsy string")


def test_mortality_edge_cases(spark):
    rows = [
        (1, 6, "F", 44, "M", 1, 1, "Y"),
        (2, 6, "M", 45, "M", 2, 1, "y"),      # lower-case y does not count
        (3, 7, "M", 50, "M", 2, 2, "N"),
        (4, 7, "M", 51, "M", 2, 3, "Y"),
        (5, 7, "M", 64, "S", 3, None, "U"),
        (6, None, "M", 65, "M", 3, 1, "Y"),  # empty month
        (6, None, "M", 65, "M", 3, 1, "Y"),  # repeated record counts again
        (7, 8, "F", None, "M", 4, 1, "N"),
    ]
    df = spark.createDataFrame(rows, DEATH_COLS)
    report = {(r.question, r.key): r.value for r in deaths.mortality_report(df).collect()}
    assert report[("women_june", None)] == 1
    assert report[("autopsied", None)] == 4
    assert report[("accidents", None)] == 5
    assert report[("distinct_ages", None)] == 6
    assert report[("peak_weekday_over_50", 3)] == 3       # ages 51, 64, 65, 65: day 2 has 1, day 3 has 3
    assert report[("deaths_45_64_by_month", 6)] == 1
    assert report[("deaths_45_64_by_month", 7)] == 3
    assert report[("deaths_45_64_by_month", 1)] is None
    shares = {k: v for (q, k), v in report.items() if q == "married_men_45_64_month_share" and v is not None}
    assert shares == pytest.approx({6: 1 / 3, 7: 2 / 3})
    months = deaths.deaths_by_month(df, sex="M").collect()
    assert len(months) == 12


def test_peak_weekday_ties_to_smallest_code(spark):
    rows = [(i, 1, "M", 60, "M", d, 1, "N") for i, d in enumerate([5, 5, 2, 2, 9])]
    got = deaths.peak_weekday(spark.createDataFrame(rows, DEATH_COLS), sex="M").collect()
    assert [(r.day_of_week, r.n_deaths) for r in got] == [(2, 2)]
    empty = deaths.peak_weekday(spark.createDataFrame([], DEATH_COLS), sex="M").collect()
    assert empty == []


def test_name_rankings_by_record_and_by_total(spark):
    rows = [(1, "Ann", 1946, "F", "AK", 9), (2, "Ann", 1947, "F", "AL", 9), (3, "Bea", 1946, "F", "AK", 10),
            (4, "Carl", 1946, "M", "AK", 30), (5, "Dan", 1946, "M", "AL", 20), (5, "Dan", 1946, "M", "AZ", 20),
            (7, "MARY", 1946, "F", "AK", 5), (8, "Mary", 1946, "F", "AK", 6), (9, "Mary ", 1946, "F", "AK", 7)]
    df = spark.createDataFrame(rows, "id bigint, name string, year int, gender string, state string, count int")
    top = [(r.rank, r.name, r.births) for r in names.top_names_by_total(df, "M").collect()]
    assert top == [(1, "Dan", 40), (2, "Carl", 30)]
    assert tuple(names.rarest_name_by_total(df, "F").first()) == ("MARY", 5)
    report = {(r.question, r.rank): (r.key, r.value) for r in names.baby_name_report(df).collect()}
    assert report[("top_male_records", 1)] == ("Carl", 30.0)
    assert report[("rarest_female_record", 1)] == ("MARY", 5.0)
    assert report[("top_state_1946", 1)] == ("AK", 67.0)
    share = names.name_share_by_year(df, "Mary", "F").where("year = 1946").first()
    assert (share.births, share.mary_births) == (37, 6)
    assert {r.id: r.births for r in names.births_by_id(df).collect()}[5] == 40


def test_single_answers_agree_with_the_report(spark, sf001):
    df = P._deaths(spark, sf001)
    report = {(r.question, r.key): r.value for r in deaths.mortality_report(df).collect()}
    assert deaths.deaths_by_sex_in_month(df).first()[0] == report[("women_june", None)]
    assert deaths.deaths_autopsied(df).first()[0] == report[("autopsied", None)]
    assert deaths.deaths_by_manner(df).first()[0] == report[("accidents", None)]
    assert deaths.deaths_distinct_ages(df).first()[0] == report[("distinct_ages", None)]
    shares = {r.month: r.share for r in deaths.married_male_month_share(df).collect()}
    assert shares == {k: v for (q, k), v in report.items() if q == "married_men_45_64_month_share"}
    nm = P._names(spark, sf001)
    rep = {(r.question, r.rank): (r.key, r.value) for r in names.baby_name_report(nm).collect()}
    assert names.births_total(nm).first()[0] == rep[("total_births", 1)][1]
    assert names.distinct_names(nm).first()[0] == rep[("distinct_names", 1)][1]
    top = names.top_names(nm, "M", 10).collect()
    assert [(r.name, float(r["count"])) for r in top] == [rep[("top_male_records", i)] for i in range(1, 11)]
    assert names.rarest_name(nm, "F").first()["name"] == rep[("rarest_female_record", 1)][0]
    state = names.top_state_in_year(nm, 1946).first()
    assert (state.state, float(state.births)) == rep[("top_state_1946", 1)]


def test_cohort_filter(spark):
    from tidewater.functions.filters import cohort
    df = spark.createDataFrame([(1, "M", 45), (2, "M", 65), (3, "m", 50), (4, "M", None)],
                               "id int, sex string, age int")
    got = [r.id for r in df.where(cohort({"sex": "M"}, {"age": (45, 65)})).collect()]
    assert got == [1]
