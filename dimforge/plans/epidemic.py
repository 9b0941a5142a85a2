"""Country-level epidemic mart: history, population, beds, posts and summary.

Inputs are the raw tables; outputs are conformed to the country list: a
free-text country is resolved by its name or either code, and a resolved row
takes the list's canonical name unless the list's 3-letter code is missing.
Lookups (country list, gazetteer) are joined plainly: Spark broadcasts them while they are
small, and fact-sized inputs (case reports, posts) are aggregated before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import (
    blank_to_null,
    canonical_fallback,
    int_div,
    parse_report_date,
    round_half_away,
    scale_half_away,
)
from dimforge.operators.matching import attribute_posts_to_countries, resolve_country_text
from dimforge.operators.windows import join_previous_day, latest_rows

MEASURES = ["confirmed_cases", "deaths", "recovered", "active_cases"]


def dated_case_rows(cases: DataFrame) -> DataFrame:
    """Case rows with a country and a readable date, blank text treated as NULL."""
    rows = cases.select(
        blank_to_null("country").alias("country"),
        blank_to_null("date_of_record").alias("date_text"),
        "confirmed",
        "deaths",
        "recovered",
    ).where(F.col("country").isNotNull() & F.col("date_text").isNotNull())
    return rows.withColumn("reported_date", parse_report_date("date_text")).where(
        F.col("reported_date").isNotNull()
    ).drop("date_text")


def cases_history(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily cumulative cases per resolved country.

    Regions are summed per (country, country_code, reported_date); a case row
    matching k country-list rows counts k times. active = confirmed -
    (deaths + recovered), taken on the sums (NULL if any part is NULL).
    """
    return cases_history_from_dated(dated_case_rows(cases), codes)


def cases_history_from_dated(dated: DataFrame, codes: DataFrame) -> DataFrame:
    """:func:`cases_history` over rows that already carry a parsed ``reported_date``."""
    rows = dated.select("country", "reported_date", "confirmed", "deaths", "recovered").where(
        F.col("country").isNotNull() & F.col("reported_date").isNotNull()
    )
    resolved = resolve_country_text(rows, "country", codes)
    summed = resolved.groupBy("country", "country_code", "reported_date").agg(
        F.sum("confirmed").alias("confirmed_cases"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
    )
    return summed.select(
        "country",
        "country_code",
        "reported_date",
        F.col("confirmed_cases").cast("int").alias("confirmed_cases"),
        F.col("deaths").cast("int").alias("deaths"),
        F.col("recovered").cast("int").alias("recovered"),
        (F.col("confirmed_cases") - (F.col("deaths") + F.col("recovered"))).cast("int").alias("active_cases"),
    )


def _code_lookup(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("country").alias("_canon"), F.col("alpha_3_code").alias("_code"))


def country_population(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Population per country: canonical name via the 3-letter code, source code kept."""
    rows = population.where(
        F.col("population").isNotNull() & F.col("alpha_3_code").isNotNull() & F.col("country").isNotNull()
    )
    joined = rows.join(_code_lookup(codes), F.col("alpha_3_code") == F.col("_code"), "left")
    return joined.select(
        canonical_fallback("_canon", "_code", "country").alias("country"),
        F.col("alpha_3_code").alias("country_code"),
        F.col("population").cast("long").alias("population"),
    ).distinct()


def country_hospital_beds(beds: DataFrame, population: DataFrame, codes: DataFrame) -> DataFrame:
    """Beds per country and report year, from a whole-number rate per 1,000.

    total_beds = rate x population / 1000, rounded half away from zero, using
    the population table's row for the same code (beds without one are
    dropped). Every report year is kept.
    """
    rated = beds.where(
        F.col("country_code").isNotNull() & F.col("hospital_beds_per_1000").isNotNull()
    ).select(
        "country_code",
        "year",
        round_half_away("hospital_beds_per_1000").cast("int").alias("rate"),
    )
    people = population.where(F.col("country").isNotNull()).select(
        F.col("country").alias("pop_country"), F.col("alpha_3_code").alias("_pop_code"), "population"
    )
    paired = rated.join(people, F.col("country_code") == F.col("_pop_code"))
    totals = paired.select(
        "pop_country",
        "country_code",
        "year",
        "rate",
        scale_half_away(F.col("rate").cast("long") * F.col("population"), "0.001").cast("int").alias("total_beds"),
    ).distinct()
    joined = totals.join(_code_lookup(codes), F.col("country_code") == F.col("_code"), "left")
    return joined.select(
        canonical_fallback("_canon", "_code", "pop_country").alias("country"),
        "country_code",
        F.col("year").cast("string").alias("year_of_report"),
        F.col("rate").alias("hospital_beds_per_1000"),
        "total_beds",
    )


def latest_bed_year(beds_table: DataFrame) -> DataFrame:
    """Each country's rows of its most recent report year (ties kept)."""
    with_year = beds_table.withColumn("_year", F.col("year_of_report").cast("int"))
    return latest_rows(with_year, ["country"], "_year").drop("_year")


def country_tweets(tweets: DataFrame, places: DataFrame, codes: DataFrame) -> DataFrame:
    """Posts attributed to every country a gazetteer rule finds (see matching)."""
    return attribute_posts_to_countries(
        tweets, places, codes, carry=["tweet_id", "tweet", "time"]
    ).select("country", "country_code", "tweet_id", "tweet", "time")


def tweet_share(tweets_table: DataFrame) -> DataFrame:
    """Per country, floor(n x 100 / N) as float: n non-NULL post texts, N their total.

    The grouped input has one row per country, so the total over all
    countries is a window over a small frame.
    """
    counts = tweets_table.groupBy("country").agg(F.count("tweet").alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select(
        F.col("country").alias("_share_country"),
        int_div(F.col("_n") * 100, total).cast("float").alias("percentage_tweets_per_sample"),
    )


def cases_summary(
    history: DataFrame,
    population_table: DataFrame,
    beds_table: DataFrame,
    tweets_table: DataFrame,
) -> DataFrame:
    """Latest day per country with day-over-day changes, ratios, beds, share and rank.

    Joins match country names; repeated partners fan out. The rank is
    1 + the number of joined rows with more confirmed cases (NULL counts as
    the most), computed before duplicate rows are removed.
    """
    latest = latest_rows(history, ["country"], "reported_date")
    with_prev = join_previous_day(latest, history, ["country"], "reported_date", MEASURES, "prev_")
    people = population_table.select(F.col("country").alias("_p_country"), "population")
    beds = beds_table.select(F.col("country").alias("_b_country"), F.col("total_beds").alias("total_hospital_beds"))
    joined = (
        with_prev.join(people, F.col("country") == F.col("_p_country"), "left")
        .join(beds, F.col("country") == F.col("_b_country"), "left")
        .join(tweet_share(tweets_table), F.col("country") == F.col("_share_country"), "left")
    )
    ranked = joined.select(
        F.rank().over(Window.orderBy(F.col("confirmed_cases").desc_nulls_first())).cast("int").alias("rank_by_confirmed_cases"),
        "country",
        "country_code",
        "reported_date",
        "confirmed_cases",
        (F.col("confirmed_cases") - F.col("prev_confirmed_cases")).cast("int").alias("new_confirmed_cases_from_previous_day"),
        "deaths",
        (F.col("deaths") - F.col("prev_deaths")).cast("int").alias("new_deaths_from_previous_day"),
        "recovered",
        (F.col("recovered") - F.col("prev_recovered")).cast("int").alias("new_recovered_from_previous_day"),
        "active_cases",
        (F.col("active_cases") - F.col("prev_active_cases")).cast("int").alias("new_active_cases_from_previous_day"),
        int_div(F.col("active_cases").cast("long") * 1_000_000, F.col("population")).cast("int").alias("active_cases_per_1_million"),
        F.col("population").cast("long").alias("population"),
        scale_half_away("active_cases", "0.05").cast("int").alias("approx_cases_needing_hospital_beds"),
        F.col("total_hospital_beds").cast("int").alias("total_hospital_beds"),
        F.col("percentage_tweets_per_sample").cast("float").alias("percentage_tweets_per_sample"),
    )
    return ranked.distinct()
