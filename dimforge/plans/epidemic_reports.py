"""Reports over the epidemic mart and its lookups.

They answer the questions a data team asks of the conformed tables: which
lookup values are ambiguous, which inputs fail to resolve, how complete and
how consistent each country's series is, and how cases relate to population,
beds and posts. Country-day tables are small (countries x days), so windows
over a country's days are cheap; raw inputs are only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.functions import blank_to_null, parse_report_date, safe_ratio, utc_date_of_timestamp
from dimforge.operators.matching import alias_rows, resolve_country_text
from dimforge.operators.spelling import within_one_edit
from dimforge.operators.windows import join_previous_day, top_k_with_ties


def iso_alias_conflicts(codes: DataFrame) -> DataFrame:
    """Names or codes carried by more than one country-list row."""
    aliases = alias_rows(codes, ["country", "alpha_2_code", "alpha_3_code"], ["index"]).where(
        F.col("alias") != ""
    )
    return (
        aliases.groupBy("alias")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def gazetteer_ambiguous_cities(places: DataFrame) -> DataFrame:
    """City names that belong to more than one country."""
    named = places.where(F.col("country").isNotNull())
    return (
        named.groupBy("city")
        .agg(F.countDistinct("country").alias("countries"), F.count(F.lit(1)).alias("places"))
        .where(F.col("countries") > 1)
    )


def unresolved_case_countries(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Case-report country texts that equal no country name or code, with row counts."""
    texts = cases.select(blank_to_null("country").alias("country_text")).where(
        F.col("country_text").isNotNull()
    )
    known = alias_rows(codes, ["country", "alpha_2_code", "alpha_3_code"], []).select(
        F.col("alias").alias("country_text")
    ).distinct()
    return (
        texts.join(known, "country_text", "left_anti")
        .groupBy("country_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def population_unmatched_codes(population: DataFrame, codes: DataFrame) -> DataFrame:
    """Population rows whose 3-letter code is NULL or not in the country list."""
    known = codes.select(F.col("alpha_3_code")).where(F.col("alpha_3_code").isNotNull()).distinct()
    rows = population.select("index", "country", "alpha_3_code", "population")
    missing_code = rows.where(F.col("alpha_3_code").isNull())
    unknown_code = rows.where(F.col("alpha_3_code").isNotNull()).join(
        known, "alpha_3_code", "left_anti"
    )
    return missing_code.unionByName(unknown_code).select("index", "country", "alpha_3_code", "population")


def country_day_totals(history: DataFrame) -> DataFrame:
    """Per (country name, date), measure totals over country codes (NULL if all NULL)."""
    return history.groupBy("country", "reported_date").agg(
        F.sum("confirmed_cases").alias("confirmed"),
        F.sum("deaths").alias("deaths"),
        F.sum("recovered").alias("recovered"),
        F.sum("active_cases").alias("active"),
    )


def latest_country_totals(history: DataFrame) -> DataFrame:
    """Each country's greatest reported date and the totals on that date."""
    totals = country_day_totals(history)
    latest = F.max("reported_date").over(Window.partitionBy("country"))
    return (
        totals.withColumn("latest_date", latest)
        .where(F.col("reported_date") == F.col("latest_date"))
        .drop("reported_date")
    )


def stale_country_report(history: DataFrame) -> DataFrame:
    """Countries whose latest report is older than the newest date overall."""
    newest = history.select(F.max("reported_date")).scalar()
    per_country = history.groupBy("country").agg(F.max("reported_date").alias("latest_date"))
    return per_country.select(
        "country", "latest_date", F.datediff(newest, F.col("latest_date")).cast("int").alias("days_behind")
    ).where(F.col("days_behind") > 0)


def case_date_gaps(history: DataFrame) -> DataFrame:
    """First and last day per country and the calendar days in between without a report."""
    spans = history.groupBy("country").agg(
        F.min("reported_date").alias("first_date"),
        F.max("reported_date").alias("last_date"),
        F.countDistinct("reported_date").alias("days_reported"),
    )
    return spans.select(
        "country",
        "first_date",
        "last_date",
        F.col("days_reported").cast("int").alias("days_reported"),
        (F.datediff("last_date", "first_date") + 1 - F.col("days_reported")).cast("int").alias("missing_days"),
    )


def _with_new_confirmed(totals: DataFrame) -> DataFrame:
    """Country-day totals with the previous calendar day's confirmed total."""
    return join_previous_day(totals, totals, ["country"], "reported_date", ["confirmed"], "prev_")


def cumulative_corrections(history: DataFrame) -> DataFrame:
    """Country-days whose confirmed total fell below the previous day's."""
    paired = _with_new_confirmed(country_day_totals(history))
    return paired.where(F.col("confirmed") < F.col("prev_confirmed")).select(
        "country",
        "reported_date",
        F.col("confirmed").cast("long").alias("confirmed"),
        F.col("prev_confirmed").cast("long").alias("previous_confirmed"),
    )


def daily_case_deltas(history: DataFrame) -> DataFrame:
    """Day-over-day change of each measure per history row (same country name)."""
    measures = ["confirmed_cases", "deaths", "recovered", "active_cases"]
    paired = join_previous_day(history, history, ["country"], "reported_date", measures, "prev_")
    names = {"confirmed_cases": "new_confirmed", "deaths": "new_deaths", "recovered": "new_recovered",
             "active_cases": "new_active"}
    return paired.select(
        "country",
        "country_code",
        "reported_date",
        *[(F.col(m) - F.col(f"prev_{m}")).cast("int").alias(names[m]) for m in measures],
    )


def daily_new_confirmed(history: DataFrame) -> DataFrame:
    """Per country and day: the confirmed total and its change from the previous day."""
    paired = _with_new_confirmed(country_day_totals(history))
    return paired.select(
        "country",
        "reported_date",
        F.col("confirmed").cast("long").alias("confirmed_total"),
        (F.col("confirmed") - F.col("prev_confirmed")).cast("long").alias("new_confirmed"),
    )


def rolling_7day_new_cases(history: DataFrame) -> DataFrame:
    """Seven-day mean of non-NULL daily new confirmed cases, per country and day."""
    daily = daily_new_confirmed(history)
    week = (
        Window.partitionBy("country")
        .orderBy(F.unix_date("reported_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("avg_new_7d", F.avg("new_confirmed").over(week))


def case_fatality_latest(history: DataFrame) -> DataFrame:
    """Deaths over confirmed cases per country at its latest reported day."""
    latest = latest_country_totals(history)
    return latest.select(
        "country",
        "latest_date",
        F.col("confirmed").cast("long").alias("confirmed"),
        F.col("deaths").cast("long").alias("deaths"),
        safe_ratio("deaths", "confirmed").alias("fatality_rate"),
    )


def cases_per_million_daily(history: DataFrame, population_table: DataFrame) -> DataFrame:
    """Confirmed and active cases per million inhabitants per country and day."""
    totals = country_day_totals(history)
    people = population_table.groupBy("country").agg(F.max("population").alias("population"))
    joined = totals.join(people, "country", "left")
    return joined.select(
        "country",
        "reported_date",
        F.col("population").cast("long").alias("population"),
        safe_ratio(F.col("confirmed").cast("double") * 1e6, "population").alias("confirmed_per_million"),
        safe_ratio(F.col("active").cast("double") * 1e6, "population").alias("active_per_million"),
    )


def bed_pressure_latest(history: DataFrame, latest_beds: DataFrame) -> DataFrame:
    """Estimated hospital demand (5% of active cases) against total beds, latest day."""
    latest = latest_country_totals(history)
    beds = latest_beds.groupBy("country").agg(F.max("total_beds").alias("beds"))
    joined = latest.join(beds, "country", "left")
    demand = F.col("active").cast("double") * 0.05
    return joined.select(
        "country",
        "latest_date",
        F.col("active").cast("long").alias("active"),
        F.col("beds").cast("long").alias("beds"),
        demand.alias("demand"),
        safe_ratio(demand, "beds").alias("pressure"),
    )


def tweets_per_country_daily(tweets_table: DataFrame) -> DataFrame:
    """Distinct attributed posts per country and UTC day."""
    return (
        tweets_table.where(F.col("time").isNotNull())
        .select("country", utc_date_of_timestamp("time").alias("tweet_date"), "tweet_id")
        .groupBy("country", "tweet_date")
        .agg(F.countDistinct("tweet_id").alias("tweets"))
    )


def case_tweet_correlation(history: DataFrame, tweets_table: DataFrame) -> DataFrame:
    """Pearson correlation of daily new cases and daily attributed posts, per country."""
    daily = daily_new_confirmed(history).where(F.col("new_confirmed").isNotNull())
    posts = tweets_per_country_daily(tweets_table).select(
        F.col("country").alias("_t_country"), F.col("tweet_date").alias("_t_date"), F.col("tweets")
    )
    joined = daily.join(
        posts,
        (F.col("country") == F.col("_t_country")) & (F.col("reported_date") == F.col("_t_date")),
        "left",
    ).select("country", "new_confirmed", F.coalesce("tweets", F.lit(0)).cast("double").alias("posts"))
    stats = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop(F.col("new_confirmed").cast("double"), "posts").alias("_cov"),
        F.stddev_pop(F.col("new_confirmed").cast("double")).alias("_sd_cases"),
        F.stddev_pop("posts").alias("_sd_posts"),
    )
    countries = history.select("country").distinct()
    return countries.join(stats, "country", "left").select(
        "country",
        F.coalesce("days", F.lit(0)).cast("int").alias("days"),
        F.when(
            (F.col("days") >= 3) & (F.col("_sd_cases") > 0) & (F.col("_sd_posts") > 0),
            F.col("_cov") / (F.col("_sd_cases") * F.col("_sd_posts")),
        ).alias("correlation"),
    )


def tweet_dedupe(tweets: DataFrame) -> DataFrame:
    """Per post id: deliveries, distinct files and distinct versions (NULL equals NULL).

    Versions are told apart by a SHA-256 digest of the row, so no post text is shuffled.
    """
    content = F.struct(*(F.col(c).cast("string") for c in tweets.columns if c != "source_file"))
    return tweets.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("files"),
        F.countDistinct(F.sha2(F.to_json(content), 256)).alias("versions"),
    )


def top_tweeters(tweets: DataFrame, k: int = 20) -> DataFrame:
    """Authors with the most distinct posts, top k with ties kept."""
    counts = tweets.groupBy("user_id").agg(F.countDistinct("tweet_id").alias("tweets"))
    return top_k_with_ties(counts, "tweets", k).select("user_id", "tweets", "rank")


def tweet_language_share_daily(tweets: DataFrame) -> DataFrame:
    """Distinct posts per UTC day and profile language, and their share of the day."""
    dated = tweets.select(
        utc_date_of_timestamp("time").alias("tweet_date"), "user_language", "tweet_id"
    )
    per_language = dated.groupBy("tweet_date", "user_language").agg(
        F.countDistinct("tweet_id").alias("tweets")
    )
    per_day = dated.groupBy("tweet_date").agg(F.countDistinct("tweet_id").alias("_day_tweets"))
    return per_language.join(per_day, per_language["tweet_date"].eqNullSafe(per_day["tweet_date"])).select(
        per_language["tweet_date"],
        "user_language",
        "tweets",
        safe_ratio("tweets", "_day_tweets").alias("share"),
    )


def reporting_regions_daily(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Per resolved country and day: case rows, distinct reporting regions and rows with a confirmed count.

    A fall in a country's cumulative total can be a correction or a region
    that stopped reporting; the region count tells them apart. Country and
    date are read as for the case history (a row matching k country-list rows
    counts k times); a NULL or blank state is the country-level region and
    counts as one region.
    """
    rows = cases.select(
        blank_to_null("state").alias("region"),
        blank_to_null("country").alias("country"),
        blank_to_null("date_of_record").alias("date_text"),
        "confirmed",
    ).where(F.col("country").isNotNull() & F.col("date_text").isNotNull())
    dated = rows.withColumn("reported_date", parse_report_date("date_text")).where(
        F.col("reported_date").isNotNull()
    )
    resolved = resolve_country_text(dated.select("region", "country", "reported_date", "confirmed"), "country", codes)
    return resolved.groupBy("country", "country_code", "reported_date").agg(
        F.count(F.lit(1)).alias("report_rows"),
        (
            F.countDistinct("region")
            + F.max(F.when(F.col("region").isNull(), F.lit(1)).otherwise(F.lit(0)))
        ).alias("regions"),
        F.count("confirmed").alias("confirmed_rows"),
    )


def case_region_dropouts(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Regions whose reports end before their country's last reported day, with their last counts.

    Countries and dates are read as for the case history; a NULL or blank
    state is the country-level region. A region's last counts are the
    greatest confirmed, deaths and recovered reported on its last day, so
    repeated and restated rows count once. A country total that falls
    because a region stopped reporting shows up here, not as a correction.
    """
    rows = cases.select(
        blank_to_null("state").alias("region"),
        blank_to_null("country").alias("country"),
        blank_to_null("date_of_record").alias("date_text"),
        "confirmed",
        "deaths",
        "recovered",
    ).where(F.col("country").isNotNull() & F.col("date_text").isNotNull())
    dated = rows.withColumn("reported_date", parse_report_date("date_text")).where(
        F.col("reported_date").isNotNull()
    )
    resolved = resolve_country_text(
        dated.select("region", "country", "reported_date", "confirmed", "deaths", "recovered"), "country", codes
    )
    daily = resolved.groupBy("country", "country_code", "region", "reported_date").agg(
        F.max("confirmed").alias("confirmed"), F.max("deaths").alias("deaths"), F.max("recovered").alias("recovered")
    )
    last = daily.groupBy("country", "country_code", "region").agg(
        F.max(F.struct("reported_date", "confirmed", "deaths", "recovered")).alias("_last")
    )
    country_last = daily.groupBy("country", "country_code").agg(F.max("reported_date").alias("country_last_date"))
    joined = last.join(
        country_last,
        last["country"].eqNullSafe(country_last["country"]) & last["country_code"].eqNullSafe(country_last["country_code"]),
    ).select(last["country"], last["country_code"], "region", "_last", "country_last_date")
    return joined.where(F.col("_last.reported_date") < F.col("country_last_date")).select(
        "country",
        "country_code",
        "region",
        F.col("_last.reported_date").alias("last_reported_date"),
        "country_last_date",
        F.col("_last.confirmed").alias("confirmed"),
        F.col("_last.deaths").alias("deaths"),
        F.col("_last.recovered").alias("recovered"),
    )


def case_totals_carried(cases: DataFrame, codes: DataFrame) -> DataFrame:
    """Daily totals per country with every region's latest numbers carried forward, so that a missing report lowers nothing.

    Countries and dates are read as for the case history; a region is a state and its position.
    Each report counts as a change against the region's last number. Changes add up to the same
    totals as carried numbers, without a row for every region and day. A total is NULL as long
    as no region has reported that measure.
    """
    measures = {"confirmed": "confirmed_cases", "deaths": "deaths", "recovered": "recovered"}
    rows = cases.select(
        blank_to_null("country").alias("country"), parse_report_date(blank_to_null("date_of_record")).alias("reported_date"),
        blank_to_null("state").alias("state"), "lat", "long", *measures,
    ).where("country IS NOT NULL AND reported_date IS NOT NULL")
    region = ["country", "state", "lat", "long"]
    daily = resolve_country_text(rows, "country", codes).groupBy(*region, "reported_date").agg(*(F.max(m).cast("long").alias(m) for m in measures))
    earlier = Window.partitionBy(*region).orderBy("reported_date").rowsBetween(Window.unboundedPreceding, -1)
    last = {m: F.coalesce(F.last(m, ignorenulls=True).over(earlier), F.lit(0)) for m in measures}
    changes = daily.select("country", "reported_date", *((F.col(m) - last[m]).alias(m) for m in measures))
    by_day = changes.groupBy("country", "reported_date").agg(*(F.sum(m).alias(m) for m in measures))
    days = Window.partitionBy("country").orderBy("reported_date")
    until = F.coalesce(F.date_sub(F.lead("reported_date").over(days), 1), F.col("reported_date"))
    totals = by_day.select("country", "reported_date", until.alias("_until"), *(F.sum(m).over(days).alias(name) for m, name in measures.items()))
    return totals.select(
        "country", F.explode(F.sequence("reported_date", "_until")).alias("reported_date"), *measures.values(),
        (F.col("confirmed_cases") - (F.col("deaths") + F.col("recovered"))).alias("active_cases"),
    )


def country_rank_history(history: DataFrame) -> DataFrame:
    """For every report day, the countries ranked by the confirmed cases of their latest report.

    Each report stands for the calendar days up to the country's next one, so that days meet
    reports in a join on equal dates. A missing number ranks first.
    """
    totals = history.groupBy("country", "reported_date").agg(F.sum("confirmed_cases").alias("confirmed_cases"))
    days = history.select(F.col("reported_date").alias("run_date")).distinct()
    last_day = days.select(F.max("run_date")).scalar()
    following = F.lead("reported_date").over(Window.partitionBy("country").orderBy("reported_date"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    carried = totals.withColumn("_until", until).select(
        F.explode(F.sequence("reported_date", "_until")).alias("run_date"), "country", "reported_date", "confirmed_cases"
    ).join(days, "run_date", "left_semi")
    by_cases = Window.partitionBy("run_date").orderBy(F.col("confirmed_cases").desc_nulls_first())
    ranked = carried.withColumn("rank", F.rank().over(by_cases))
    before = F.lag("rank").over(Window.partitionBy("country").orderBy("run_date"))
    return ranked.select(
        "run_date", "country", "reported_date", "confirmed_cases", "rank", (before - F.col("rank")).alias("rank_change")
    )


#: Character entities of post texts; the ampersand comes last, so that none is decoded twice.
ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&"))
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def trending_terms_weekly(tweets: DataFrame, k: int = 20) -> DataFrame:
    """Per week, the ``k`` words whose number of posts grew most against the week before, ties included.

    Ranks come from counts of equal gains, so no task orders a week's whole vocabulary.
    """
    text = F.col("tweet")
    for entity, character in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    found = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    week = F.to_date(F.date_trunc("week", "time")).alias("week_start")
    words = tweets.where("tweet IS NOT NULL").select("tweet_id", week, F.explode(found).alias("word")).distinct()
    counts = words.groupBy("word", "week_start").agg(F.count(F.lit(1)).alias("posts"))
    earlier = Window.partitionBy("word").orderBy("week_start")
    is_next = F.date_add(F.lag("week_start").over(earlier), 7) == F.col("week_start")
    previous = F.when(is_next, F.lag("posts").over(earlier)).otherwise(0)
    gains = counts.withColumn("previous_posts", previous).withColumn("gain", F.col("posts") - F.col("previous_posts"))
    risen = gains.where("gain > 0")
    above = Window.partitionBy("week_start").orderBy(F.desc("gain")).rowsBetween(Window.unboundedPreceding, -1)
    levels = risen.groupBy("week_start", "gain").agg(F.count(F.lit(1)).alias("_words"))
    top = levels.withColumn("_above", F.coalesce(F.sum("_words").over(above), F.lit(0))).where(F.col("_above") < k)
    return risen.join(top, ["week_start", "gain"]).select(
        "week_start", "word", "posts", "previous_posts", "gain", (F.col("_above") + 1).cast("int").alias("rank")
    )


def country_spelling_repair(reports: DataFrame, posts: DataFrame, codes: DataFrame) -> DataFrame:
    """Texts that match no country, with every country name that one typing error makes of them.

    Texts are the countries of case reports and the parts between commas of the posts'
    locations. ``case_rows`` counts the reports and ``posts`` the distinct posts that hold one.
    """
    none = F.lit(0).cast("long")
    reported = reports.groupBy(F.col("country").alias("text")).agg(F.count(F.lit(1)).alias("case_rows"), none.alias("posts"))
    parts = posts.select("tweet_id", F.explode(F.transform(F.split("user_location", ","), lambda part: F.trim(part))).alias("text"))
    posted = parts.groupBy("text").agg(none.alias("case_rows"), F.count_distinct("tweet_id").alias("posts"))
    texts = reported.unionByName(posted).groupBy("text").agg(F.sum("case_rows").alias("case_rows"), F.sum("posts").alias("posts"))
    known = alias_rows(codes, ["country", "alpha_2_code", "alpha_3_code"], []).withColumnRenamed("alias", "text")
    unknown = texts.where(F.trim("text") != "").join(known, "text", "left_anti")
    return within_one_edit(unknown, "text", codes, "country").select("text", "country", "edits", "case_rows", "posts")
