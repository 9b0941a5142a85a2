"""Matching free text against lookups: aliases, gazetteer tokens, substrings.

An equality against any of several lookup columns (``x = a or x = b or x = c``)
plans as a nested-loop join. Exploding the lookup to one row per distinct
alias turns it into a hash join on a single key, with the same multiplicity:
a lookup row that carries the value in two columns still matches once, and
two lookup rows that carry it both match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions import canonical_fallback, split_token


#: Characters of a name that select the texts it is compared with.
PREFIX = 3


def alias_rows(lookup: DataFrame, alias_columns: list[str], keep: list[str]) -> DataFrame:
    """One row per (lookup row, distinct non-NULL alias): ``alias`` plus ``keep``."""
    return lookup.select(
        F.explode(F.array_distinct(F.array(*[F.col(c) for c in alias_columns]))).alias("alias"),
        *[F.col(c) for c in keep],
    ).where(F.col("alias").isNotNull())


def resolve_country_text(
    df: DataFrame,
    text_col: str,
    codes: DataFrame,
    out_country: str = "country",
    out_code: str = "country_code",
) -> DataFrame:
    """Resolve a free-text country against the country list by name or code.

    Each row pairs with every country-list row whose name, 2-letter or
    3-letter code equals the text exactly; no match keeps the row once. The
    country becomes the list's name unless unmatched or the matched 3-letter
    code is NULL or '' (then the source text stays); the code is the matched
    3-letter code, NULL when unmatched.
    """
    aliases = alias_rows(
        codes, ["country", "alpha_2_code", "alpha_3_code"], ["country", "alpha_3_code"]
    ).select(
        F.col("alias").alias("_alias"),
        F.col("country").alias("_canon"),
        F.col("alpha_3_code").alias("_code"),
    )
    joined = df.join(aliases, F.col(text_col) == F.col("_alias"), "left")
    others = [c for c in df.columns if c not in (out_country, out_code, text_col)]
    return joined.select(
        *others,
        *([F.col(text_col)] if text_col not in (out_country, out_code) else []),
        canonical_fallback("_canon", "_code", text_col).alias(out_country),
        F.col("_code").alias(out_code),
    )


def substring_pairs(texts: DataFrame, text_col: str, names: DataFrame, name_col: str) -> DataFrame:
    """Pairs ``(text, name)`` where the text contains the name, case-sensitively.

    A name can only start where the text has the name's first characters, so
    each distinct text is exploded into the runs of up to PREFIX characters at
    all of its positions and joined on equality; only those pairs are then
    compared in full.
    """
    text = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    name = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()

    def runs(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1))), lambda i: F.substring("text", i, F.lit(size)))

    starts = F.array_distinct(F.concat(F.array(F.lit("")), *map(runs, range(1, PREFIX + 1))))
    keyed = text.select("text", F.explode(starts).alias("_start"))
    return (
        keyed.join(name.withColumn("_start", F.substring("name", 1, PREFIX)), "_start")
        .where(F.contains("text", "name"))
        .select("text", "name")
        .distinct()
    )


def _join_on_place(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on (place_country, place_iso3) with NULL equal to NULL; left columns first."""
    r = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in ("place_country", "place_iso3") else F.col(c) for c in right.columns]
    )
    cond = [
        left["place_country"].eqNullSafe(r["_r_place_country"]),
        left["place_iso3"].eqNullSafe(r["_r_place_iso3"]),
    ]
    joined = left.join(r, cond, how)
    return joined if how in ("left_anti", "left_semi") else joined.drop("_r_place_country", "_r_place_iso3")


def resolve_place_countries(places: DataFrame, codes: DataFrame) -> DataFrame:
    """Map each distinct gazetteer (country, iso3) pair to canonical names.

    A pair matches every country-list row whose name equals the place country
    or whose 3-letter code equals the place iso3. The result has
    ``place_country, place_iso3, country, country_code``; it is computed on the
    small lookup side only.
    """
    pairs = places.select(
        F.col("country").alias("place_country"), F.col("iso3").alias("place_iso3")
    ).distinct()
    list_rows = codes.select(
        F.col("index").alias("_row"), F.col("country").alias("_canon"), F.col("alpha_3_code").alias("_code")
    )
    by_name = pairs.join(list_rows, F.col("place_country") == F.col("_canon"))
    by_code = pairs.join(list_rows, F.col("place_iso3") == F.col("_code"))
    matched = by_name.unionByName(by_code).distinct()
    unmatched = _join_on_place(
        pairs, matched.select("place_country", "place_iso3").distinct(), "left_anti"
    ).select(
        "place_country",
        "place_iso3",
        F.lit(None).cast("int").alias("_row"),
        F.lit(None).cast("string").alias("_canon"),
        F.lit(None).cast("string").alias("_code"),
    )
    every = matched.unionByName(unmatched)
    return every.select(
        "place_country",
        "place_iso3",
        canonical_fallback("_canon", "_code", "place_country").alias("country"),
        F.col("_code").alias("country_code"),
    ).distinct()


def attribute_posts_to_countries(
    posts: DataFrame, places: DataFrame, codes: DataFrame, location_col: str = "user_location",
    country_col: str = "country", carry: list[str] | None = None,
) -> DataFrame:
    """Attribute each post to every country a gazetteer rule finds.

    The location is split on ', '. A post matches a place when token 1 equals
    its country or city, when token 2 equals its country, iso3 or city, or when
    the post's own country field contains the place country. Places with a
    NULL country are ignored. Matches are canonicalised through the country
    list; posts without a match are dropped. Returns distinct
    ``country, country_code`` plus the ``carry`` columns.
    """
    carry = carry or ["tweet_id", "tweet", "time"]
    named = places.where(F.col("country").isNotNull()).select("city", "country", "iso3")
    resolved = resolve_place_countries(named, codes)

    token_rules = [(1, "country"), (1, "city"), (2, "country"), (2, "iso3"), (2, "city")]
    tokens = reduce(
        DataFrame.unionByName,
        [
            named.select(
                F.lit(pos).alias("_pos"),
                F.col(side).alias("_token"),
                F.col("country").alias("place_country"),
                F.col("iso3").alias("place_iso3"),
            )
            for pos, side in token_rules
        ],
    ).where(F.col("_token").isNotNull())
    token_lookup = (
        _join_on_place(tokens, resolved, "inner")
        .select("_pos", "_token", "country", "country_code")
        .distinct()
    )

    # Substring hits are found on the distinct texts of the country field only
    # and enter the lookup as position 3, keyed by the whole field.
    name_lookup = resolved.select("place_country", "country", "country_code").distinct()
    hits = substring_pairs(posts, country_col, named, "country").select(
        F.col("text").alias("_token"), F.col("name").alias("place_country")
    )
    substring_lookup = hits.join(name_lookup, "place_country").select(
        F.lit(3).alias("_pos"), "_token", "country", "country_code"
    )
    lookup = token_lookup.unionByName(substring_lookup).distinct()

    # One pass over the posts: both location tokens and the country field are
    # matched in a single join, so the wide post columns are read once.
    keyed = posts.select(
        *carry,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("_pos"), split_token(location_col, 1).alias("_token")),
                F.struct(F.lit(2).alias("_pos"), split_token(location_col, 2).alias("_token")),
                F.struct(F.lit(3).alias("_pos"), F.col(country_col).alias("_token")),
            )
        ).alias("_t"),
    ).select(*carry, "_t._pos", "_t._token").where(F.col("_token").isNotNull())
    matched = keyed.join(lookup, ["_pos", "_token"]).select("country", "country_code", *carry)
    return matched.distinct()
