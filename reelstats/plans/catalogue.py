"""Catalogue reports: a cleaned film table, duplicate finders, features, text search and per-category ranks.

Text is compared the way a person reads it: outer white space (tabs and
other Unicode spaces included) never matters, inner runs of white space
count as one space, and case is folded where a report says so. All of it is
done with Spark's built-in string and array functions, per row, inside
generated code; no Python runs per row.

Scale notes. Duplicate finders group on the normalised text, so a common
value is counted by partial aggregation before any shuffle. The word index
explodes each film's text into words and counts per (word, film), so a
frequent word spreads over as many groups as films that use it. Per-category
ranks use a window partitioned by category name whose rank filter Spark
turns into a group limit applied on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.columns import collapse_whitespace, trim_unicode
from reelstats.operators.ranking import rank_at_most
from reelstats.operators.versions import current_rentals
from reelstats.plans import reports
from reelstats.plans.facts import CURRENT_RENTAL_SQL, rentals_now
from reelstats.plans.suite import job_table
from reelstats.sources import snapshots
from reelstats.sources.output import write_table
from reelstats.sources.tables import Catalog, catalog

CLEAN_FILM_FOLDER = "film_catalogue_clean"
DEFAULT_SEARCH_TERM = "drama"
MIN_WORD_LENGTH = 3
DEFAULT_TOP_FILMS = 5
DEFAULT_TOP_ACTORS = 3

# Unicode white space in the SQL checks' regular expressions (ASCII \s, NEL and separators).
_SQL_WS = r"[\s\x{85}\p{Z}]"
# Word characters of the keyword index: Unicode letters and decimal digits.
_NON_WORD = r"[^\p{L}\p{Nd}]+"


def clean_features(features: F.Column) -> F.Column:
    """Trimmed, non-empty, distinct elements in code point order; NULL list gives an empty list."""
    trimmed = F.transform(features, lambda x: trim_unicode(x))
    kept = F.filter(trimmed, lambda x: x.isNotNull() & (x != ""))
    return F.coalesce(F.array_sort(F.array_distinct(kept)), F.array().cast("array<string>"))


def clean_film_catalogue(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """One row per film: tidy title, upper-case rating, clean feature set, sorted category names."""
    cat = catalog(spark, source)
    names = (
        cat.table("film_category").select("film_id", "category_id")
        .join(cat.table("category").select("category_id", "name").where(F.col("name").isNotNull()), "category_id")
        .groupBy("film_id")
        .agg(F.array_sort(F.collect_set("name")).alias("categories"))
    )
    films = cat.table("film", "rating", "special_features").select(
        "film_id",
        collapse_whitespace("title").alias("title"),
        F.upper(trim_unicode("rating")).alias("rating"),
        clean_features(F.col("special_features")).alias("features"),
    )
    return films.join(names, "film_id", "left").select(
        "film_id", "title", "rating", "features",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"))


def write_film_catalogue(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Publish the cleaned film table as a new version, one table for each source, and return it as written."""
    table = job_table(spark, CLEAN_FILM_FOLDER, source, out_root)
    return snapshots.read_version(spark, table, snapshots.publish(spark, table, clean_film_catalogue(spark, source)))


FILM_CATALOGUE_CLEAN_SQL = f"""
WITH names AS (
  SELECT fc.film_id, list_sort(list_distinct(list(c.name))) AS categories
  FROM film_category fc JOIN category c ON fc.category_id = c.category_id
  WHERE c.name IS NOT NULL GROUP BY fc.film_id)
SELECT f.film_id,
       regexp_replace(regexp_replace(f.title, '{_SQL_WS}+', ' ', 'g'), '^ | $', '', 'g') AS title,
       upper(regexp_replace(f.rating, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS rating,
       coalesce(list_sort(list_distinct(list_filter(
         list_transform(f.special_features, lambda x: regexp_replace(x, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')),
         lambda x: x IS NOT NULL AND x <> ''))), []) AS features,
       coalesce(n.categories, []) AS categories
FROM film f LEFT JOIN names n ON n.film_id = f.film_id
"""


def renter_flag_disagreement(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Renter rows whose ``active`` is missing or disagrees with ``activebool``."""
    cat = catalog(spark, source)
    renter = cat.table("renter", "activebool").select("customer_id", "activebool", "active")
    differ = (F.col("activebool") & (F.col("active") != 1)) | (~F.col("activebool") & (F.col("active") == 1))
    issue = F.when(F.col("active").isNull(), "active_null").when(differ, "flags_differ")
    return renter.withColumn("issue", issue).where(F.col("issue").isNotNull())


RENTER_FLAG_DISAGREEMENT_SQL = """
SELECT customer_id, activebool, active,
       CASE WHEN active IS NULL THEN 'active_null' ELSE 'flags_differ' END AS issue
FROM renter
WHERE active IS NULL OR (activebool AND active <> 1) OR (NOT activebool AND active = 1)
"""


def category_film_length_stats(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Per category name: distinct films, films with a length, and min / max / mean length."""
    cat = catalog(spark, source)
    names = cat.table("category").select("category_id", "name").where(F.col("name").isNotNull())
    films = cat.table("film", "length").select("film_id", "length")
    per_film = (
        cat.table("film_category").select("film_id", "category_id")
        .join(names, "category_id")
        .select("name", "film_id")
        .distinct()
        .join(films, "film_id")
    )
    return per_film.groupBy("name").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("length").alias("with_length"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.avg("length").alias("avg_length"),
    )


CATEGORY_FILM_LENGTH_STATS_SQL = """
WITH l AS (SELECT DISTINCT c.name, f.film_id, f.length
           FROM film_category fc JOIN category c ON fc.category_id = c.category_id
           JOIN film f ON f.film_id = fc.film_id WHERE c.name IS NOT NULL)
SELECT name, count(*) AS films, count(length) AS with_length, min(length) AS min_length,
       max(length) AS max_length, avg(length) AS avg_length
FROM l GROUP BY name
"""


def category_city_hours_current(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """The category and city hours report over each rental's latest saved state only."""
    cat = catalog(spark, source)
    current = cat.with_table("rental", current_rentals(cat.table("rental")))
    return reports.category_city_hours(spark, current)


def film_title_duplicates(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Normalised titles (white space collapsed, lower case) shared by two or more film rows."""
    cat = catalog(spark, source)
    return (
        cat.table("film").select("film_id", F.lower(collapse_whitespace("title")).alias("norm_title"))
        .groupBy("norm_title")
        .agg(F.count(F.lit(1)).alias("films"), F.min("film_id").alias("min_film_id"))
        .where(F.col("films") >= 2)
    )


FILM_TITLE_DUPLICATES_SQL = f"""
SELECT norm_title, count(*) AS films, min(film_id) AS min_film_id
FROM (SELECT film_id,
             lower(regexp_replace(regexp_replace(title, '{_SQL_WS}+', ' ', 'g'), '^ | $', '', 'g')) AS norm_title
      FROM film) t
WHERE norm_title IS NOT NULL
GROUP BY norm_title HAVING count(*) >= 2
"""


def actor_namesakes(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Full names (trimmed, upper case) held by two or more actor ids."""
    cat = catalog(spark, source)
    full = F.concat_ws(" ", F.upper(trim_unicode("first_name")), F.upper(trim_unicode("last_name")))
    return (
        cat.table("actor")
        .where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .select("actor_id", full.alias("full_name"))
        .groupBy("full_name")
        .agg(F.countDistinct("actor_id").alias("actors"), F.min("actor_id").alias("min_actor_id"))
        .where(F.col("actors") >= 2)
    )


ACTOR_NAMESAKES_SQL = f"""
SELECT full_name, count(DISTINCT actor_id) AS actors, min(actor_id) AS min_actor_id
FROM (SELECT actor_id,
             upper(regexp_replace(first_name, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) || ' ' ||
             upper(regexp_replace(last_name, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS full_name
      FROM actor WHERE first_name IS NOT NULL AND last_name IS NOT NULL) a
GROUP BY full_name HAVING count(DISTINCT actor_id) >= 2
"""


def renter_duplicate_emails(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """E-mail addresses (trimmed, lower case) used by two or more customer accounts."""
    cat = catalog(spark, source)
    return (
        cat.table("renter", "email")
        .select("customer_id", F.lower(trim_unicode("email")).alias("email"))
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.countDistinct("customer_id").alias("accounts"), F.min("customer_id").alias("min_customer_id"))
        .where(F.col("accounts") >= 2)
    )


RENTER_DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(DISTINCT customer_id) AS accounts, min(customer_id) AS min_customer_id
FROM (SELECT customer_id, lower(regexp_replace(email, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')) AS email FROM renter) r
WHERE email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(DISTINCT customer_id) >= 2
"""


def films_by_feature(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Films offering each special feature (elements trimmed, case kept; a repeat in one list counts once)."""
    cat = catalog(spark, source)
    return (
        cat.table("film", "special_features")
        .select("film_id", F.explode(clean_features(F.col("special_features"))).alias("feature"))
        .groupBy("feature")
        .agg(F.countDistinct("film_id").alias("films"))
    )


FILMS_BY_FEATURE_SQL = f"""
SELECT feature, count(DISTINCT film_id) AS films
FROM (SELECT film_id, regexp_replace(unnest(special_features), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS feature
      FROM film) f
WHERE feature IS NOT NULL AND feature <> ''
GROUP BY feature
"""


def film_text_search(spark: SparkSession, source: str | Catalog, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    """Films whose title or description contains ``term``, case ignored, with where it was found."""
    if not term:
        raise ValueError("the search term must not be empty")
    cat = catalog(spark, source)
    needle = F.lower(F.lit(term))
    in_title = F.coalesce(F.lower("title").contains(needle), F.lit(False))
    in_description = F.coalesce(F.lower("description").contains(needle), F.lit(False))
    return (
        cat.table("film", "description")
        .select("film_id", "title", in_title.alias("in_title"), in_description.alias("in_description"))
        .where(F.col("in_title") | F.col("in_description"))
    )


FILM_TEXT_SEARCH_SQL = f"""
SELECT film_id, title,
       coalesce(contains(lower(title), lower('{DEFAULT_SEARCH_TERM}')), false) AS in_title,
       coalesce(contains(lower(description), lower('{DEFAULT_SEARCH_TERM}')), false) AS in_description
FROM film
WHERE contains(lower(title), lower('{DEFAULT_SEARCH_TERM}'))
   OR contains(lower(description), lower('{DEFAULT_SEARCH_TERM}'))
"""


def film_keyword_index(spark: SparkSession, source: str | Catalog, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Per (word, film): times the word occurs in the title plus the description.

    Text is split at every character that is not a Unicode letter or decimal
    digit, then lower-cased; words shorter than ``min_length`` are dropped.
    """
    cat = catalog(spark, source)
    text = F.concat_ws(" ", F.col("title"), F.col("description"))
    words = cat.table("film", "description").select(
        "film_id", F.explode(F.split(text, _NON_WORD)).alias("word"))
    return (
        words.select("film_id", F.lower("word").alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy("word", "film_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


FILM_KEYWORD_INDEX_SQL = f"""
SELECT word, film_id, count(*) AS occurrences
FROM (SELECT film_id, lower(unnest(regexp_split_to_array(concat_ws(' ', title, description), '{_NON_WORD}'))) AS word
      FROM film) w
WHERE length(word) >= {MIN_WORD_LENGTH}
GROUP BY word, film_id
"""


def top_films_per_category(spark: SparkSession, source: str | Catalog, k: int = DEFAULT_TOP_FILMS) -> DataFrame:
    """The ``k`` most-rented films of each category name (current rentals), ties at the cut kept."""
    cat = catalog(spark, source)
    per_copy = (
        rentals_now(cat, "inventory_id").where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_film = (
        per_copy.join(cat.table("inventory").select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("n").cast("bigint").alias("rentals"))
        .join(cat.table("film").select("film_id", "title"), "film_id")
    )
    names = cat.table("category").select("category_id", "name").where(F.col("name").isNotNull())
    linked = (
        cat.table("film_category").select("film_id", "category_id")
        .join(names, "category_id")
        .select("name", "film_id")
        .distinct()
        .join(per_film, "film_id")
    )
    ranked = rank_at_most(linked, [F.desc("rentals")], k, ["name"])
    return ranked.select("name", "film_id", "title", "rentals", F.col("rank").cast("int").alias("rank"))


TOP_FILMS_PER_CATEGORY_SQL = f"""
WITH pf AS (SELECT i.film_id, count(*) AS rentals
            FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id GROUP BY i.film_id),
l AS (SELECT DISTINCT c.name, fc.film_id FROM film_category fc JOIN category c ON fc.category_id = c.category_id
      WHERE c.name IS NOT NULL),
x AS (SELECT l.name, f.film_id, f.title, pf.rentals,
             CAST(rank() OVER (PARTITION BY l.name ORDER BY pf.rentals DESC) AS INTEGER) AS rank
      FROM l JOIN pf ON pf.film_id = l.film_id JOIN film f ON f.film_id = l.film_id)
SELECT * FROM x WHERE rank <= {DEFAULT_TOP_FILMS}
"""


def top_actors_per_category(spark: SparkSession, source: str | Catalog, k: int = DEFAULT_TOP_ACTORS) -> DataFrame:
    """For every category name, actor names ranked by joined film rows, ranks up to ``k`` with ties."""
    cat = catalog(spark, source)
    names = cat.table("category").select("category_id", "name").where(F.col("name").isNotNull())
    per_film = (
        cat.table("film_category").select("film_id", "category_id")
        .join(names, "category_id")
        .join(cat.table("film").select("film_id"), "film_id", "left_semi")
        .groupBy("name", "film_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_actor = (
        cat.table("film_actor").select("actor_id", "film_id")
        .join(per_film, "film_id")
        .groupBy("name", "actor_id").agg(F.sum("n").alias("n"))
        .join(cat.table("actor").select("actor_id", "first_name", "last_name"), "actor_id")
        .groupBy("name", "first_name", "last_name").agg(F.sum("n").cast("bigint").alias("film_count"))
    )
    ranked = rank_at_most(per_actor, [F.desc("film_count")], k, ["name"])
    return ranked.select("name", "first_name", "last_name", "film_count", F.col("rank").cast("int").alias("rank"))


TOP_ACTORS_PER_CATEGORY_SQL = f"""
WITH b AS (
  SELECT c.name, a.first_name, a.last_name, count(*) AS film_count
  FROM actor a JOIN film_actor fa ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
  WHERE c.name IS NOT NULL GROUP BY c.name, a.first_name, a.last_name),
x AS (SELECT *, CAST(rank() OVER (PARTITION BY name ORDER BY film_count DESC) AS INTEGER) AS rank FROM b)
SELECT * FROM x WHERE rank <= {DEFAULT_TOP_ACTORS}
"""


def actor_category_film_counts(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Distinct films per actor id and category name (namesakes stay apart)."""
    cat = catalog(spark, source)
    acting = (
        cat.table("film_actor").select("actor_id", "film_id")
        .join(cat.table("actor").select("actor_id"), "actor_id", "left_semi")
        .join(cat.table("film").select("film_id"), "film_id", "left_semi")
        .distinct()
    )
    names = cat.table("category").select("category_id", "name").where(F.col("name").isNotNull())
    film_names = (
        cat.table("film_category").select("film_id", "category_id")
        .join(names, "category_id").select("film_id", "name").distinct()
    )
    return acting.join(film_names, "film_id").groupBy("actor_id", "name").agg(
        F.countDistinct("film_id").alias("films"))


ACTOR_CATEGORY_FILM_COUNTS_SQL = """
SELECT fa.actor_id, c.name, count(DISTINCT fa.film_id) AS films
FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
JOIN film_category fc ON fc.film_id = fa.film_id JOIN category c ON c.category_id = fc.category_id
WHERE c.name IS NOT NULL
GROUP BY fa.actor_id, c.name
"""


QUERIES = {
    "renter_flag_disagreement": (renter_flag_disagreement, RENTER_FLAG_DISAGREEMENT_SQL),
    "category_film_length_stats": (category_film_length_stats, CATEGORY_FILM_LENGTH_STATS_SQL),
    "film_title_duplicates": (film_title_duplicates, FILM_TITLE_DUPLICATES_SQL),
    "actor_namesakes": (actor_namesakes, ACTOR_NAMESAKES_SQL),
    "renter_duplicate_emails": (renter_duplicate_emails, RENTER_DUPLICATE_EMAILS_SQL),
    "films_by_feature": (films_by_feature, FILMS_BY_FEATURE_SQL),
    "film_text_search": (film_text_search, FILM_TEXT_SEARCH_SQL),
    "film_keyword_index": (film_keyword_index, FILM_KEYWORD_INDEX_SQL),
    "top_films_per_category": (top_films_per_category, TOP_FILMS_PER_CATEGORY_SQL),
    "top_actors_per_category": (top_actors_per_category, TOP_ACTORS_PER_CATEGORY_SQL),
    "actor_category_film_counts": (actor_category_film_counts, ACTOR_CATEGORY_FILM_COUNTS_SQL),
}
