"""Pair reports: actors who share films, films rented by the same customers, films with similar casts.

A pair report is a self-join on the shared key (film, customer, actor),
followed by a count per pair. The pairs are the result itself, so their
number cannot be avoided; what matters is that no task holds a whole hot
group. The inputs are first reduced to distinct (member, key) rows, the
self-join is a sort-merge join whose skewed partitions adaptive execution
splits (``spark.sql.adaptive.skewJoin.enabled``), and the count per pair is
partially aggregated before its shuffle. Films in the same baskets are counted
without moving the pairs, with the largest baskets set apart, and the cast-similarity join drops, before the
join, pairs whose cast sizes alone rule out the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k
from reelstats.plans.facts import CURRENT_RENTAL_SQL, rentals_now
from reelstats.sources.output import write_once
from reelstats.sources.tables import Catalog, catalog

DEFAULT_MIN_CUSTOMERS = 3
DEFAULT_JACCARD_THRESHOLD = 0.5
# Bits available for set-apart baskets in one BIGINT mask.
MASK_BITS = 62
# Pairs of films, repeats included, that one task counts.
PAIRS_PER_TASK = 2_000_000


def cast_links(cat: Catalog) -> DataFrame:
    """Distinct (actor_id, film_id) of film_actor whose actor and film rows exist."""
    return (
        cat.table("film_actor").select("actor_id", "film_id")
        .join(cat.table("actor").select("actor_id"), "actor_id", "left_semi")
        .join(cat.table("film").select("film_id"), "film_id", "left_semi")
        .distinct()
    )


CAST_LINKS_SQL = """
SELECT DISTINCT fa.actor_id, fa.film_id FROM film_actor fa
JOIN actor a ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
"""


def _pairs(links: DataFrame, member: str, key: str, a: str, b: str, count_name: str) -> DataFrame:
    """Pairs of different members sharing ``key`` values (a < b), with the number shared."""
    left = links.select(F.col(member).alias(a), key)
    right = links.select(F.col(member).alias(b), key)
    return (
        left.join(right, key)
        .where(F.col(a) < F.col(b))
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def actor_costar_pairs(spark: SparkSession, source: str | Catalog) -> DataFrame:
    """Pairs of actor ids (a < b) appearing in the same films, with the number of films shared."""
    cat = catalog(spark, source)
    return _pairs(cast_links(cat), "actor_id", "film_id", "actor_a", "actor_b", "films")


ACTOR_COSTAR_PAIRS_SQL = f"""
WITH l AS ({CAST_LINKS_SQL})
SELECT x.actor_id AS actor_a, y.actor_id AS actor_b, count(*) AS films
FROM l x JOIN l y ON x.film_id = y.film_id AND x.actor_id < y.actor_id
GROUP BY 1, 2
"""


def _basket_lists(baskets: DataFrame, min_customers: int) -> tuple[DataFrame, DataFrame, int]:
    """Baskets, given as distinct (customer_id, film_id), made ready for counting sets held by ``min_customers`` of them.

    The ``min_customers - 1`` largest baskets (the walk-in account above all)
    would produce the most sets. They are set apart, each as one bit of a
    per-film mask: the bits left when the masks of a set's films are ANDed are
    the set-apart baskets that hold it. A set that no other basket holds has
    too few baskets, so nothing is missed and every count is exact.

    Returns the films in enough baskets (film_id, customers, mask); the other
    baskets as (films, mask, later, later_masks) with no film chosen yet and
    all in ``later``, rarest film first, so that no film is followed by many
    others in many baskets; and the number of tasks to count in.
    """
    order = [F.desc("n"), F.asc("customer_id")]
    sizes = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    largest = top_k(sizes, min(min_customers - 1, MASK_BITS), order)
    # At most 62 rows, each given its own bit; the broadcast is bounded.
    bits = F.broadcast(largest.select("customer_id", F.pow(F.lit(2), F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint").alias("bit")))
    pairs = sizes.join(bits, "customer_id", "left_anti").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    marked = baskets.join(bits, "customer_id", "left")
    films = marked.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.bit_or("bit"), F.lit(0)).alias("mask")).where(F.col("customers") >= min_customers)
    lists = marked.where("bit is null").join(films, "film_id").groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("customers", "film_id", "mask"))).alias("_films"))
    lists = lists.select(F.array().cast("array<bigint>").alias("films"), F.lit(-1).cast("bigint").alias("mask"),
                         F.col("_films.film_id").alias("later"), F.col("_films.mask").alias("later_masks"))
    return films, lists, int(pairs // PAIRS_PER_TASK) + 1


def _choose_next(lists: DataFrame) -> DataFrame:
    """``lists`` with each film of ``later`` in turn moved to ``films``, followed by those behind it."""
    rest = lambda column: F.slice(column, F.col("_place") + 2, F.size(column))
    return (
        lists.select("*", F.posexplode("later").alias("_place", "_next")).where(F.col("_place") < F.size("later") - 1)
        .select(F.concat("films", F.array("_next")).alias("films"), F.col("mask").bitwiseAND(F.col("later_masks")[F.col("_place")]).alias("mask"),
                rest("later").alias("later"), rest("later_masks").alias("later_masks"))
    )


def _count_sets(lists: DataFrame, tasks: int, min_customers: int) -> DataFrame:
    """(films, added, mask, customers) for ``films`` with one film of ``later``, where enough baskets hold them.

    Lists of the same ``films`` meet in one task before they are taken apart,
    so the sets themselves are never moved, and a task holds a bounded number.
    """
    return (
        lists.repartition(tasks, "films")
        .select("films", "mask", F.inline(F.arrays_zip(F.col("later").alias("added"), F.col("later_masks").alias("added_mask"))))
        .groupBy("films", "added")
        .agg(F.count(F.lit(1)).alias("_n"), F.max(F.col("mask").bitwiseAND(F.col("added_mask"))).alias("mask"))
        .select("films", "added", "mask", (F.col("_n") + F.bit_count("mask")).alias("customers"))
        .where(F.col("customers") >= min_customers)
    )


def film_co_rental_pairs(
    spark: SparkSession, source: str | Catalog, min_customers: int = DEFAULT_MIN_CUSTOMERS
) -> DataFrame:
    """Pairs of films (a < b) rented by at least ``min_customers`` common customers (current rentals).

    Baskets are counted as :func:`_basket_lists` describes.
    """
    if min_customers < 1:
        raise ValueError("min_customers must be at least 1")
    cat = catalog(spark, source)
    inv = cat.table("inventory").select("inventory_id", "film_id")
    rented = (
        rentals_now(cat, "inventory_id", "customer_id")
        .where(F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .where(F.col("film_id").isNotNull())
        .select("customer_id", "film_id")
        .distinct()
    )
    _, lists, tasks = _basket_lists(write_once(rented, "baskets"), min_customers)
    pairs = _count_sets(_choose_next(lists), tasks, min_customers)
    first = F.col("films")[0]
    return pairs.select(F.least(first, "added").alias("film_a"), F.greatest(first, "added").alias("film_b"), "customers")


FILM_CO_RENTAL_PAIRS_SQL = f"""
WITH cf AS (SELECT DISTINCT r.customer_id, i.film_id
            FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
            WHERE r.customer_id IS NOT NULL AND i.film_id IS NOT NULL)
SELECT x.film_id AS film_a, y.film_id AS film_b, count(*) AS customers
FROM cf x JOIN cf y ON x.customer_id = y.customer_id AND x.film_id < y.film_id
GROUP BY 1, 2 HAVING count(*) >= {DEFAULT_MIN_CUSTOMERS}
"""


def film_cast_similarity(
    spark: SparkSession, source: str | Catalog, threshold: float = DEFAULT_JACCARD_THRESHOLD
) -> DataFrame:
    """Pairs of films (a < b) whose casts have Jaccard similarity at least ``threshold``.

    Jaccard(A, B) <= min(|A|, |B|) / max(|A|, |B|), so pairs whose cast sizes
    differ by more than that ratio are never formed.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    cat = catalog(spark, source)
    links = cast_links(cat)
    sizes = links.groupBy("film_id").agg(F.count(F.lit(1)).alias("size"))
    sized = links.join(sizes, "film_id")
    left = sized.select("actor_id", F.col("film_id").alias("film_a"), F.col("size").alias("size_a"))
    right = sized.select("actor_id", F.col("film_id").alias("film_b"), F.col("size").alias("size_b"))
    reachable = (
        (F.col("film_a") < F.col("film_b"))
        & (F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold)  # rounds as the final test does
    )
    shared = (
        left.join(right, "actor_id")
        .where(reachable)
        .groupBy("film_a", "film_b", "size_a", "size_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("film_a", "film_b", "shared", jaccard.alias("jaccard")).where(
        F.col("jaccard") >= threshold)


FILM_CAST_SIMILARITY_SQL = f"""
WITH l AS ({CAST_LINKS_SQL}),
s AS (SELECT film_id, count(*) AS size FROM l GROUP BY film_id),
p AS (SELECT x.film_id AS film_a, y.film_id AS film_b, count(*) AS shared
      FROM l x JOIN l y ON x.actor_id = y.actor_id AND x.film_id < y.film_id GROUP BY 1, 2)
SELECT film_a, film_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM p JOIN s sa ON sa.film_id = film_a JOIN s sb ON sb.film_id = film_b
WHERE shared / (sa.size + sb.size - shared) >= {DEFAULT_JACCARD_THRESHOLD}
"""




DEFAULT_MIN_BASKETS = 50
DEFAULT_MAX_SET_SIZE = 3


def _baskets(cat: Catalog) -> DataFrame:
    """Distinct (customer_id, film_id) over current rentals of a known film; NULL customers drop."""
    inv = cat.table("inventory").select("inventory_id", "film_id")
    return (
        rentals_now(cat, "inventory_id", "customer_id")
        .where(F.col("customer_id").isNotNull() & F.col("inventory_id").isNotNull())
        .join(inv, "inventory_id")
        .join(cat.table("film").select("film_id"), "film_id", "left_semi")
        .select("customer_id", "film_id")
        .distinct()
    )


def frequent_film_sets(
    spark: SparkSession,
    source: str | Catalog,
    min_customers: int = DEFAULT_MIN_BASKETS,
    max_size: int = DEFAULT_MAX_SET_SIZE,
) -> DataFrame:
    """Sets of 1 to ``max_size`` films (ids ascending) contained in at least ``min_customers`` baskets.

    Level-wise counting (Apriori): a set can only be frequent if each of its
    subsets is, so before a set grows, its baskets are cut to the films that
    are frequent together with it. Baskets are counted as
    :func:`_basket_lists` describes.
    """
    if max_size < 1:
        raise ValueError("max_size must be at least 1")
    if min_customers < 1:
        raise ValueError("min_customers must be at least 1")
    cat = catalog(spark, source)
    films, lists, tasks = _basket_lists(write_once(_baskets(cat), "baskets"), min_customers)
    result = films.select(F.array("film_id").alias("films"), "customers")
    for size in range(2, max_size + 1):
        lists = _choose_next(lists)
        frequent = write_once(_count_sets(lists, tasks, min_customers), "film-sets")
        result = result.unionByName(frequent.select(F.array_sort(F.concat("films", F.array("added"))).alias("films"), "customers"))
        if size < max_size:
            lists = _cut_to_frequent(lists, frequent)
    return result


def _cut_to_frequent(lists: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lists`` with only those ``later`` films that are frequent together with ``films``, and the masks of both together."""
    partners = frequent.groupBy("films").agg(F.collect_list(F.struct("added", "mask")).alias("_with"))
    partners = partners.select("films", F.col("_with.added").alias("_added"), F.col("_with.mask").alias("_masks"))
    kept = lists.join(partners, "films").withColumn("later", F.array_intersect("later", "_added")).where(F.size("later") > 1)
    masks = F.transform("later", lambda film: F.element_at("_masks", F.array_position("_added", film).cast("int")))
    return kept.select("films", "mask", "later", masks.alias("later_masks"))


FREQUENT_FILM_SETS_SQL = f"""
WITH b AS (SELECT DISTINCT r.customer_id, i.film_id
           FROM ({CURRENT_RENTAL_SQL}) r JOIN inventory i ON r.inventory_id = i.inventory_id
           JOIN film f ON f.film_id = i.film_id WHERE r.customer_id IS NOT NULL),
s1 AS (SELECT film_id FROM b GROUP BY film_id HAVING count(*) >= {DEFAULT_MIN_BASKETS}),
k AS (SELECT * FROM b WHERE film_id IN (SELECT film_id FROM s1))
SELECT [film_id] AS films, count(*) AS customers FROM k GROUP BY film_id
UNION ALL
SELECT [x.film_id, y.film_id], count(*) FROM k x JOIN k y ON x.customer_id = y.customer_id AND x.film_id < y.film_id
GROUP BY x.film_id, y.film_id HAVING count(*) >= {DEFAULT_MIN_BASKETS}
UNION ALL
SELECT [x.film_id, y.film_id, z.film_id], count(*) FROM k x
JOIN k y ON x.customer_id = y.customer_id AND x.film_id < y.film_id
JOIN k z ON y.customer_id = z.customer_id AND y.film_id < z.film_id
GROUP BY x.film_id, y.film_id, z.film_id HAVING count(*) >= {DEFAULT_MIN_BASKETS}
"""


QUERIES = {
    "frequent_film_sets": (frequent_film_sets, FREQUENT_FILM_SETS_SQL),
    "actor_costar_pairs": (actor_costar_pairs, ACTOR_COSTAR_PAIRS_SQL),
    "film_co_rental_pairs": (film_co_rental_pairs, FILM_CO_RENTAL_PAIRS_SQL),
    "film_cast_similarity": (film_cast_similarity, FILM_CAST_SIMILARITY_SQL),
}
