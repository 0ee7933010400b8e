"""The co-star graph: connected groups, degrees of separation and PageRank of actors.

Two actors are linked when they share a film. Rather than building every
linked pair (which grows with the square of a cast), the algorithms walk
the actor-film bipartite graph: one step from actors to their films and
back is one link step. Each step is a join and a grouped min/sum over the
distinct (actor, film) rows, so the work per iteration grows with the cast
table, not with the number of pairs, and a film with a huge cast is reduced
by partial aggregation rather than by one task.

Iterations run as separate Spark jobs. Every few steps the state is cut
from its lineage with :func:`reelstats.sources.output.materialize`
(checkpoint to the shared folder), so plans stay small and a lost executor
only recomputes from the last materialized state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.components import connected_components
from reelstats.plans.loads import job_table
from reelstats.plans.pairs import cast_links
from reelstats.sources.output import materialize
from reelstats.sources.tables import Catalog, catalog

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-9
PAGERANK_MAX_ITERATIONS = 400
PAGERANK_STEPS_PER_CHECK = 10


def _work_folder(spark: SparkSession, job: str, source: str | Catalog, out_root: str | None) -> str:
    """A fresh folder for this run's intermediate states (used only without a checkpoint folder)."""
    return f"{job_table(spark, job, source, out_root)}/run-{uuid.uuid4().hex}"


def actor_connected_components(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """Every actor id with ``component`` = the smallest actor id reachable through shared films.

    Actors and films are nodes of one graph (even and odd numbers); an actor
    without films is a component of its own.
    """
    cat = catalog(spark, source)
    links = cast_links(cat).select((2 * F.col("actor_id")).alias("a"), (2 * F.col("film_id") + 1).alias("b"))
    joined = connected_components(links).where("node % 2 = 0").select((F.col("node") / 2).cast("bigint").alias("actor_id"), F.col("component").alias("group"))
    named = joined.join(joined.groupBy("group").agg(F.min("actor_id").alias("component")), "group").select("actor_id", "component")
    return cat.table("actor").select("actor_id").join(named, "actor_id", "left").select("actor_id", F.coalesce("component", "actor_id").alias("component"))


def actor_separation_degrees(
    spark: SparkSession, source: str | Catalog, actor_id: int | None = None, out_root: str | None = None
) -> DataFrame:
    """Fewest links from ``actor_id`` (default: the smallest actor id) to every reachable actor.

    Breadth-first search over the bipartite graph; each round expands the
    newest frontier through films not yet used. An unknown start gives no rows.
    """
    cat = catalog(spark, source)
    work = _work_folder(spark, "actor_separation_degrees", source, out_root)
    actors = cat.table("actor").select("actor_id")
    start = actors.agg(F.min("actor_id").alias("actor_id")) if actor_id is None else actors.where(
        F.col("actor_id") == F.lit(actor_id)).distinct()
    links = materialize(spark, cast_links(cat), f"{work}/links")
    visited = materialize(spark, start.select("actor_id", F.lit(0).alias("degree")), f"{work}/visited-0")
    frontier = visited.select("actor_id")
    used_films = None
    degree = 0
    while True:
        degree += 1
        films = links.join(frontier, "actor_id", "left_semi").select("film_id").distinct()
        if used_films is not None:
            films = films.join(used_films, "film_id", "left_anti")
        films = materialize(spark, films, f"{work}/films-{degree}")
        reached = (
            links.join(films, "film_id", "left_semi").select("actor_id").distinct()
            .join(visited, "actor_id", "left_anti")
        )
        reached = materialize(spark, reached, f"{work}/reached-{degree}")
        if reached.limit(1).count() == 0:
            break
        used_films = films if used_films is None else materialize(
            spark, used_films.unionByName(films), f"{work}/used-{degree}")
        visited = materialize(spark, visited.unionByName(reached.select("actor_id", F.lit(degree).alias("degree"))),
                              f"{work}/visited-{degree}")
        frontier = reached
    return visited.select("actor_id", F.col("degree").cast("int").alias("degree"))


def actor_pagerank(spark: SparkSession, source: str | Catalog, out_root: str | None = None) -> DataFrame:
    """PageRank (damping 0.85) of every actor on the co-star graph; ranks sum to 1.

    Links are the distinct co-star pairs, once in each direction. An actor
    without links spreads its rank evenly over all actors. Isolated actors
    all hold the same rank at every step, so their share is carried as one
    number per step and the iteration only joins ranks with links. Power
    iteration stops when the largest change over ten steps is below 1e-9
    of the rank.
    """
    cat = catalog(spark, source)
    work = _work_folder(spark, "actor_pagerank", source, out_root)
    links = cast_links(cat)
    pairs = (
        links.select(F.col("actor_id").alias("src"), "film_id")
        .join(links.select(F.col("actor_id").alias("dst"), "film_id"), "film_id")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )
    degrees = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    edges = materialize(spark, pairs.join(degrees, "src"), f"{work}/edges")
    nodes = materialize(spark, cat.table("actor").select("actor_id").distinct(), f"{work}/nodes")
    counts = nodes.join(degrees.withColumnRenamed("src", "actor_id"), "actor_id", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("degree").isNull(), True)).alias("isolated")).first()
    n, isolated = counts["n"], counts["isolated"]
    if n == 0:
        return nodes.select("actor_id", F.lit(0.0).alias("rank"))
    rank = nodes.select("actor_id", F.lit(1.0 / n).alias("rank"))
    iso_rank = 1.0 / n
    checked = materialize(spark, rank, f"{work}/rank-0")
    rank = checked
    for step in range(1, PAGERANK_MAX_ITERATIONS + 1):
        spread = isolated * iso_rank / n
        base = (1 - DAMPING) / n + DAMPING * spread
        contrib = (
            edges.join(rank.withColumnRenamed("actor_id", "src"), "src")
            .groupBy("dst").agg(F.sum(F.col("rank") / F.col("degree")).alias("incoming"))
        )
        rank = nodes.join(contrib.withColumnRenamed("dst", "actor_id"), "actor_id", "left").select(
            "actor_id", (F.lit(base) + F.lit(DAMPING) * F.coalesce("incoming", F.lit(0.0))).alias("rank"))
        iso_rank = base
        if step % PAGERANK_STEPS_PER_CHECK == 0:
            rank = materialize(spark, rank, f"{work}/rank-{step}")
            change = rank.join(checked.withColumnRenamed("rank", "before"), "actor_id").agg(
                F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
            checked = rank
            if change is None or change < PAGERANK_TOLERANCE:
                return rank
    raise RuntimeError(f"ranks still change after {PAGERANK_MAX_ITERATIONS} steps")

