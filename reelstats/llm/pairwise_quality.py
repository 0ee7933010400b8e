"""Document quality learned from preferences (Bradley-Terry).

Of two documents, one labelled good and one bad, the good one should score
higher. The chance that it does is taken as the logistic function of the
difference of their scores, and a score is a weighted sum of the document's
features. The weights maximise that chance over many pairs. A quantile of the
scores then parts good from bad: the one below which as many labelled
documents lie as are bad.

Only the text is looked at. NULL and empty texts have features 0 and get a
score as any other. Equal texts get equal scores. At most ``MOST_LABELLED``
labelled documents are used to learn; every document is scored. Without
labels of both kinds every document scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.blocks import SPACES, Block, by_block, span_hashes, words

MOST_LABELLED = 20_000
PAIRS = 200_000
RIDGE = 1e-3
#: Kinds of characters whose shares are features.
KINDS = [b"#*$%&|<>@^~=+_\\{}[]", b"0123456789", b".,;:!?", b"\n", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", bytes(range(0x80, 0x100))]
N_FEATURES = len(KINDS) + 8


def features(block: Block) -> np.ndarray:
    """One row of features for each text."""
    sizes = np.diff(block.offsets)
    starts, ends, firsts = words(block, SPACES)
    hashes, counts = span_hashes(block.data, starts, ends), np.diff(firsts)
    sums = lambda flags, edges: np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])
    share = lambda part, whole: part / np.maximum(whole, 1)
    columns = [share(sums(np.isin(block.data, np.frombuffer(kind, np.uint8)), block.offsets), sizes) for kind in KINDS]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    again[firsts[:-1][counts > 0]] = False
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
    length = share(sums(ends - starts, firsts), counts)
    columns += [share(sums(again, firsts), counts), share(distinct, np.sqrt(counts)), share(distinct, counts), length, share(sums(ends - starts > 20, firsts), counts),
                share(sums(ends - starts < 4, firsts), counts), np.log1p(counts), np.log1p(counts) ** 2]
    return np.stack(columns, 1)


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score from which a document is good."""

    weights: tuple[float, ...]
    threshold: float
    spread: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the threshold."""
        return 1 / (1 + np.exp(-np.clip((rows @ np.array(self.weights) - self.threshold) / self.spread, -500, 500)))


def fit(rows: np.ndarray, good: np.ndarray, seed: int = 0) -> Ranking:
    """Learn a ranking from features and labels, by Newton steps over random pairs of a good and a bad row."""
    if not good.any() or good.all():
        return Ranking((0.0,) * rows.shape[1], 0.0, 1.0)
    scale = rows.std(0) + 1e-9
    pick = np.random.default_rng(seed)
    better, worse = (pick.choice(np.flatnonzero(side), PAIRS) for side in (good, ~good))
    apart = (rows[better] - rows[worse]) / scale
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ (1 - chance) / PAIRS - RIDGE * weights
        bend = (apart * (chance * (1 - chance))[:, None]).T @ apart / PAIRS + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    scores = rows @ (weights / scale)
    return Ranking(tuple(weights / scale), float(np.quantile(scores, 1 - good.mean())), float(scores.std() + 1e-9))


def text_features(text: Column) -> Column:
    """The features of a text, as an array."""

    def body(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.float64())
        return by_block(lambda b: pa.FixedSizeListArray.from_arrays(pa.array(features(b).reshape(-1)), N_FEATURES).cast(kind), kind)(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "array<double>").asNondeterministic()(text)


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Ranking:
    """A ranking from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").distinct()
    part = min(1.0, most / max(1, usable.count()))
    some = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 950_000) if part < 1 else F.lit(True)).limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("quality", text_features(F.col("text")).alias("x")).limit(2 * most).toPandas()
    return fit(np.array(rows.x.tolist()).reshape(-1, N_FEATURES), rows.quality.to_numpy(dtype=int) == 1)


def score(text: Column, ranking: Ranking) -> Column:
    """The quality of a text, 0 to 1."""

    def body(texts: pa.Array) -> pa.Array:
        return by_block(lambda block: pa.array(ranking.scores(features(block))), pa.float64())(texts)

    body.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(body, "double").asNondeterministic()(text)
