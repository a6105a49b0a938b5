"""Hard negatives for contrastive training: rows of another label that score
nearly as high with an anchor as a row of its own label does.

Rows lie in buckets of similar length (norm). A bucket keeps, for every coordinate, its
directions sorted by that coordinate. For an anchor and a lowest useful score,
a bucket whose longest vector can't reach that score is passed over. Else only those of its vectors can
reach it whose coordinates lie near the anchor's own: each coordinate leaves a
range, which binary search finds in the sorted list. What lies in the ranges of
the anchor's heaviest coordinates is scored exactly, so that nothing is missed.

Anchors are searched in blocks against all rows. Each task keeps the few
best rows per anchor, so what leaves it doesn't grow with the table.

Scores are inner products of whole numbers: each component times ``scale``, rounded
down. They are exact below 2**53.

Defined results: rows with a null id, label or vector, or with a component that is null
or not finite take no part; of rows that share an id the least takes part, by label and
then vector; shorter vectors end in zeros; of equal scores the smaller id comes first;
an anchor without rows of its label, or of others in range, has no result."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from genowatch.llm.common import stage

BUCKET_ROWS = 4096
BLOCK_ANCHORS = 20_000
FOCUS = 4  # coordinates of an anchor whose ranges are intersected
WIDE = 0.9  # ranges that all hold more than this share leave most vectors, so they aren't intersected
SLACK = 1e-9  # keeps what rounding might put just outside a range
BUCKET = "ids array<bigint>, labels array<bigint>, longest double, n_dims int, vectors binary, sorted binary, places binary"


class Bucket:
    """Vectors of similar length, with their directions sorted by each coordinate."""

    def __init__(self, row):
        self.ids, self.labels, self.longest = np.asarray(row.ids), np.asarray(row.labels), row.longest
        shape = (row.n_dims, len(self.ids))
        self.vectors = np.frombuffer(row.vectors).reshape(shape[::-1])
        self.sorted = np.frombuffer(row.sorted).reshape(shape)
        self.places = np.frombuffer(row.places, "<i4").reshape(shape)

    @staticmethod
    def build(ids: list[int], labels: list[int], vectors: np.ndarray) -> dict:
        lengths = np.linalg.norm(vectors, axis=1)
        directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        places = np.argsort(directions, axis=1, kind="stable")
        return {"ids": ids, "labels": labels, "longest": float(lengths.max()), "n_dims": vectors.shape[1], "vectors": vectors.tobytes(),
                "sorted": np.take_along_axis(directions, places, axis=1).tobytes(), "places": places.astype("<i4").tobytes()}

    def reaching(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | None:
        """Places of all vectors that may score ``least`` or more with ``anchor``; None stands for every place."""
        if least <= 0:
            return None
        if length * self.longest * (1 + SLACK) < least:
            return np.empty(0, np.int64)
        # The cosine that even the longest vector needs, and from it how far a coordinate may be from the anchor's.
        cosine = min(least / (length * self.longest), 1.0)
        focus = np.argsort(-np.abs(anchor[:len(self.sorted)]))[:FOCUS]
        own = anchor[focus] / length
        width = np.sqrt((1 - cosine**2) * np.maximum(1 - own**2, 0)) + SLACK
        low = np.where(own <= -cosine, -1.0, own * cosine - width)
        high = np.where(own >= cosine, 1.0, own * cosine + width)
        ranges = [(np.searchsorted(self.sorted[f], a, "left"), np.searchsorted(self.sorted[f], b + SLACK, "right"))
                  for f, a, b in zip(focus, low, high)]
        if min(b - a for a, b in ranges) > WIDE * len(self.ids):
            return None
        hits = np.zeros(len(self.ids), np.int8)
        for f, (a, b) in zip(focus, ranges):
            hits[self.places[f, a:b]] += 1
        return np.flatnonzero(hits == len(focus))

    def scores(self, places: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact scores of the vectors at ``places`` with ``anchor``."""
        dims = min(len(anchor), self.vectors.shape[1])
        if len(places) > len(self.ids) // 2:  # scoring all is cheaper than copying most of them
            return (self.vectors[:, :dims] @ anchor[:dims])[places]
        return self.vectors[places, :dims] @ anchor[:dims]


def index_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """The buckets of ``rows`` (``vec_id``, ``label``, ``embedding``), written once."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = (rows.filter(usable).select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
            .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BUCKET_ROWS):
                some = batch.iloc[i:i + BUCKET_ROWS]
                vectors = np.zeros((len(some), max(1, *map(len, some["vector"]))))
                for own, vector in zip(vectors, some["vector"]):
                    own[:len(vector)] = vector
                yield pd.DataFrame([Bucket.build(some["vec_id"].tolist(), some["label"].tolist(), vectors)])

    ordered = kept.repartitionByRange("length", "vec_id").sortWithinPartitions(F.desc("length"))
    return stage(ordered.mapInPandas(buckets, BUCKET), "vector-buckets")


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:n]


def best_rows(buckets: Iterable[Bucket], anchors: pd.DataFrame, wanted: Callable[[Bucket, np.ndarray, object], np.ndarray], n: int) -> pd.DataFrame:
    """What :func:`_search` finds in some of the buckets, as ``query, id, score``.

    Queries of one anchor differ only in their range of scores, so its vectors are looked up and scored once for all of them."""
    queries = list(anchors.itertuples())
    best = [(np.empty(0), np.empty(0, np.int64))] * len(queries)
    groups = [(queries[own[0]], float(np.linalg.norm(queries[own[0]].vector)), own) for own in anchors.groupby("anchor_id").indices.values()]
    for bucket in buckets:
        for anchor, length, own in groups:
            least = [max(queries[i].least, best[i][0][-1]) if len(best[i][0]) == n else queries[i].least for i in own]
            places = bucket.reaching(anchor.vector, length, min(least))
            if places is None:
                places = np.arange(len(bucket.ids))
            if not len(places := wanted(bucket, places, anchor)):
                continue
            new = bucket.scores(places, anchor.vector)
            for i, low in zip(own, least):
                fits = np.flatnonzero((new >= low) & (new <= queries[i].most))
                if len(fits):
                    scores, ids = np.concatenate([best[i][0], new[fits]]), np.concatenate([best[i][1], bucket.ids[places[fits]]])
                    first = _best(scores, ids, n)
                    best[i] = scores[first], ids[first]
    return pd.DataFrame({"query": np.repeat(anchors["query"].to_numpy(), np.array([len(ids) for _, ids in best], np.int64)),
                         "id": np.concatenate([np.empty(0, np.int64), *(ids for _, ids in best)]),
                         "score": np.concatenate([np.empty(0), *(scores for scores, _ in best)]).astype(np.int64)})


def _search(buckets: DataFrame, anchors: pd.DataFrame, wanted: Callable[[Bucket, np.ndarray, object], np.ndarray], n: int) -> DataFrame:
    """Per row of ``anchors`` (``query``, ``anchor_id``, ``vector``, ``least``, ``most``) the ``n`` rows with the highest scores in
    ``[least, most]`` among those places that ``wanted`` keeps, as ``query, id, score, rank``."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield best_rows((Bucket(row) for batch in batches for row in batch.itertuples()), anchors, wanted, n)

    order = W.partitionBy("query").orderBy(F.desc("score"), "id")
    return (buckets.mapInPandas(scan, "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n))


def _with_label(bucket: Bucket, places: np.ndarray, q) -> np.ndarray:
    return places[(bucket.labels[places] == q.label) & (bucket.ids[places] != q.anchor_id)]


def _with_other_label(bucket: Bucket, places: np.ndarray, q) -> np.ndarray:
    return places[bucket.labels[places] != q.label]


def hard_negatives(rows: DataFrame, anchor_every: int = 100, n_positives: int = 5, n_negatives: int = 5,
                   least_share: float = 0.8, scale: int = 256) -> DataFrame:
    """For each row whose ``vec_id`` is divisible by ``anchor_every``, and for each of the
    ``n_positives`` rows of its label that score highest with it, the first ``n_negatives`` rows of other labels that score
    from ``least_share`` of the positive's score up to that score. Columns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``."""
    spark, buckets = rows.sparkSession, index_vectors(rows, scale)

    def anchors_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bucket in map(Bucket, batch.itertuples()):
                own = np.flatnonzero(bucket.ids % anchor_every == 0)
                if len(own):
                    yield pd.DataFrame({"anchor_id": bucket.ids[own], "label": bucket.labels[own], "vector": bucket.vectors[own].tolist()})

    anchors = stage(buckets.mapInPandas(anchors_in, "anchor_id long, label long, vector array<double>"), "anchors")
    n_blocks = -(-anchors.count() // BLOCK_ANCHORS)
    found = []
    for k in range(n_blocks):  # a block is all that the driver holds at a time
        block = anchors.filter(F.pmod(F.xxhash64("anchor_id"), F.lit(n_blocks)) == k).toPandas()
        block = block.assign(query=block["anchor_id"], vector=[np.asarray(v) for v in block["vector"]], least=-np.inf, most=np.inf)
        positives = _search(buckets, block, _with_label, n_positives).toPandas()
        pairs = positives.rename(columns={"id": "positive_id", "score": "positive_score"}).drop(columns="rank").merge(block.drop(columns=["least", "most"]), on="query")
        # Below zero, a share of a score lies above the score.
        pairs = pairs[pairs["positive_score"] >= 0].reset_index(drop=True)
        share = -(-pairs["positive_score"] * round(least_share * 100) // 100)
        pairs = pairs.assign(query=pairs.index, least=share.astype(float), most=pairs["positive_score"].astype(float))
        if len(pairs):
            negatives = _search(buckets, pairs, _with_other_label, n_negatives)
            about = spark.createDataFrame(pairs[["query", "anchor_id", "positive_id", "positive_score"]], "query long, anchor_id long, positive_id long, positive_score long")
            found.append(stage(negatives.join(F.broadcast(about), "query").select(
                "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    if not found:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result
