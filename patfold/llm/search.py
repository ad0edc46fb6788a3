"""Rank all documents of a corpus for a set of text queries, by weighted terms.

A document's sketch is a short row of numbers: each of its terms falls on one
place, and a place holds the greatest impact of its terms.  What a query's terms
find there can't be less than the document's score.  Tasks look all queries up in
the sketches of some documents at once, and compute true scores from the highest
bound down, until no bound reaches the documents found so far.  Each task
returns its best documents only, and no text is moved.
"""

from __future__ import annotations

from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patfold.llm.text import ALPHANUMERIC, LOWER, SLICE_BYTES, Texts, pieces, slices
from patfold.session import checkpoint, ship_package

#: Places of a sketch.
SKETCH_SIZE = 1024

#: Queries looked up in one pass over the documents: their number, and the bytes of their texts.
BLOCK_QUERIES, BLOCK_BYTES = 1000, 16 << 20

_TERMS = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class Corpus:
    """Documents with terms, all their terms, and the documents that hold each query term."""

    n_docs: int
    n_terms: int
    holders: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return floor(1000 * log((2 * self.n_docs + 2) / (2 * self.holders.get(term, 0) + 1)))

    def length_factor(self, n_terms: int) -> int:
        """100 for a document of average length, 25 for a very short one."""
        return 25 + 75 * n_terms * self.n_docs // self.n_terms


def impact(count, length_factor):
    """What a term adds to the score of a document that holds it so often, for a weight of one."""
    return 1_000_000_000 * count // (1000 * count + 8 * length_factor)


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.
    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  A score sums, over the terms of the query with repeats, rarity
    times impact; documents without a common term aren't ranked.  Equal scores are
    ordered by ``doc_id``, null last.  Repeated rows are ranked each on its own,
    and each query row has a ranking of its own.  Queries without terms, and null
    texts, find nothing.  Many queries are taken in blocks, each in a pass of its own.
    """
    numbered = checkpoint(queries.select("item_id", F.col("text").cast("string").alias("text")).withColumn("query", F.monotonically_increasing_id()))
    n, n_bytes = numbered.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    n_blocks = max(1, -(-n // BLOCK_QUERIES), -(-n_bytes // BLOCK_BYTES))
    source = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    ship_package(docs.sparkSession)
    found = None
    for k in range(n_blocks):
        rows = numbered.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == k).select("query", "text").collect()
        terms = {query: terms for query, text in rows if (terms := count_terms((text or "").encode()))}
        ranked = _rank_block(source, terms, top)
        found = ranked if found is None else found.union(ranked)
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(numbered.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def count_terms(text: bytes) -> Counter[bytes]:
    """How often a text holds each of its terms."""
    counts: Counter[bytes] = Counter()
    for some in slices(text):
        counts.update(some.translate(_TERMS).split())
    return counts


def measure_corpus(source: DataFrame, terms: set[bytes]) -> Corpus:
    """Count all documents and terms, and the holders of the given terms."""
    shared = source.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        holders: Counter[bytes] = Counter()
        for piece in pieces(batches, SLICE_BYTES):
            texts = Texts(piece.column("text"))
            for k in range(len(texts)):
                held: set[bytes] = set()
                before = n_terms
                for some in slices(texts[k]):
                    words = some.translate(_TERMS).split()
                    n_terms += len(words)
                    held |= shared.value.intersection(words)
                n_docs += n_terms > before
                holders.update(held)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array([None, *holders], pa.binary()), "n_docs": pa.array([n_docs, *holders.values()], pa.int64()),
            "n_terms": pa.array([n_terms, *[0] * len(holders)], pa.int64()),
        })

    counted = source.select("text").mapInArrow(count, "term binary, n_docs long, n_terms long")
    rows = counted.groupBy("term").agg(F.sum("n_docs"), F.sum("n_terms")).collect()
    total = next((tuple(r)[1:] for r in rows if r.term is None), (0, 0))
    return Corpus(*total, {bytes(r[0]): r[1] for r in rows if r.term is not None})


def _rank_block(source: DataFrame, queries: dict[int, Counter[bytes]], top: int) -> DataFrame:
    """The best documents of each task for each query."""
    corpus = measure_corpus(source, set().union(*queries.values()))
    weighted = {query: {t: n * corpus.weight(t) for t, n in terms.items() if t in corpus.holders} for query, terms in queries.items()}
    shared = source.sparkSession.sparkContext.broadcast((corpus.n_docs, corpus.n_terms, weighted))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs, n_terms, weighted = shared.value
        ranking = _Ranking(Corpus(n_docs, n_terms, {}), weighted, top)
        kind = None
        for piece in pieces(batches, SLICE_BYTES):
            kind = piece.schema.field("doc_id").type
            ranking.add(piece.column("doc_id").to_pylist(), Texts(piece.column("text")))
        if kind is not None:
            rows = [(query, doc_id, score) for query, best in zip(weighted, ranking.best, strict=True) for score, _, doc_id in best]
            numbers, docs, scores = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({"query": pa.array(numbers, pa.int64()), "doc_id": pa.array(docs, kind), "score": pa.array([-s for s in scores], pa.int64())})

    return source.mapInArrow(rank, f"query long, doc_id {source.schema['doc_id'].dataType.simpleString()}, score long")


class _Ranking:
    """The best documents so far for each query, as sorted ``(-score, doc_id is None, doc_id)``."""

    def __init__(self, corpus: Corpus, weighted: dict[int, dict[bytes, int]], top: int):
        self.corpus, self.queries, self.top = corpus, list(weighted.values()), top
        self.best: list[list[tuple]] = [[] for _ in self.queries]
        self.least = np.ones(len(self.queries))  # a lower score isn't among the best
        self.lookup = np.zeros((SKETCH_SIZE, len(self.queries)))
        for k, terms in enumerate(self.queries):
            for term, weight in terms.items():
                self.lookup[hash(term) % SKETCH_SIZE, k] += weight

    def add(self, doc_ids: list, texts: Texts) -> None:
        counts = [count_terms(texts[k]) for k in range(len(texts))]
        factors = [self.corpus.length_factor(c.total()) if c else 0 for c in counts]
        bounds = self._sketches(counts, factors) @ self.lookup * (1 + 1e-9)  # rounding can't push a bound below a score
        hopeful = bounds >= self.least
        for q in np.flatnonzero(hopeful.any(0)).tolist():
            docs = np.flatnonzero(hopeful[:, q])
            for k in docs[np.argsort(-bounds[docs, q])].tolist():
                if bounds[k, q] < self.least[q]:
                    break
                self._place(q, doc_ids[k], self._score(self.queries[q], counts[k], factors[k]))

    def _sketches(self, counts: list[Counter[bytes]], factors: list[int]) -> np.ndarray:
        sizes = [len(c) for c in counts]
        places = np.fromiter((hash(t) % SKETCH_SIZE for c in counts for t in c), np.int64, sum(sizes))
        often = np.fromiter((n for c in counts for n in c.values()), np.int64, sum(sizes))
        sketches = np.zeros((len(counts), SKETCH_SIZE))
        owner = np.repeat(np.arange(len(counts)), sizes)
        np.maximum.at(sketches.ravel(), owner * SKETCH_SIZE + places, impact(often, np.repeat(np.array(factors, np.int64), sizes)).astype(float))
        return sketches

    @staticmethod
    def _score(terms: dict[bytes, int], counts: Counter[bytes], factor: int) -> int:
        return sum(weight * impact(counts[term], factor) for term, weight in terms.items() if term in counts)

    def _place(self, q: int, doc_id, score: int) -> None:
        best = self.best[q]
        if score > 0:
            insort(best, (-score, doc_id is None, doc_id))
            del best[self.top :]
            if len(best) == self.top:
                self.least[q] = max(1, -best[-1][0])
