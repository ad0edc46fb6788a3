"""Quality rules for documents: text statistics and distribution divergence.

Base rules catch documents that are too short or repeat themselves.  The
remaining ones are compared with their likely language: a document's
histograms of character classes and of common words are measured against the
histograms of every language in the corpus by Jensen-Shannon distance.
Symbol soup, shouting, and word lists lie far from all languages.  Short texts
lie off by chance too, the more the shorter they are, so a distance counts only
beyond what texts of that length reach at random.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patfold.llm.text import LOWER, NOT_SPACE, Texts, annotate, mix, span_hashes, summarise, totals, window_hashes

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

#: Character classes: lower case, upper case, digits, white space, sentence marks, other ASCII, non-ASCII.
_CLASS = np.full(256, 5, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[~NOT_SPACE], _CLASS[list(b".,;:?'\"-()")], _CLASS[128:] = 0, 1, 2, 3, 4, 6
N_CLASSES = 7

#: Numbers of words for which chance distances are drawn; those between are interpolated.
LENGTHS = np.round(20 * 2 ** np.arange(0, 10, 0.5)).astype(int)

#: Text bytes counted at once for the references; few large counts are cheaper to add up.
COUNTED_BYTES = 1 << 20


@dataclass(frozen=True)
class References:
    """Histograms of every language over character classes and over one common vocabulary.

    ``chance`` has, for every language and each of ``LENGTHS``, the word distance
    that texts of so many random words of the language hardly ever exceed.
    """

    vocabulary: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    chance: np.ndarray


def language_references(docs: DataFrame, common_words: int = 200) -> References:
    """Count character classes and common words of each ``lang`` over all documents.

    The vocabulary joins the ``common_words`` most frequent words of each
    language.  Documents without a language are left out; without any there is
    no reference.
    """
    known = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")

    def count_words(texts: Texts, piece: pa.RecordBatch) -> dict:
        langs, group = _groups(piece.column("lang"))
        starts, ends = texts.spans(NOT_SPACE[texts.data])
        words = span_hashes(LOWER[texts.data], starts, ends)
        owner = group[texts.owners(starts)]
        found: dict = {"lang": [], "word": [], "n": []}
        for k, lang in enumerate(langs):
            word, n = np.unique(words[owner == k], return_counts=True)
            found["lang"] += [lang] * len(word)
            found["word"].append(word.view(np.int64))
            found["n"].append(n)
        return found | {"word": pa.array(np.concatenate(found["word"])), "n": pa.array(np.concatenate(found["n"]), pa.int64())}

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    word_counts = summarise(known, count_words, "lang string, word long, n long", COUNTED_BYTES).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rows = word_counts.withColumn("rank", rank).where(F.col("rank") <= common_words).select("word").distinct().collect()
    vocabulary = np.sort(np.array([row[0] for row in rows], np.int64).view(np.uint64))

    def count(texts: Texts, piece: pa.RecordBatch) -> dict:
        langs, group = _groups(piece.column("lang"))
        counts = np.concatenate(_histograms(texts, vocabulary), 1)
        summed = np.zeros((len(langs), counts.shape[1]), np.int64)
        np.add.at(summed, group, counts)
        return {"lang": pa.array(langs, pa.string()), "counts": pa.array(list(summed), pa.list_(pa.int64()))}

    sums = (
        summarise(known, count, "lang string, counts array<long>", COUNTED_BYTES).select("lang", F.posexplode("counts"))
        .groupBy("lang", "pos").agg(F.sum("col").alias("n"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("counts"))
    )
    table = np.array([row[0] for row in sums.select("counts.n").collect()], float).reshape(-1, N_CLASSES + len(vocabulary) + 1)
    words = _shares(table[:, N_CLASSES:])
    return References(vocabulary, _shares(table[:, :N_CLASSES]), words, _chance_distances(words))


def _chance_distances(references: np.ndarray, draws: int = 100, deviations: float = 8) -> np.ndarray:
    """Mean distance of random texts to the language they are drawn from, plus some standard deviations.

    Real texts repeat their words and may mix languages, so they spread about
    twice as wide as random ones.
    """
    rng = np.random.default_rng(0)
    limits = np.zeros((len(references), len(LENGTHS)))
    for k, q in enumerate(references):
        q = q[q > 0]
        for j, n in enumerate(LENGTHS):
            distances, _ = _nearest(rng.multinomial(n, q, draws), q[None])
            limits[k, j] = distances.mean() + deviations * distances.std()
    return limits


def _groups(column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Distinct values of a column, and the number of each row's value among them."""
    coded = column.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy()


def measure(
    docs: DataFrame, keep: list[str], references: References | None = None, window: int = 8
) -> DataFrame:
    """Text statistics and distances of every document, beside ``row`` (the ``keep`` columns).

    ``n_words``, ``word_chars``: words between white space and their characters;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words in runs of ``window``
    words that occur twice or more; ``class_distance``, ``word_distance``: to the
    nearest language, null without references or words; ``chance_distance``: the
    word distance that a text of that language and length may have by chance.  A
    null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(references)

    def scan(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        data, bounds = texts.data, texts.bounds
        starts, ends = texts.spans(NOT_SPACE[data])
        first = np.searchsorted(starts, bounds)
        n_words = np.diff(first)
        chars = totals(NOT_SPACE[data] & ((data & 0xC0) != 0x80), bounds)
        columns = [n_words, chars, totals(_SYMBOL[data], bounds), _repeated_lines(texts, starts)]
        columns.append(_repeated_words(span_hashes(data, starts, ends), first, window))
        distances = [np.full(len(texts), np.nan)] * 3
        known = shared.value
        if known is not None and len(known.classes):
            classes, words = _histograms(texts, known.vocabulary)
            word_distance, lang = _nearest(words, known.words)
            chance = np.zeros(len(texts))
            for k, limits in enumerate(known.chance):
                chance[lang == k] = np.interp(np.log(np.maximum(n_words[lang == k], 1)), np.log(LENGTHS), limits)
            distances = [_nearest(classes, known.classes)[0], word_distance, chance]
        return [pa.array(x.astype(np.int64)) for x in columns] + [pa.array(x, mask=np.isnan(x) | (n_words == 0)) for x in distances]

    return annotate(docs, scan, f"{STATISTICS}, class_distance double, word_distance double, chance_distance double", keep)


def base_failed(min_words: int = 20, repeat_percent: int = 30):
    """True for documents of few words, or with a larger share of repeated words."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))


def diverges(
    max_class_distance: float = 0.26, min_words: int = 50, max_word_distance: float = 0.42, min_common_words: int = 20
):
    """True for documents that lie far from every language.

    Histograms of short texts vary by chance.  So character classes are only
    judged from ``min_words`` words on.  Common words are judged from
    ``min_common_words`` on, where the distance must also exceed what chance explains.
    """
    odd_classes = (F.col("n_words") >= min_words) & (F.col("class_distance") > max_class_distance)
    odd_words = (F.col("n_words") >= min_common_words) & (F.col("word_distance") > F.greatest(F.lit(max_word_distance), "chance_distance"))
    return F.coalesce(odd_classes, F.lit(False)) | F.coalesce(odd_words, F.lit(False))


def _repeated_lines(texts: Texts, words: np.ndarray) -> np.ndarray:
    """Lines with a word less the distinct ones among them, for each text."""
    starts, ends, first = texts.lines()
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    worded = np.searchsorted(words, ends) > np.searchsorted(words, starts)
    owner = owner[worded]
    lines = span_hashes(texts.data, starts[worded], ends[worded])
    _, where = np.unique(mix(lines + owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(owner[where], minlength=len(texts))


def _repeated_words(words: np.ndarray, first: np.ndarray, width: int) -> np.ndarray:
    """Words inside windows of ``width`` words found twice or more in their text."""
    windows = window_hashes(words, width)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(windows)]
    whole = np.arange(len(windows)) + width <= first[owner + 1]
    at = np.flatnonzero(whole)
    keys = mix(windows[at] + owner[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = at[order[np.append(same, False) | np.append(False, same)]] if len(at) else at
    edge = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + width, minlength=len(words) + 1)
    return totals(np.cumsum(edge[:-1]) > 0, first)


def _histograms(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of vocabulary words with all others last, for each text."""
    n, size = len(texts), len(vocabulary) + 1
    owner = np.repeat(np.arange(n) * N_CLASSES, np.diff(texts.bounds))
    classes = np.bincount(owner + _CLASS[texts.data], minlength=n * N_CLASSES)
    starts, ends = texts.spans(NOT_SPACE[texts.data])
    words = span_hashes(LOWER[texts.data], starts, ends)
    at = np.searchsorted(vocabulary, words)
    if len(vocabulary):
        at[vocabulary[np.minimum(at, size - 2)] != words] = size - 1
    counts = np.bincount(texts.owners(starts) * size + at, minlength=n * size)
    return classes.reshape(n, N_CLASSES), counts.reshape(n, size)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def _nearest(counts: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jensen-Shannon distance (0 to 1) of each row to the nearest reference, and which one that is.

    Most counts of a text are zero, so terms are computed for the others only.
    """
    row, column = np.nonzero(counts)
    p = counts[row, column] / counts.sum(1)[row]
    own = np.bincount(row, _plogp(p), len(counts))
    best, which = np.full(len(counts), np.inf), np.zeros(len(counts), np.int64)
    for k, q in enumerate(references):
        halves = _plogp(q / 2)
        both = halves.sum() + np.bincount(row, _plogp((p + q[column]) / 2) - halves[column], len(counts))
        divergence = (own + _plogp(q).sum()) / 2 - both
        which[divergence < best] = k
        best = np.minimum(best, divergence)
    return np.sqrt(np.clip(best, 0, 1)), which


def _plogp(p: np.ndarray) -> np.ndarray:
    return p * np.log2(np.where(p > 0, p, 1))
