"""Tell the language of a text by compressing it.

Text compresses best next to text of its own language.  For each language some
labelled documents become a zstandard dictionary; a new text is compressed with
every dictionary and gets the language of the smallest result.  If the runner-up
is about as small, the answer isn't trusted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.llm.text import Texts, annotate

#: Texts are compressed in parts of this many bytes, since a long text soon becomes its own dictionary.
PART_BYTES = 2048

_LETTER = regex.compile(r"\p{L}")


def learn_languages(labelled: DataFrame, excerpts: int = 128, excerpt_chars: int = 1000) -> dict[str, bytes]:
    """A dictionary of raw text for each language of ``labelled(text, lang)``, most frequent language first.

    It holds the beginnings of at most ``excerpts`` documents of the language,
    chosen by a hash of their text, so it doesn't depend on the order of rows.
    The choice is as small as the dictionaries, so texts stay where they are read.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text <> ''")
    slots = rows.select("lang", F.xxhash64("text").alias("chosen")).groupBy("lang", F.pmod("chosen", F.lit(excerpts)).alias("slot"))
    chosen = slots.agg(F.min("chosen").alias("chosen"), F.count("*").alias("n")).select(F.col("lang").alias("of"), "chosen", "n")
    excerpt = F.substring("text", 1, excerpt_chars).alias("excerpt")
    found = rows.join(F.broadcast(chosen), (F.col("lang") == F.col("of")) & (F.xxhash64("text") == F.col("chosen"))).select("lang", "chosen", "n", excerpt)
    totals: dict[str, int] = {}
    texts: dict[str, list[str]] = {}
    for row in found.distinct().orderBy("lang", "chosen").collect():
        totals[row.lang] = totals.get(row.lang, 0) + row.n
        texts.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(texts[lang]).encode() for lang in sorted(texts, key=lambda x: (-totals[x], x))}


def detect_language(docs: DataFrame, languages: dict[str, bytes], keep: list[str], min_margin: float = 0.02) -> DataFrame:
    """``row`` (the ``keep`` columns), ``lang_pred``, ``score`` and ``trusted`` of every whole text.

    ``score`` is how much smaller the best result is than the next, from 0 to 1.
    Below ``min_margin`` the answer isn't ``trusted``.  ``und`` stands for null
    texts and texts without a letter, and for all if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    return annotate(docs, _Detector(shared, min_margin), "lang_pred string, score double, trusted boolean", keep)


class _Detector:
    def __init__(self, shared, min_margin: float):
        self.shared, self.min_margin = shared, min_margin
        self.compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": []}

    def __call__(self, texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        if not self.compressors:
            for text in self.shared.value.values():
                known = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=3)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        langs = list(self.shared.value)
        answers, scores = [], []
        for k in range(len(texts)):
            text = texts[k]
            if not langs or not _LETTER.search(text.decode()):
                answers.append("und")
                scores.append(0.0)
                continue
            parts = [text[i : i + PART_BYTES] for i in range(0, len(text), PART_BYTES)]
            sizes = np.array([sum(len(c.compress(part)) for part in parts) for c in self.compressors])
            best = int(sizes.argmin())
            answers.append(langs[best])
            scores.append(1.0 - sizes[best] / np.delete(sizes, best).min() if len(langs) > 1 else 1.0)
        return [pa.array(answers, pa.string()), pa.array(scores, pa.float64()), pa.array(np.array(scores) >= self.min_margin)]
