"""Count the tokens of a byte-level BPE tokenizer with a compiled transducer.

Such a tokenizer first splits text into words, runs of digits, marks or white
space, and then merges bytes within each.  The split is a finite automaton: its
transitions say where a part begins.  Texts are cut into short chunks, and
each chunk is run from all states at once, which gives a map from states to
states.  A parallel prefix scan composes these maps, so every chunk learns the
state it begins in, and a second run reads the parts off.  The tokens that a
part emits depend on the part alone; they are compiled once per distinct part.
Tokenizers that split in another way get whole texts instead.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from patfold.llm.text import Texts, annotate, running, span_hashes

#: Character classes: space, other white space, digits, marks, apostrophe, letters;
#: letters that can end a contraction ('s 't 'm 'd, 're 've, 'll) have classes of their own.
SPACE, WHITE, DIGIT, MARK, QUOTE, LETTER, ONE, R_V, E, L = range(10)
N_CLASSES = 10

#: What was read: nothing or a whole contraction; one space; one other white space; several of
#: them, the last a space or not; letters; digits; marks; an apostrophe that may begin a contraction, alone or with its first letter.
START, AFTER_SPACE, AFTER_WHITE, SPACES, WHITES, IN_WORD, IN_NUMBER, IN_MARKS, QUOTED, QUOTED_RV, QUOTED_L = range(11)
N_STATES = 11

#: Set by a transition if a part begins at the character read, or at the one before it.
HERE, BEFORE = 1, 2

CHUNK = 64
_CACHED_PARTS = 500_000


def _step(state: int, char: int) -> tuple[int, int]:
    """The next state and where a part begins."""
    white = char in (SPACE, WHITE)
    joins = {DIGIT: IN_NUMBER, MARK: IN_MARKS, QUOTE: IN_MARKS}.get(char, IN_WORD)
    opens = QUOTED if char == QUOTE else joins
    if white:
        if state in (AFTER_SPACE, AFTER_WHITE, SPACES, WHITES):
            return (SPACES if char == SPACE else WHITES), 0
        return (AFTER_SPACE if char == SPACE else AFTER_WHITE), HERE
    if state == AFTER_SPACE:
        return joins, 0
    if state == SPACES:
        return joins, BEFORE
    if state == WHITES:
        return opens, BEFORE | HERE
    if state == QUOTED:
        if joins == IN_MARKS:
            return IN_MARKS, 0
        return {ONE: (START, 0), R_V: (QUOTED_RV, 0), L: (QUOTED_L, 0)}.get(char, (joins, HERE))
    if state in (QUOTED_RV, QUOTED_L):
        if char == (E if state == QUOTED_RV else L):
            return START, 0
        return (IN_WORD, BEFORE) if joins == IN_WORD else (opens, BEFORE | HERE)
    if state == joins:
        return state, 0
    return opens, HERE


def _compile() -> tuple[np.ndarray, np.ndarray]:
    """Transition tables; the second half of the classes begins a text and forgets the state."""
    table = np.array([[_step(s, c) for c in range(N_CLASSES)] + [_step(START, c) for c in range(N_CLASSES)] for s in range(N_STATES)])
    return table[..., 0].astype(np.uint8), table[..., 1].astype(np.uint8)


_NEXT, _BEGINS = _compile()


def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, MARK, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text, points = "".join(map(chr, points)), np.array(points)
    for pattern, char in ((r"\s+", WHITE), (r"\p{L}+", LETTER), (r"\p{N}+", DIGIT)):
        for found in regex.finditer(pattern, text):
            classes[points[found.start() : found.end()]] = char
    for chars, char in ((" ", SPACE), ("'", QUOTE), ("stmd", ONE), ("rv", R_V), ("e", E), ("l", L)):
        classes[[ord(c) for c in chars]] = char
    return classes


def find_parts(classes: np.ndarray) -> np.ndarray:
    """True where a part begins; ``classes`` has ``N_CLASSES`` added where a text begins."""
    n = len(classes)
    chunks = np.zeros(-(-n // CHUNK) * CHUNK, np.int64)
    chunks[:n] = classes
    columns = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(N_STATES), (columns.shape[1], 1))
    width = 2 * N_CLASSES
    follow, begins = _NEXT.ravel().astype(np.int64), _BEGINS.ravel()
    for column in columns:
        maps = follow[maps * width + column[:, None]]
    reach = 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].copy(), 1)
        reach *= 2
    state = np.append(START, maps[:-1, START])
    marks = np.zeros(columns.shape, np.uint8)
    for k, column in enumerate(columns):
        at = state * width + column
        marks[k], state = begins[at], follow[at]
    marks = marks.T.ravel()[:n]
    found = (marks & HERE) > 0
    found[:-1] |= (marks[1:] & BEFORE) > 0
    return found


def splits_as_compiled(tokenizer: dict) -> bool:
    """Whether a tokenizer, given as its JSON, splits texts by the rules of the transducer and nothing else changes them."""
    split = tokenizer.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    added = tokenizer.get("added_tokens", [])
    return bool(plain) and not tokenizer.get("normalizer") and not any(x[k] for x in added for k in ("single_word", "lstrip", "rstrip"))


def count_tokens(docs: DataFrame, keep: list[str], tokenizer_file: str) -> DataFrame:
    """``row`` (the ``keep`` columns), ``n_bytes`` and ``n_tokens`` of every whole text.

    ``tokenizer_file`` is a tokenizer in JSON form.  Nothing is
    added at the ends of a text, and a special string inside a text is one token,
    as in the tokenizers library.  A null text is empty.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        source = file.read()
    rules = json.loads(source)
    special = [x["content"].encode() for x in rules.get("added_tokens", [])]
    table = character_classes() if splits_as_compiled(rules) else None
    shared = docs.sparkSession.sparkContext.broadcast((source, special, table))
    return annotate(docs, _Counter(shared), "n_bytes long, n_tokens long", keep)


class _Counter:
    def __init__(self, shared):
        self.shared = shared
        self.tokenizer: Tokenizer | None = None
        self.known: dict[int, int] = {}

    def __getstate__(self) -> dict:
        return {"shared": self.shared, "tokenizer": None, "known": {}}

    def __call__(self, texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        _, special, table = self.shared.value
        n_bytes = np.diff(texts.bounds)
        if not len(texts.data):
            return [pa.array(n_bytes), pa.array(np.zeros(len(texts), np.int64))]
        if table is None:
            whole = self._encode([texts[k].decode() for k in range(len(texts))])
            return [pa.array(n_bytes), pa.array(np.array(whole, np.int64))]
        one, two = _find_strings(texts, special)
        first = np.flatnonzero((texts.data & 0xC0) != 0x80)
        codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        classes = table[codes]
        begins = np.unique(np.concatenate([texts.bounds[:-1], one, two]))
        classes[np.searchsorted(first, begins[begins < len(texts.data)])] += N_CLASSES
        starts = first[find_parts(classes)]
        ends = np.append(starts[1:], len(texts.data))
        plain = running(np.bincount(one, minlength=len(texts.data) + 1) - np.bincount(two, minlength=len(texts.data) + 1))[1:][starts] == 0
        starts, ends = starts[plain], ends[plain]
        hashes, at, group = np.unique(span_hashes(texts.data, starts, ends), return_index=True, return_inverse=True)
        counts = self._tokens(texts.data, hashes, starts[at], ends[at])[group]
        n_tokens = np.bincount(texts.owners(starts), counts, len(texts)) + np.bincount(texts.owners(one), minlength=len(texts))
        return [pa.array(n_bytes), pa.array(n_tokens.astype(np.int64))]

    def _tokens(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each distinct part; new parts are encoded once."""
        if len(self.known) > _CACHED_PARTS:
            self.known.clear()
        keys = hashes.tolist()
        new = [k for k, h in enumerate(keys) if h not in self.known]
        parts = [data[starts[k] : ends[k]].tobytes().decode() for k in new]
        for k, n in zip(new, self._encode(parts), strict=True):
            self.known[keys[k]] = n
        return np.array([self.known[h] for h in keys])

    def _encode(self, texts: list[str]) -> list[int]:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.shared.value[0])
        return [len(x) for x in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


def _find_strings(texts: Texts, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of special strings that lie within one text."""
    data, found = texts.data.tobytes(), []
    for string in strings:
        at = data.find(string)
        while at >= 0:
            if at + len(string) <= texts.bounds[texts.owners(np.array([at]))[0] + 1]:
                found.append((at, at + len(string)))
                at = data.find(string, at + len(string))
            else:
                at = data.find(string, at + 1)
    return tuple(np.array(sorted(found), np.int64).reshape(-1, 2).T)
