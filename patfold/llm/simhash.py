"""Near-duplicate documents by SimHash, found with the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority vote of its hashed
shingles; similar texts differ in few bits.  To find all fingerprints within a
distance without comparing all of them, the bits are split into groups, and
each group gets a threshold of its own.  If the thresholds, plus one each, add
up to the distance plus one, two near fingerprints must be near in some group.
Groups hold correlated bits, and a dynamic program over expected candidate
counts chooses how many groups there are and what each may tolerate.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patfold.llm.components import connected_components
from patfold.llm.text import LOWER, NOT_SPACE, Texts, annotate, running
from patfold.session import checkpoint

BITS = 64

#: Members of one candidate group compared in one place; larger groups are compared block by block.
BLOCK_MEMBERS = 8192

#: What storing, moving and probing one key costs, in comparisons of two fingerprints.
_KEY_COST = 2500


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = 4) -> DataFrame:
    """``row`` (the ``keep`` columns) and ``fingerprint`` of every document, as a signed long.

    Words are what stands between white space, with A-Z lower-cased.  A bit is
    one if it is set in more than half of the XXH64 hashes (seed 42) of all runs
    of ``shingle_words`` words, repeated ones included.  A text of fewer words is
    one shingle; null and wordless texts have fingerprint zero.
    """

    def scan(texts: Texts, piece: pa.RecordBatch) -> list[pa.Array]:
        inside = NOT_SPACE[texts.data]
        starts, ends = texts.spans(inside)
        stays = inside.copy()
        stays[ends[ends < len(stays)]] = True
        plain = memoryview(np.where(inside, LOWER[texts.data], np.uint8(32))[stays].tobytes())
        moved = running(stays)
        first = np.searchsorted(starts, texts.bounds)
        n_words = np.diff(first)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
        owner = np.repeat(np.arange(len(texts)), n_shingles)
        at = np.arange(len(owner)) - running(n_shingles)[owner] + first[owner]
        last = np.minimum(at + shingle_words, first[owner + 1]) - 1
        digest = xxhash.xxh64_intdigest
        spans = zip(moved[starts[at]].tolist(), moved[ends[last]].tolist(), strict=True)
        hashes = np.fromiter((digest(plain[a:b], 42) for a, b in spans), np.uint64, len(at))
        votes = np.zeros((len(texts), BITS), np.int64)
        for k in range(0, len(hashes), 1 << 18):
            some = owner[k : k + (1 << 18)]
            groups = np.flatnonzero(np.diff(some, prepend=-1))
            votes[some[groups]] += np.add.reduceat(_bits(hashes[k : k + (1 << 18)]), groups, axis=0, dtype=np.int64)
        won = 2 * votes > n_shingles[:, None]
        return [pa.array(np.packbits(won, axis=1, bitorder="little").view(np.int64).ravel())]

    return annotate(docs, scan, "fingerprint long", keep)


def near_duplicates(prints: DataFrame, max_distance: int = 4, block_members: int = BLOCK_MEMBERS) -> DataFrame:
    """``(fingerprint, component, component_id)`` for every fingerprint of ``prints(doc_id, fingerprint)``.

    Fingerprints link if they differ in ``max_distance`` bits or fewer;
    ``component`` is the smallest fingerprint that links lead to, and
    ``component_id`` the smallest ``doc_id``, null if all are null.  Equal
    fingerprints are compared once, whatever the number of their documents.
    """
    nodes = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    masks = choose_masks(*_bit_statistics(nodes), max_distance)
    components = connected_components(_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), masks, max_distance, block_members))
    linked = nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = linked.select("fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(ids, "component").select("fingerprint", "component", "component_id")


def choose_masks(n: int, together: np.ndarray, max_distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within the distance agree under one of them.

    ``together[i, j]`` counts the fingerprints, of ``n``, with both bits set.  A
    group of bits with threshold t yields one mask for each choice of t bits
    left out.  Groups are formed for several numbers of groups; of all
    thresholds that find every pair, the cheapest by expected keys and
    candidates are taken.
    """
    n = max(n, 1)
    best: tuple[float, list[int]] = (np.inf, [])
    for n_groups in range(1, max_distance + 2):
        groups = _correlated_groups(n, together, n_groups)
        #: plans[s]: least cost of groups so far whose thresholds plus one add up to s.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            distances = _distance_distribution(n, together, group, max_distance)
            grown: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, chosen) in plans.items():
                for spared in range(max_distance + 2 - total):
                    more = 0.0
                    if spared:
                        t = min(spared - 1, len(group))
                        pairs = sum(distances[d] * comb(len(group) - d, t - d) for d in range(t + 1))
                        more = n * comb(len(group), t) * _KEY_COST + n * n / 2 * pairs
                    if cost + more < grown.get(total + spared, (np.inf,))[0]:
                        grown[total + spared] = (cost + more, [*chosen, spared - 1])
            plans = grown
        cost, thresholds = plans[max_distance + 1]
        if cost < best[0]:
            masks = []
            for group, t in zip(groups, thresholds, strict=True):
                if t >= 0:
                    whole = sum(1 << b for b in group)
                    masks += [whole - sum(1 << b for b in left) for left in combinations(group, min(t, len(group)))]
            best = cost, masks
    return best[1]


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_statistics(nodes: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for every two bits how many have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_pydict({"counts": pa.array([[n, *total.ravel()]], pa.list_(pa.float64()))})

    counted = nodes.select("fingerprint").mapInArrow(count, "counts array<double>")
    rows = counted.select(F.posexplode("counts")).groupBy("pos").agg(F.sum("col")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for pos, n in rows:
        flat[pos] = n
    return int(flat[0]), flat[1:].reshape(BITS, BITS)


def _correlated_groups(n: int, together: np.ndarray, n_groups: int) -> list[list[int]]:
    """Deal all bits to groups of even size, each joined by the bit most correlated with it."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(share * (1 - share))
    with np.errstate(divide="ignore", invalid="ignore"):
        related = np.nan_to_num(np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = list(range(BITS)), []
    for k in range(n_groups):
        group = [min(left, key=lambda b: spread[b])]
        left.remove(group[0])
        while len(group) < BITS * (k + 1) // n_groups - BITS * k // n_groups:
            group.append(max(left, key=lambda b: related[b, group].max()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def _distance_distribution(n: int, together: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Chance that two fingerprints differ in 0 .. ``most`` bits of a group.

    Bits are taken in the group's order, each depending on the one before it.
    """
    n = max(n, 1)
    share = np.diag(together) / n
    agree = share**2 + (1 - share) ** 2
    chance = np.zeros((most + 1, 2))  # by differing bits so far, and whether the last bit agreed
    chance[0, 1] = agree[group[0]]
    chance[1:2, 0] = 1 - agree[group[0]]
    for a, b in zip(group, group[1:], strict=False):
        both = together[a, b] / n
        cells = np.array([both, share[a] - both, share[b] - both, 1 - share[a] - share[b] + both])
        agree_both = float((cells**2).sum())
        after_agree = agree_both / max(agree[a], 1e-12)
        after_differ = np.clip((agree[b] - agree_both) / max(1 - agree[a], 1e-12), 0, 1)
        stays = np.stack([chance[:, 0] * after_differ, chance[:, 1] * after_agree], 1).sum(1)
        leaves = chance.sum(1) - stays
        chance = np.stack([np.append(0, leaves[:-1]), stays], 1)
    return chance.sum(1)


def _links(nodes: DataFrame, masks: list[int], max_distance: int, block_members: int) -> DataFrame:
    """Enough links ``(a, b)`` to connect every near pair that shares the bits of a mask."""
    signed = [int(np.uint64(m).view(np.int64)) for m in masks]
    keys = nodes.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits")).withColumn(
        "bits", F.col("bits").bitwiseAND(F.col("fingerprint"))
    )
    large = (
        keys.groupBy("mask", "bits").count().where(F.col("count") > block_members)
        .select("mask", "bits", F.ceil(F.col("count") / (block_members // 2)).cast("int").alias("blocks"))
    )
    # A member of a large group meets every block of it: once in each pair of blocks that holds its own.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (
        keys.join(large, ["mask", "bits"], "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
        .select("mask", "bits", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "fingerprint")
    )
    group = ["mask", "bits", "one", "two"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            table = table if rest is None else np.concatenate([rest, table], 1)
            cuts = np.flatnonzero((np.diff(table[:4]) != 0).any(0)) + 1
            if len(cuts):
                yield _connect(table[:, : cuts[-1]], np.append(0, cuts), max_distance)
                table = table[:, cuts[-1] :]
            rest = table
        if rest is not None:
            yield _connect(rest, np.array([0, rest.shape[1]]), max_distance)

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long")


def _connect(table: np.ndarray, bounds: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links that span the near fingerprints of each group, one fewer than there are members.

    From a member the search goes to all near ones not yet reached, so it never lists all pairs.
    """
    nodes, prints = table[4], table[5].view(np.uint64)
    links: list[tuple[np.ndarray, np.ndarray]] = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        left, queue = np.arange(a, b), []
        while len(left):
            if queue:
                at = queue.pop()
            else:
                at, left = left[0], left[1:]
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            if near.any():
                reached = left[near]
                links.append((np.full(len(reached), nodes[at]), nodes[reached]))
                queue.extend(reached)
                left = left[~near]
    ends = (np.concatenate([x[k] for x in links]) if links else np.zeros(0, np.int64) for k in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])
