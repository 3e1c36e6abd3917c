"""Near-duplicate documents by SimHash fingerprints and a binary trie joined with itself.

Fingerprints that differ in a few bits are found by walking pairs of trie nodes from the root down:
a pair gathers one error for every level at which its two paths part, and is dropped with all that
lies below it once the errors exceed the allowed distance. Sorted fingerprints are the trie: a node
is a range of them, and its children split the range at one bit.

The upper levels are dealt out by Spark. A fingerprint goes to the subtree of its own first bits and,
as a visitor, to the smaller subtrees that these bits can reach within the allowed errors. Each task
then walks one subtree and returns at most one row per fingerprint, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodensity.llm.text import read_words, small_batches
from geodensity.operators.components import connected_components
from geodensity.session import materialize

SEED = 42
SUBTREE_ROWS = 4_096
_PAIRS_AT_ONCE = 1 << 20
_SMALL_PAIR = 16


def fingerprint(data: bytes, starts: list[int], ends: list[int], shingle: int) -> int:
    """Fingerprint of the words at the given places of ``data``, one space apart."""
    if not starts:
        return 0
    last = max(1, len(starts) - shingle + 1)
    tails = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(data[i:j], SEED) for i, j in zip(starts[:last], tails, strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (64-bit fingerprint as a signed number) of every text, A-Z lower-cased.

    A text of fewer words than a shingle has one shingle, the whole; a text without words, also a null
    one, has fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column("text")):
            words = read_words(batch.column("text"), lower=True)
            joined, starts, ends = words.spaced()
            starts, ends = starts.tolist(), ends.tolist()
            first = words.first.tolist()
            bits = [fingerprint(joined, starts[i:j], ends[i:j], shingle) for i, j in zip(first, first[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(bits, dtype=np.uint64).view(np.int64))], names=["doc_id", "bits"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(hashed, f"doc_id {kind}, bits bigint")


def trie_pairs(a: np.ndarray, b: np.ndarray, max_distance: int, depth: int = 0, errors: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in the sorted arrays ``a`` and ``b`` whose values differ in few bits, in portions.

    All of ``a`` agree in their first ``depth`` bits, as do all of ``b``; these cost ``errors`` already.
    If both are the same array, each pair comes once and none of a value with itself.
    """
    alike = a is b
    ones: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def split(which: int, values: np.ndarray, low: np.ndarray, high: np.ndarray, at: int) -> np.ndarray:
        if at not in ones:
            ones.clear()
            ones[at] = tuple(
                np.concatenate([[0], np.cumsum((x >> np.uint64(63 - at)) & np.uint64(1), dtype=np.int64)]) for x in ((a,) if alike else (a, b))
            )
        count = ones[at][0 if alike else which]
        return high - (count[high] - count[low])

    start = np.array([[0], [len(a)], [0], [len(b)], [errors]], dtype=np.int64)
    stack = [(depth, start)] if len(a) and len(b) else []
    while stack:
        at, pairs = stack.pop()
        a0, a1, b0, b1, wrong = pairs
        small = ((a1 - a0) * (b1 - b0) <= _SMALL_PAIR) | (at == 64)
        if small.any():
            x0, y0, nx, ny = a0[small], b0[small], (a1 - a0)[small], (b1 - b0)[small]
            each = nx * ny
            k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            i = np.repeat(x0, each) + k // np.repeat(ny, each)
            j = np.repeat(y0, each) + k % np.repeat(ny, each)
            close = np.bitwise_count(a[i] ^ b[j]) <= max_distance
            if alike:
                close &= i < j
            if close.any():
                yield i[close], j[close]
        a0, a1, b0, b1, wrong = pairs[:, ~small]
        if not len(a0):
            continue
        am, bm = split(0, a, a0, a1, at), split(1, b, b0, b1, at)
        below = np.concatenate(
            [
                np.stack([a0, am, b0, bm, wrong]),
                np.stack([am, a1, bm, b1, wrong]),
                np.stack([a0, am, bm, b1, wrong + 1]),
                np.stack([am, a1, b0, bm, wrong + 1]),
            ],
            axis=1,
        )
        alive = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_distance)
        if alike:
            alive &= below[0] <= below[2]
        below = below[:, alive]
        stack += [(at + 1, below[:, i : i + _PAIRS_AT_ONCE]) for i in range(0, below.shape[1], _PAIRS_AT_ONCE)]


def _unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; ``roots`` has every place's smallest fellow."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links among distinct fingerprints: ``bits``, ``fellow`` and ``n_links``.

    ``prints`` has ``bits`` (distinct) and ``copies``. A row says that ``bits`` is connected to ``fellow`` and
    has links to ``n_links`` documents in one subtree; a fingerprint's links are the sum over its rows.
    """
    n = prints.count()
    prefix = min(16, max(0, (n // SUBTREE_ROWS).bit_length()))
    flips = [sum(1 << k for k in ks) for e in range(min(max_distance, prefix) + 1) for ks in combinations(range(prefix), e)]
    own = F.shiftrightunsigned("bits", 64 - prefix) if prefix else F.lit(0).cast("long")
    visits = (
        prints.select("bits", "copies", own.alias("own"), F.explode(F.array(*[F.lit(x).cast("long") for x in flips])).alias("flip"))
        .withColumn("subtree", F.col("own").bitwiseXOR(F.col("flip")))
        .filter("subtree <= own")
    )

    def walk(table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((bits, table["flip"].to_numpy()))
        bits, copies, flip = bits[order], table["copies"].to_numpy()[order], table["flip"].to_numpy()[order]
        cuts = np.flatnonzero(np.concatenate([[True], flip[1:] != flip[:-1], [True]]))
        roots, links = np.arange(len(bits)), np.zeros(len(bits), dtype=np.int64)
        if flip[0] == 0:
            home = bits[: cuts[1]]
            for i, j in zip(cuts[:-1], cuts[1:], strict=True):
                guests = bits[i:j] if i else home
                for x, y in trie_pairs(guests, home, max_distance, prefix, int(flip[i]).bit_count()):
                    x = x + i
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    roots = _unite(roots, x, y)
        found = links > 0
        return pa.table({"bits": bits[found].view(np.int64), "fellow": bits[roots[found]].view(np.int64), "n_links": links[found]})

    return visits.select("subtree", "bits", "copies", "flip").groupBy("subtree").applyInArrow(walk, "bits bigint, fellow bigint, n_links bigint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``bits``, ``component_id`` (the smallest id of the group; a document without links is its
    own) and ``n_links`` (other documents within ``max_distance`` bits). Rows that repeat an id are returned
    each; a null id is never the smallest unless its whole group has none.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    links = materialize(linked_fingerprints(distinct, max_distance))
    groups = connected_components(links, "bits", "fellow").withColumnRenamed("node", "bits")
    counts = links.groupBy("bits").agg(F.sum("n_links").alias("others"))
    known = distinct.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(least, "component").join(counts, "bits", "left")
    n_links = F.col("copies") - 1 + F.coalesce("others", F.lit(0))
    return prints.join(known.select("bits", "component_id", n_links.alias("n_links")), "bits").select("doc_id", "bits", "component_id", "n_links")
