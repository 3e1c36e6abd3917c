"""Fingerprints and near-duplicate groups against plain loops over all pairs."""

import random
import re

import numpy as np
import xxhash

from geodensity.llm.simhash import near_duplicates, trie_pairs

from .corpora import ODD_TEXTS, documents, random_texts


def brute_print(text, shingle=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_same_as_all_pairs(spark):
    texts = random_texts(80, longest=200)
    texts += [t.replace(" ", "  ", 3).upper() if i % 2 else t + " tail" for i, t in enumerate(texts[:40])] + ODD_TEXTS
    # Short texts over few words give fingerprints that lie close together and form chains.
    texts += [f"{a} {b}" for a in "pqrs" for b in "tuvw"] * 2
    prints = [brute_print(t) for t in texts]
    near = [[j for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 8] for i in range(len(texts))]
    group = list(range(len(texts)))
    while (better := [min(group[j] for j in near[i]) for i in range(len(texts))]) != group:
        group = better
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), max_distance=8).collect()}
    for i in range(len(texts)):
        assert got[i]["bits"] & (2**64 - 1) == prints[i]
        assert got[i]["component_id"] == group[i]
        assert got[i]["n_links"] == len(near[i]) - 1


def test_trie_walk_finds_every_close_pair():
    rng = random.Random(5)
    centre = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centre for _ in range(30)}
    a = np.sort(np.array(sorted(values), dtype=np.uint64))
    found = {(int(i), int(j)) for x, y in trie_pairs(a, a, 2) for i, j in zip(x, y, strict=True)}
    want = {(i, j) for i in range(len(a)) for j in range(i + 1, len(a)) if int(a[i] ^ a[j]).bit_count() <= 2}
    assert want and found == want


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
