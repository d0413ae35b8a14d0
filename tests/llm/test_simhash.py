"""SimHash groups, held against all pairs on small tables."""

import random
import re

import numpy as np
import pytest
import xxhash

from tracemine.llm import simhash


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_roots(bits):
    """Smallest position reachable over pairs that differ in three bits or fewer."""
    root = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if root[j] < root[i] and (a ^ b).bit_count() <= 3:
                    root[i], changed = root[j], True
    return root


def test_groups_match_all_pairs(table):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \t\n", "One", "one two", "one two three", "ONE two\x0bthree", "é x É y"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 300))
        for _ in range(rng.randint(1, 5)):
            rows.append(" ".join(base))
            base = base[:]
            base[rng.randrange(len(base))] = rng.choice(words)
    got = sorted(simhash.near_groups(table(rows)).collect())
    bits = [brute_fingerprint(t) for t in rows]
    assert [g.fingerprint for g in got] == [f"{b:016x}" for b in bits]
    assert [g.component_id for g in got] == brute_roots(bits)
    assert simhash.near_groups(table([])).count() == 0


@pytest.mark.parametrize("size", [40, 1500])
def test_bucket_links_connect_what_pairs_connect(size):
    rng = np.random.default_rng(size)
    centre = rng.integers(0, 2**63, 3, dtype=np.uint64)
    bits = np.unique([int(rng.choice(centre)) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False))
                      for _ in range(size)]).astype(np.uint64)
    links = simhash.link_bucket(bits)
    assert all((a ^ b).bit_count() <= 3 for a, b in links) and len(links) < len(bits)
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 3

    def groups(pairs):
        label = np.arange(len(bits))
        for _ in range(len(bits)):
            new = label.copy()
            np.minimum.at(new, pairs[0], label[pairs[1]])
            np.minimum.at(new, pairs[1], label[pairs[0]])
            if (new == label).all():
                return label.tolist()
            label = new

    place = {int(b): i for i, b in enumerate(bits)}
    mine = np.array([[place[a], place[b]] for a, b in links]).T
    assert groups(mine) == groups(np.nonzero(near))


def test_components_follow_long_chains(spark):
    nodes = spark.range(1, 60).withColumnRenamed("id", "node")
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 45), (45, 55), (3, 3)], "a long, b long")
    got = {r.node: r.root for r in simhash.components(nodes, links).collect()}
    assert got == {n: 1 if n <= 40 else 45 if n in (45, 50, 55) else n for n in range(1, 60)}
