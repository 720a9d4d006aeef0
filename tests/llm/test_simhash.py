"""SimHash groups against a comparison of all pairs. Texts are made up."""

import random
import re

import xxhash

from feedlens.llm import simhash


def plain_fingerprint(text, size=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance=3):
    """Smallest id reachable from each id."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "délta", "É", "zeta\x85", "eta\xa0x", "a\x1cb"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \t\n\r\x0b\f", "one", "One two", "ONE TWO", "one two three"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        texts += [" ".join(base)] * 2
        for _ in range(6):
            edited = list(base)
            edited[rng.randrange(len(edited))] = "edited"
            texts.append("\n".join(edited))
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == marks
    groups = plain_groups(marks)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_links_find_every_close_pair_of_dense_fingerprints(spark):
    rng = random.Random(9)
    points = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(20):
        centre = rng.getrandbits(64)
        for _ in range(15):
            near = centre
            for _ in range(rng.randrange(5)):
                near ^= 1 << rng.randrange(64)
            points.add(near)
    points = sorted(points)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(points)]
    found = simhash.links(spark.createDataFrame(signed, "fingerprint long, id long")).collect()
    want = {(i, j) for i, p in enumerate(points) for j, q in enumerate(points[:i]) if (p ^ q).bit_count() <= 3}
    assert {(max(r), min(r)) for r in found} == want


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "other words"), (2, "x y")], "doc_id long, text string")
    rows = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2)]
    assert simhash.first_of_each_group(docs).count() == 4
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
