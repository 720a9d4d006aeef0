"""The mixture against targets computed step by step, and its promises on odd sources."""

import pytest

from feedlens.llm import mixing, queries


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Divide by weight; cap what is above, and divide the excess again until nothing is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(sizes), {}
    while free:
        level = left / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        free -= above
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 10, "B": 5000, None: 300, "é": 7, "z": 0, "": 40},
        {"hot": 1_000_000, **{f"s{i:02}": 1000 * i for i in range(30)}},
        {"only": 12},
        {"empty": 0},
    ],
)
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def check(rows, text_sizes=None):
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        size[r.source] = size.get(r.source, 0) + r.size
        target[r.source] = r.target
        assert r.source_size >= r.size
    assert target == pytest.approx(plain_targets(size))
    for s in target:
        assert taken[s] == pytest.approx(target[s], rel=0.02, abs=2)


def test_mixture_meets_its_targets_and_repeats(spark):
    docs = [(i, "word " * (i % 97) if i % 11 else None, f"s{i % 5}" if i % 3 else "hot", "mine") for i in range(3000)]
    docs += [(5000, "x " * 20_000, "s1", "m"), (5001, "x y", None, "m"), (None, "x y z", None, "m"), (7, "dup", "s1", "m"), (7, "dup", "s1", "m")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, source string, target string")
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count()
    check(rows)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_stretch_of_the_schedule_is_mixed(spark):
    planned = mixing.targets(spark.createDataFrame([("a", 900), ("b", 900), ("c", 900)], "source string, source_size long"))
    slots = mixing.schedule(planned).orderBy("slot").collect()
    share = {r.source: r.target / 4050 for r in planned.collect()}
    for at in range(0, len(slots) - 300, 300):
        part = [s.source for s in slots[at : at + 300]]
        assert all(abs(part.count(s) / 300 - share[s]) < 0.03 for s in share)


def test_every_stretch_of_the_mixture_is_mixed(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 50), f"s{i % 3}") for i in range(6000)] + [(-1, "x " * 9000, "s1")], "doc_id long, text string, source string")
    rows = mixing.mix(docs).collect()
    assert all(r.taken == sum(p.words for p in r.slots) for r in rows)
    parts = sorted((p.slot, r.source, p.words) for r in rows for p in r.slots)
    total = sum(words for _, _, words in parts)
    share = {r.source: r.target / total for r in rows}
    for low in range(0, parts[-1][0] - 300, 300):
        stretch = [(source, words) for slot, source, words in parts if low <= slot < low + 300]
        size = sum(words for _, words in stretch)
        assert all(abs(sum(words for s, words in stretch if s == source) / size - share[source]) < 0.03 for source in share)


def test_query(spark, sf01):
    rows = queries.source_mixture(spark, sf01)
    from feedlens.sources.tables import read_table

    check(rows.join(read_table(spark, sf01, "documents").select("doc_id", "source"), "doc_id").collect())
