"""Repeated lines of a site against plain counting. Pages are made up."""

from collections import Counter

from feedlens.llm import boilerplate


def test_lines_above_the_ratio_go_and_others_stay(spark):
    pages = [(i, "a", f"Menu\nstory {i}\n\n  Menu  \nfooter" if i % 2 else f"story {i}\nrare {i % 20}") for i in range(100)]
    pages += [(200 + i, "a", "copied page\nwith two lines") for i in range(60)]  # copies count once
    pages += [(300 + i, None, f"Menu\nown {i}") for i in range(4)]  # a small site
    pages += [(400, "b", None), (401, "b", ""), (402, "b", "\n"), (403, "a", "x " * 50_000 + "\nMenu")]
    docs = spark.createDataFrame([(*p, 9) for p in pages], "doc_id long, source string, text string, n_lines int")
    held = {(s, t) for _, s, t in pages if t is not None}
    on = Counter((s, line) for s, t in held for line in {x.strip() for x in t.split("\n")} if line)
    total = Counter(s for s, _ in held)
    gone = {k for k, n in on.items() if n >= min(10, max(3, total[k[0]] / 2)) and n > boilerplate.RATIO * total[k[0]]}
    assert gone == {("a", "Menu"), ("a", "footer"), (None, "Menu")}
    got = {r.doc_id: r for r in boilerplate.drop_repeated_lines(docs).collect()}
    for i, s, t in pages:
        lines = [] if t is None else t.split("\n")
        kept = [x for x in lines if (s, x.strip()) not in gone]
        assert got[i].text == (None if t is None else "\n".join(kept))
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))


def test_small_sites_lose_their_footers(spark):
    sizes = {"two": 2, "three": 3, "nine": 9, "thirty": 30}
    pages = [(s, f"{s} {i}\nfooter" + "\nseldom" * (i < 2) + "\noften" * (i < 10)) for s, n in sizes.items() for i in range(n)]
    rows = boilerplate.drop_repeated_lines(spark.createDataFrame(pages, "source string, text string")).collect()
    left = {s: {x for r in rows if r.source == s for x in r.text.split("\n")} & {"footer", "seldom", "often"} for s in sizes}
    assert left == {"two": {"footer", "seldom", "often"}, "three": {"seldom"}, "nine": {"seldom"}, "thirty": {"seldom"}}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert boilerplate.drop_repeated_lines(docs).count() == 0
