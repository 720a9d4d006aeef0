"""URL rules against plain string tests; the classifier on URLs held back. URLs are made up."""

from urllib.parse import urlsplit

from feedlens.llm import queries, urls
from feedlens.sources.tables import read_table


def plain_rule(host, path, rules):
    fits = [r for r in rules if ("." + host).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


def test_rules(spark, sf01):
    table = [r.url for r in read_table(spark, sf01, "pages").select("url").collect()]
    odd = [None, "", "no-scheme.com/x", "http://COM/", "http://com", "https://notexample.com/en/", "http://WWW.Example.COM/en/1?q=/", "x://a.net/es/://b.com/fr/", "http://a.net#/es/", "ftp://example.com/EN/", "http://É.com/ü"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(odd + table)], "page_id long, url string, verdict string")
    rules = queries.URL_RULES
    rows = urls.judge(pages, rules).collect()
    assert len(rows) == len(odd + table)
    for r in rows:
        host = path = ""
        if r.url and "://" in r.url:
            rest = r.url.split("://", 1)[1]
            at = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
            host = "".join(c.lower() if c < "\x80" else c for c in rest[:at])
            path = rest[at:].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path), r.url
        assert r.rule == plain_rule(host, path, rules), r.url
        assert r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block")
        assert (r.block_score is None) == (r.rule is not None)
    assert urlsplit(table[0]).hostname == rows[len(odd)].host


def test_classifier_learns_from_labelled_urls(spark):
    def made(word, verdict, n):
        return [(f"http://{word}{i}.example.org/{word}/{i}", verdict) for i in range(n)]

    labelled = spark.createDataFrame(made("news", "allow", 40) + made("casino", "block", 40), "url string, verdict string")
    unseen = [(f"https://{w}-{i}.test.net/{w}?x", v) for w, v in (("news", "allow"), ("casino", "block")) for i in range(500, 540)]
    rows = urls.judge(spark.createDataFrame(unseen, "url string, want string"), {}, labelled).collect()
    assert sum(r.verdict == r.want for r in rows) >= 0.95 * len(rows)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x"), (2, None)], "page_id int, url string")
    assert {r.verdict for r in urls.judge(pages, queries.URL_RULES).collect()} == {"allow"}
    assert urls.judge(pages.limit(0), queries.URL_RULES).count() == 0


def test_repeated_urls_count_once(spark, monkeypatch):
    monkeypatch.setattr(urls, "LABELLED_ROWS", 30)
    rows = [(f"{word}{i}.org", f"/{word}/{i}", verdict) for word, verdict in (("news", "allow"), ("casino", "block")) for i in range(25)]
    once, often = (urls.train(spark.createDataFrame(rows * n, "host string, path string, verdict string"))[1] for n in (1, 20))
    assert max(abs(a - b) for a, b in zip(once.coefficients, often.coefficients)) < 1e-6
