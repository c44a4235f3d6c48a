"""URL rules and aliases on made-up addresses."""

from cohortcast.llm.url_filter import judge_urls, page_links, url_rules

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judge(spark, urls, links=()):
    pages = spark.createDataFrame([(i, u, "kept out") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    links = spark.createDataFrame(list(links), "source string, target string")
    rows = judge_urls(pages, url_rules(spark, RULES), links).collect()
    assert len(rows) == len(urls)
    return [(r.host, r.path, r.rule, r.verdict) for r in sorted(rows, key=lambda r: r.page_id)]


def test_longest_rule_wins(spark):
    assert judge(spark, [
        "http://A.Example.NET/en/x?q#f", "https://example.net/de/", "https://other.net", "x://net/?a", "http://badexample.com/de/1",
        "http://m.example.com/de/1", "http://example.com/De/", "no scheme", None, "", "http://x.org/fr/://y", "http://example.net:80/en/",
    ]) == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"), ("other.net", "", None, "allow"),
        ("net", "/", "net/", "block"), ("badexample.com", "/de/1", None, "allow"), ("m.example.com", "/de/1", "example.com/de/", "block"),
        ("example.com", "/De/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("x.org", "/fr/://y", "org/fr/", "allow"), ("example.net:80", "/en/", None, "allow"),
    ]


def test_aliases_share_a_block_unless_allowed(spark):
    urls = ["http://a.io/1", "https://A.io/1#top", "http://b.io/", "http://c.io/", "http://spam.net/x", "http://d.io/"]
    links = [("http://a.io/1", "http://b.io/"), ("http://b.io/", "http://spam.net/x"), ("http://c.io/", "http://gone.net/"), ("http://c.io/", "http://x.org/fr/1"), (None, "http://d.io/")]
    assert [v for *_, v in judge(spark, urls, links)] == ["block", "block", "block", "allow", "block", "allow"]


def test_links_in_pages(spark):
    html = """<link href='http://a.io/' rel="canonical"><META http-equiv=refresh content="0; url=http://b.io/x">"""
    pages = spark.createDataFrame([("u", html), ("v", "<link rel=stylesheet href=http://c.io>"), ("w", None), (None, html)], "url string, html string")
    got = {tuple(r) for r in page_links(pages).collect()}
    assert got == {(u, t) for u in ("u", None) for t in ("http://a.io/", "http://b.io/x")}


def test_relative_links(spark):
    page = "http://a.io/x/y?q#f"
    cases = {"/b": "http://a.io/b", "//c.io/d": "http://c.io/d", "z?u=../v": "http://a.io/x/z?u=../v", "../../w/./k/..": "http://a.io/w/", "?p": "http://a.io/x/y?p", "#g": "http://a.io/x/y?q#g", "https://e.io": "https://e.io"}
    rows = [(page, f'<link rel="canonical" href="{t}">') for t in cases] + [(page, '<base href="/deep/er"><link rel=canonical href=n>'), (page, "<link rel=canonical href=mailto:x>"), (None, "<link rel=canonical href=/b>"), ("http://b.io", "<meta http-equiv=refresh content='0; url=m'>")]
    got = [tuple(r) for r in page_links(spark.createDataFrame(rows, "url string, html string")).collect()]
    assert sorted(got) == sorted([(page, t) for t in cases.values()] + [(page, "http://a.io/deep/n"), ("http://b.io", "http://b.io/m")])


def test_no_pages(spark):
    assert judge(spark, []) == []
