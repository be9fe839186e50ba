"""Built cases for the operators whose results are a matter of judgement, and for their helpers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from flightlens.llm import extraction, secrets, shards, url_filter
from flightlens.llm.components import components

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header class="site-header"><a href=/>Home</a> A site's tag line of many words</header>
<div class="cookie-notice"><p>This site sets cookies. Read all about them here before you go on reading.</p></div>
<div id="content"><h1>Tom &amp; Ann</h1><p>A first paragraph with   a <a href=x>link</a> in it, long enough to stand alone.<p>Short.
<form><label>Mail</label> Sign up for the weekly letter</form><ul><li>one<li>two</ul></div><aside>More stories of other days, in many words</aside>
<section class="comments"><p>What a great article, thank you very much for it!</p></section><script>var x = "<p>no</p>"</script><footer>All rights reserved</footer>"""


def test_page_text():
    assert extraction.main_text(PAGE) == "Tom & Ann\nA first paragraph with a link in it, long enough to stand alone.\nShort.\none\ntwo"
    assert [extraction.main_text(x) for x in (None, "", "<p></p>", "a &lt; b", "<a \"" * 9999)][:4] == ["", "", "", "a < b"]


def test_only_hidden_elements_are_left_out():
    shown = ['title="A hidden gem"', 'class="lead hidden-print"', 'data-note="display:none"', 'aria-hidden="false"']
    unseen = ["hidden", 'id=x hidden=""', 'aria-hidden="true"', 'style="color:red; display: none"']
    assert [extraction.main_text(f"<article><p {a}>Some words</p></article>") for a in shown + unseen] == ["Some words"] * 4 + [""] * 4


def test_layout_classes_do_not_outweigh_the_article():
    article, side = "<p>The first words of a story.</p><p>Short.</p>", '<div class="sidebar"><article>Another story</article></div>'
    for name, classes in product(("article", "main"), ("site-content has-sidebar", "wrapper no-sidebar", "layout with-nav")):
        page = f'<body><div class="{classes}"><{name}>{article}</{name}>{side}</div></body>'
        assert extraction.main_text(page) == "The first words of a story.\nShort."
    assert extraction.main_text(f'<div class="related-content comments"><article>{article}</article></div>') == ""


def test_the_whole_article_is_kept():
    """Pages as frameworks and editors write them; all texts are made up."""
    article = "<article><h1>A day out</h1><p>The first words of a story.</p>{}<p>The last words.</p></article>"
    around = lambda *lines: "\n".join(["A day out", "The first words of a story.", *lines, "The last words."])
    for form in ("<form action=/x id=aspnetForm>", "<FORM>"):
        assert extraction.main_text(f"<body>{form}<nav>Home</nav>{article.format('')}</form><footer>Legal</footer>") == around()
    for named in ('id="side-effects-list"', 'id="social-history"', 'class="legal-news-of-1990"', 'class="comments-on-the-law"'):
        assert extraction.main_text(article.format(f"<section {named}><p>Part two.</p></section>")) == around("Part two.")
    for named in ('class="social-links"', 'class="ad-slot-3"', 'id="comments"', 'class="related-posts"', 'class="newsletter-box wide"'):
        assert extraction.main_text(article.format(f"<section {named}><p>Part two.</p></section>")) == around()
    drawings = ["<svg><style/><title/><path d='M0 0'/></svg>", "<svg viewBox='0 0 1 1'><g><circle r=1></circle><title>icon</title></g></svg>"]
    for drawing in drawings:
        assert extraction.main_text(article.format(f"<p>One {drawing}two.</p>")) == around("One two.")
    assert extraction.main_text(article.format("<svg><g>")) == around()
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E = m</annotation></semantics></math>"
    assert extraction.main_text(article.format(f"<p>So {formula} holds.</p>")) == around("So E=m holds.")
    assert extraction.main_text(article.format("<form><label>Mail</label><input name=m></form>")) == around()


def test_page_table(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", PAGE, "x"), (2, "u", PAGE, "x")], "page_id long, url string, html string, text string")
    rows = extraction.extract_pages(pages).collect()
    assert sorted(r["n_chars"] for r in rows) == [0, *[len(extraction.main_text(PAGE))] * 2]
    assert extraction.extract_pages(pages.limit(0)).count() == 0


def test_minimum_cut_follows_neighbours():
    ties = [(0, 1, 1.0), (1, 2, 1.0)]
    assert extraction.cheapest_labels([5.0, -1.0, 5.0], ties) == [True, True, True]
    assert extraction.cheapest_labels([5.0, -3.0, 5.0], ties) == [True, False, True]


def test_page_of_very_many_undecided_blocks():
    rows = "".join(f"<p>some words of a text {i}</p><p><a href=x>a link with words {i}</a></p>" for i in range(20000))
    assert extraction.main_text(f"<body>{rows}</body>").count("\n") < 20000


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(200):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        ties = [(a, b, rng.choice([0.5, 1.0])) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.5]
        cost = lambda x: sum(max(0, g) * (not c) + max(0, -g) * c for g, c in zip(gains, x, strict=True)) + sum(w * (x[a] != x[b]) for a, b, w in ties)
        assert cost(extraction.cheapest_labels(gains, ties)) == pytest.approx(min(map(cost, product([False, True], repeat=n))))


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = shards.fill_table(names, 5003)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = shards.fill_table(names[:-1], 5003)
    assert sum(a != b for a, b in zip(table, fewer, strict=True)) < 0.2 * 5003
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            shards.fill_table(bad, 7)
    with pytest.raises(ValueError):
        shards.fill_table(["a"], 9)


def test_every_row_gets_a_shard(edges, no_documents):
    rows = shards.place(edges, "doc_id", ["a", "b"], 101).collect()
    assert len(rows) == edges.count() and {r["shard"] for r in rows} == {"a", "b"}
    assert shards.place(edges, "spans", ["a", "b"], 101).select("shard").distinct().count() == 1
    assert shards.place(no_documents, "doc_id", ["a"], 101).count() == 0


URLS = [
    (1, "https://M.Example.NET/en/25#top", "m.example.net", "/en/25", "example.net/en/", "allow"), (2, "http://a.net/x?q", "a.net", "/x", "net/", "block"),
    (3, "http://a.net", "a.net", "", None, "allow"), (4, None, "", "", None, "allow"), (5, "no scheme/x", "", "", None, "allow"),
    (6, "http://www.bad.com:80/page/?a=1", "www.bad.com:80", "/page/", None, "block"), (7, "http://bad.com/page2", "bad.com", "/page2", None, "allow"),
    (8, "http://xexample.net/en/", "xexample.net", "/en/", "net/", "block"), (9, "a://b://c/d", "b:", "//c/d", None, "allow"),
]
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow")]


@pytest.mark.parametrize("words", [1, url_filter.FILTER_WORDS])
def test_url_verdicts(spark, words):
    pages = spark.createDataFrame([(u[0], u[1], 1, "x") for u in URLS], "page_id long, url string, word int, bits string")
    listed = spark.createDataFrame([("bad.com/page",), ("bad.com/page",), (None,), ("",)] + [(f"other.org/{i}",) for i in range(200)], "url string")
    rows = url_filter.filter_urls(pages, listed, RULES, words).orderBy("page_id").collect()
    assert [tuple(r)[:5] for r in rows] == [(u[0], *u[2:]) for u in URLS]
    assert url_filter.filter_urls(pages, listed.limit(0), RULES, words).where("listed").count() == 0
    assert url_filter.filter_urls(pages.limit(0), listed, RULES, words).count() == 0


# Invented credentials and look-alikes; none was ever valid.
KEYS = [f"{i * 7919:08x}{i * 104729:08x}9c8b45435718dcc7{i:04d}" for i in range(1, 41)]


def test_secrets_are_told_from_look_alikes(spark):
    train = [f'é the word api_key = "{k}" of it' for k in KEYS[:30]] + [f"fixed in commit {k} today" for k in KEYS[:30]] + ["internationalization" + "ly" * i for i in range(9)]
    held_out = [f"now token: {k}; more" for k in KEYS[30:]] + [f"see sha1 {k}" for k in KEYS[30:]] + ["1234567890123456789", None, ""]
    docs = spark.createDataFrame(list(enumerate(train + held_out)), "doc_id int, text string").selectExpr("*", "1 AS value", "'x' AS start")
    scored = secrets.find_secrets(secrets.find_candidates(docs))
    found = {r["doc_id"]: r["n_secrets"] for r in secrets.secrets_by_document(docs, scored).collect()}
    assert len(found) == len(train + held_out)
    right = [found[len(train) + i] == (i < 10) for i in range(len(held_out))]
    assert sum(right) >= 0.9 * len(right)
    redacted = {r["doc_id"]: r["text"] for r in secrets.redact(docs, scored).collect()}
    assert redacted[0] == 'é the word api_key = "[SECRET]" of it' and redacted[30] == train[30] and redacted[len(train) + 21] is None
    assert secrets.redact(docs, scored).columns == docs.columns


@pytest.mark.parametrize("examples", [0, 30])
def test_short_secrets_and_those_with_other_signs(spark, examples):
    """The credentials are made up."""
    texts = {
        'é password = "Summer2024!" x': 'é password = "[SECRET]" x', "postgres://user:S3cret@host/db": "postgres://user:[SECRET]@host/db",
        "pwd: hunter2, then": "pwd: [SECRET], then", "a?token=ab1&user=tom": "a?token=[SECRET]&user=tom", "passwd = 'let me in!'": "passwd = '[SECRET]'",
        'my_long_service_access_token: "k.1"': 'my_long_service_access_token: "[SECRET]"', 'token = "" and': 'token = "" and',
        "the secret: nobody knew": "the secret: nobody knew", "Author: Smith2": "Author: Smith2", "http://host:80/a@b": "http://host:80/a@b",
    }
    known = [f'token = "{k}"' for k in KEYS[:examples]] + [f"fixed in commit {k} today" for k in KEYS[:examples]]
    docs = spark.createDataFrame(list(enumerate([*texts, *known])), "doc_id int, text string")
    redacted = {r["doc_id"]: r["text"] for r in secrets.redact(docs, secrets.find_secrets(secrets.find_candidates(docs))).collect()}
    assert {t: redacted[i] for i, t in enumerate(texts)} == texts


def test_the_forest_on_findings_that_it_has_not_seen(spark):
    """Precision and recall on built findings; names, values and surroundings differ from the forest's own examples."""
    rng = random.Random(11)
    word = lambda n, letters="abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789": "".join(rng.choice(letters) for _ in range(n))
    secret = [f'{name}{word(n)}' for name in ('db_password="', "credential: ", "client_secret=", 'github-token: "', "ftp://anna:") for n in (7, 12, 20, 40)]
    secret = [s + ("@host" if "://" in s else '"' if '"' in s else "") for s in secret]
    harmless = [f"{name} {word(40, '0123456789abcdef')}" for name in ("reverted commit", "the sha256", "a digest", "etag:", "revision")] * 2
    harmless += ["a secret: anybody", "this password: optional", "docs/guides/getting/started", "some-very-long-compound-word", "31415926535897932384", "Donaudampfschifffahrtsgesellschaft"] * 2
    docs = spark.createDataFrame(list(enumerate(secret + harmless)), "doc_id int, text string")
    rows = secrets.secrets_by_document(docs, secrets.find_secrets(secrets.find_candidates(docs))).collect()
    found = {r["doc_id"] for r in rows if r["n_secrets"]}
    right = len([i for i in found if i < len(secret)])
    assert right >= 0.9 * len(secret) and right >= 0.9 * len(found), sorted(found)


def test_rare_secrets_are_among_the_examples(spark):
    texts = [f"fixed in commit {k} today" for k in KEYS] + [f"see sha1 {KEYS[0]}"] * 200 + [f"token: {KEYS[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labelled = secrets.label_clear_cases(secrets.with_features(secrets.find_candidates(docs)), 10).collect()
    assert Counter(r["label"] for r in labelled if len(r["value"]) > 16) == {0.0: 5, 1.0: 1}
    assert len({(r["value"], r["before"]) for r in labelled}) == len(labelled)


def test_secrets_without_examples(no_documents, edges):
    for docs in (no_documents, edges):
        rows = secrets.secrets_by_document(docs, secrets.find_secrets(secrets.find_candidates(docs))).collect()
        assert len(rows) == docs.count()


def test_components_of_long_and_wide_graphs(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    star = spark.range(101, 400).select(F.lit(399).alias("a"), F.col("id").alias("b"))
    roots = {r["node"]: r["root"] for r in components(chain.union(star)).collect()}
    assert roots == {i: 0 for i in range(1, 60)} | {i: 101 for i in range(102, 400)}
