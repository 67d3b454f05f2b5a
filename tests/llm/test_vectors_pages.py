"""Near-duplicate vectors against all pairs, and page texts against made-up pages."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from driftwatch.llm import pages, vectors
from driftwatch.llm.components import connected_components


def test_vectors_match_all_pairs(table):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 20))
    near = [centres[i % 12] + rng.normal(size=20) * rng.choice([0.05, 0.2, 0.3]) for i in range(150)]
    given = [(i, [float(np.float32(x)) for x in v], int(i % 3 == 0)) for i, v in enumerate(near)]
    given += [(200 + i, given[i % 2][1], given[i % 2][2]) for i in range(20)]
    given += [(400 + i, [float(np.float32(x * size)) for x in given[i][1]], given[i][2]) for i, size in enumerate([1e25, 1e30, 1e-25, 1e-30])]
    odd = [(300, None, 1), (301, [0.0] * 20, 1), (302, [1.0, None], 1), (303, [float("nan")] * 20, 1), (304, given[0][1], None)]
    odd += [(305, [], 1), (306, [float("inf")] * 20, 1), (307, [1.0, 2.0], 1), (308, [2.0, 4.0], 1), (None, given[5][1], given[5][2]), (7, given[7][1], given[7][2])]
    got = vectors.near_vectors(table([*given, *odd], "vec_id bigint, embedding array<float>, label int"), chunk=16).collect()

    rows = [*given, odd[7], odd[8], odd[9], odd[10]]
    unit = [np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in rows]
    linked = [[j for j in range(len(rows)) if i != j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93] for i in range(len(rows))]
    expected = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - seen
            seen |= new
            todo += new
        least = min(rows[j][0] for j in seen if rows[j][0] is not None)
        expected.append((r[0], len(linked[i]), least, r[0] == least))
    expected += [(r[0], 0, r[0], True) for r in odd[:7]]
    assert Counter(map(tuple, got)) == Counter(expected)
    assert vectors.near_vectors(table([], "vec_id bigint, embedding array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(table):
    links = [(i, i + 1) for i in range(100, 160)] + [(200 + i, 7) for i in range(50)] + [(3, 3), (8, 7), (7, 8)]
    got = {r[0]: r[1] for r in connected_components(table(links, "x bigint, y bigint")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {200 + i: 7 for i in range(50)} | {8: 7}


def test_longest_common_lines_match_a_table_of_lengths():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 12))] for _ in range(2))
        lengths = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1][j + 1] = lengths[i][j] + 1 if x == y else max(lengths[i][j + 1], lengths[i + 1][j])
        got = sorted(pages.shared_lines(a, b))
        rest = iter(b)
        assert len(got) == lengths[-1][-1] and all(a[i] in rest for i in got)


def test_pages_keep_their_own_text(table):
    article = '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Home</a></nav><div class="ad">Buy</div><article><h1>One &amp; two</h1><p>A <b>b</b>c&nbsp;d\n e<br>f<p>Quoted.<aside>Side</aside></article><section id="comments"><p>First!</p></section><footer>&copy;</footer>'
    plain = "<body><div>Shop of things</div><div>Own {0}</div><p>Call us</p></body>"
    rows = [(1, "http://a/x/1", article), (2, "http://a/x/2?q=1", article), *[(i, f"https://b/{i}", plain.format(i)) for i in (3, 4, 5)]]
    rows += [(6, "http://c/", None), (7, None, ""), (8, "http://d/", "just text & more"), (8, "http://d/", "<p>" + "long text " * 50_000)]
    given = table(rows, "page_id int, url string, html string").withColumn("text", F.lit("other"))
    got = {}
    for r in pages.extract_text(given.coalesce(1), ["page_id", "url"]).collect():
        got.setdefault(r.page_id, set()).add(r.text)
    assert got[1] == got[2] == {"One & two A bc d e f Quoted."}
    assert got[6] == got[7] == {""}
    assert {"Own 4"} == got[4]
    assert got[8] == {"just text & more", ("long text " * 50_000).strip()}
    assert pages.extract_text(given.limit(0), ["page_id"]).count() == 0


def test_copies_of_a_page_keep_their_text(table):
    page = "<nav>{0}</nav><div>Shop of things</div><div>Own {1}</div><p>Call us</p>"
    rows = [(i, f"http://a/{i}", page.format(i, "abbbc"[i])) for i in range(5)]
    rows += [(5, "http://b/1", page.format(0, "d")), (5, "http://b/1", page.format(0, "d")), (6, "http://b/2", page.format(1, "d"))]
    got = pages.extract_text(table(rows, "page_id int, url string, html string").coalesce(1), ["page_id"]).collect()
    alone = "Shop of things Own d Call us"
    assert sorted(map(tuple, got)) == [*((i, f"Own {x}") for i, x in enumerate("abbbc")), (5, alone), (5, alone), (6, alone)]


def test_article_text_survives_left_out_tags_and_telling_names():
    text = lambda html: pages.main_text(pages.text_lines(html), [])
    assert text("<html><head><title>T</title><link href=x><body><article><p>One<p>Two</article>") == "One Two"
    assert text("<head><title>T</title><noscript><img src=x></noscript><style>p{}</style><p>One") == "One"
    assert text("<head><meta charset=utf-8>\nOne") == "One"
    assert text('<article><p>One<p class="ad">Buy <b>now</b><p>Two<p class="ad">Buy<div>Three</div></article>') == "One Two Three"
    assert text('<article><ul><li class="ad">Buy<li>One<ul><li>Two</ul><li>Three</ul><p>Four</article>') == "One Two Three Four"
    assert text('<article><table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table></article>') == "One Two"
    named = '<div class="article-header"><h1>One</h1></div><h2 id="related-work">Two</h2><section id="social-life"><p>Three</p></section>'
    chrome = '<div class="related-posts">More</div><div class="comments-header">Said</div><section id="comments">First!</section>'
    assert text(f"<article><header class='entry-header'>Zero</header>{named}{chrome}</article>") == "Zero One Two Three"
    assert text(f"<div>Own</div><div class='page-header'>Shop</div>{chrome}") == "Own"


def test_articles_of_the_template_go():
    """Neighbours tell a page's article from a teaser that every page has; a quote in the article stays."""
    page = "<article><h1>{0}</h1><p>Quoted</p></article><p>More to read</p><article><p>Subscribe today</p></article>"
    one, two = (pages.text_lines(page.format(x)) for x in ("One", "Two"))
    assert pages.main_text(one, [two]) == "One Quoted"
    assert pages.main_text(one, [one]) == pages.main_text(one, []) == "One Quoted Subscribe today"


def test_deeply_nested_pages():
    """Unclosed and misplaced tags take time in proportion to their number."""
    n = 50_000
    assert pages.text_lines("<article>" + "<div>" * n + "x") == [("article", "x")]
    assert len(pages.text_lines("<div>" * n + "<p>x" * n)) == n
    assert pages.text_lines("<b>" * n + "<div>" * n + "</b>" * n + "x") == [("open", "x")]
