"""Main text of web pages: what page elements say, and wrappers aligned from the pages of a host.

All pages here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from functools import reduce

import pytest

from postlens.llm import html_text, page_wrappers

PAGE = "page_id long, url string, html string"


@pytest.mark.parametrize("page, expected", [
    ('<article><p>a b</p></article><div id="comments"><article class="comment-body"><p>much longer than that</p></article></div>', "a b"),
    ('<article><p>a b</p><div class="cookie-banner">c</div><ol class="comment-list"><li>c</ol><div class="site-footer">c</div></article>', "a b"),
    ("<body><nav><ul><li>a long menu of many words<li>and more</ul></nav><aside>and a longer aside than that</aside><p>a b</p></body>", "a b"),
    ("<body><form><p>a long form with many words</p></form><p>a b</p></body>", "a b"),
    ('<main><article><p>a b c d</p></article></main><div><article>tease</article><article>other</article></div>', "a b c d"),
    ("<p data-a=it's>hello</p><p>it's fine > ok</p>", "hello\nit's fine > ok"),
    ('<p title="a > b">x</p><p title="open>y</p>', "x\ny"),
    ('<body><div class="related-posts">no</div><div class="ad">no</div><p class="share-price">a<p class="ad-hoc">b</body>', "a\nb"),
    ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul><table><tr><td>e<td>f<tr><td>g</table>h", "a\nb\nc\nd\ne\nf\ng\nh"),
    ("<header><h1>site</h1></header><article><header><h1>title</h1></header>x<script>var a='</article>'</script> y</article>", "title\nx y"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\nafter"),
])
def test_what_elements_say_about_main_text(page, expected):
    assert html_text.main_text(page) == expected


def random_page(rng):
    """A page of a made-up host: a fixed frame, an optional notice, and content of many shapes."""
    blocks = [rng.choice(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<div class=x><p>{}</p></div>"]) for _ in range(rng.randint(1, 7))]
    own = []

    def word(_):
        own.append(f"w{rng.randrange(10**9)}")
        return own[-1]

    body = re.sub(r"\{\}", word, "".join(blocks))
    hint = "<div class=hint>We use biscuits</div>" if rng.random() < 0.7 else ""
    return f"<body><div>Home</div><div>News</div>{hint}<div class=story>{body}</div><div>All ours</div></body>", own


@pytest.mark.parametrize("seed", range(12))
def test_every_page_matches_its_hosts_wrapper(seed):
    rng = random.Random(seed)
    pages = [random_page(rng) for _ in range(8)]
    trees = [html_text.content(html) for html, _ in pages]
    wrappers = [page_wrappers.of_page(tree) for tree in trees]
    one_by_one = reduce(page_wrappers.align, wrappers)
    halves = page_wrappers.align(reduce(page_wrappers.align, wrappers[4:]), reduce(page_wrappers.align, wrappers[:4]))
    for wrapper in (one_by_one, halves, page_wrappers.Wrapper.from_json(one_by_one.to_json())):
        assert "|" not in page_wrappers.pattern(wrapper)
        for tree in trees:
            assert re.fullmatch(page_wrappers.pattern(wrapper), page_wrappers.tokens(tree))
        hints = sum("biscuits" in html for html, _ in pages)
        for html, own in pages:
            left = own if 2 * hints >= len(pages) and hints >= 3 or "biscuits" not in html else ["We use biscuits", *own]
            assert html_text.main_text(html, page_wrappers.fixed_parts(wrapper)).split("\n") == left


def test_templates_of_hosts(spark):
    rng = random.Random(3)
    pages = [random_page(rng) for _ in range(30)]
    rows = [(i, f"https://News.example/{i}", html) for i, (html, _) in enumerate(pages)]
    # copies and near copies on a host of their own aren't a template
    rows += [(100 + i, f"https://copies.example/{i}", pages[0][0]) for i in range(5)]
    rows += [(200, None, pages[0][0]), (201, "https://news.example/x", None), (202, "https://news.example/y", "")]
    df = spark.createDataFrame([(*row, "x", "y") for row in rows], PAGE + ", host string, main_text string").repartition(5)
    result = html_text.with_main_text(df)
    assert result.columns == ["page_id", "url", "html", "host", "main_text"]
    got = {r.page_id: r.main_text for r in result.collect()}
    assert [got[i] for i in range(30)] == ["\n".join(own) for _, own in pages]
    whole = html_text.main_text(pages[0][0])
    assert whole.startswith("Home\nNews\n") and {got[i] for i in (*range(100, 105), 200)} == {whole}
    assert got[201] == got[202] == ""
