"""Main text of small made-up pages, and exact marginals against all labellings."""

from __future__ import annotations

import itertools
import math
import time

from tessera.llm.html_extract import extract_text, learn, parse, plain

PAGES = {
    "<html><body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title &amp; more</h1><p>One\n  two<br>three<p>Four <b>five</b>!</article>"
    "<footer>&copy; someone</footer></body></html>": "Title & more\n\nOne two three\n\nFour five!",
    "<div id=content><p>Body text.</p><div class='comments'><p>First!</p></div></div><div class=\"cookie-notice\"><p>We use cookies</p></div>": "Body text.",
    "<main><script>var a='</p><p>no'</script><style>p{}</style><p>Kept &lt;tag&gt; &#233;</p><form><p>Name</p><input></form><aside><p>Ad</p></aside></main>":
        "Kept <tag> é",
    "": "", "<nav><p>only a menu</p></nav>": "", "<article><p>cut off &am": "cut off &am",
    "<article>" + "<div>" * 60 + "deep" + "</div>" * 60 + "</article>": "deep", "<div>" * 5000: "",
    "<article><p>Mass <math><mi>m</mi><mo>=</mo><mfrac><mi>E</mi><msup><mi>c</mi><mn>2</mn></msup></mfrac></math> is energy.</p></article>":
        "Mass m=Ec2 is energy.",
    "<article><p>One <svg><title>Icon</title><g><path d='M0'/><text>no</text></g></svg>two <button><div>Copy</div></button>three<svg/> four"
    "<script>x()</script>.</p><p>Five <button>open</p><p>Six</p></article>": "One two three four.\n\nFive\n\nSix",
    # Quotes hold a value only right after the equals sign.
    "<article><p>See <a href=/it's>this</a>.</p><p>Kept, isn't it?</p><p title=5\">Also</p><p \" title = 'a > b' x='>'>kept</p></article>":
        "See this.\n\nKept, isn't it?\n\nAlso\n\nkept",
    "<article><p title='open>All of it</article>": "All of it",
}


def test_pages(spark):
    model = learn([])
    rows = [(i, s, "old") for i, s in enumerate(PAGES)] + [(99, None, None), (3, "", "again")]
    pages = spark.createDataFrame(rows, "page_id int, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages, model).collect()}
    assert got == {**dict(enumerate(PAGES.values())), 99: ""}
    assert extract_text(pages.limit(0), model).count() == 0


def test_long_pages_take_linear_time():
    started = time.process_time()
    page = parse("<div>" * 100000 + "<p>Text" + "</span></li></section>" * 100000)
    assert [text for _, text in page.blocks] == ["Text"] and time.process_time() - started < 10


def test_marginals_equal_sums_over_all_labellings():
    page = parse("<body><nav><p>a</p></nav><div><p>Some words</p><ul><li>x<li>y</ul></div><article><p>z</p></article></body>")
    model, n = learn([]), len(page.elements)
    own, total, content = [model.evidence(e) for e in page.elements], 0.0, [0.0] * n
    for labels in itertools.product((0, 1), repeat=n):
        weight = math.exp(sum(o * y for o, y in zip(own, labels)) + sum(
            model.edges[plain(e)][labels[e.parent]][y] for e, y in zip(page.elements, labels) if e.parent >= 0))
        total += weight
        for i, y in enumerate(labels):
            content[i] += weight * y
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(model.marginals(page), content))
