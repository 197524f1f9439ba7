"""Main text of pages: held-out labelled pages and pages of many shapes."""

from math import exp

import pytest

from playrank.llm.main_text import LABELLED_PAGES, TreeModel, extract_main_text, looks, parse, trained

LONG = "A long enough line of plain words that tells a story about a town by the river. " * 3
LINE = " ".join(LONG.split())


def test_held_out_pages():
    pages = [parse(line) for line in LABELLED_PAGES.read_text().splitlines()[1:]]
    model = TreeModel(pages[::2])
    right = total = 0
    for page in pages[1::2]:
        chances = model.marginals(page)
        for block in page.blocks:
            for owner, piece in block:
                right += len(piece) * ((chances[owner] > 0.5) == bool(page.elements[owner].label))
                total += len(piece)
    assert right / total > 0.9


def test_marginals_equal_the_sum_over_all_labellings():
    model = trained()
    page = parse(f"<nav><a href=x>a</a></nav><article><h1>T</h1><div class=ad>b</div><p>{LONG}</p></article>")
    weights = {}
    n = len(page.elements)
    own = [exp(sum(model.odds.get(f, 0) for f in found)) for found in looks(page)]
    for code in range(1 << n):
        labels = [code >> i & 1 for i in range(n)]
        weight = 1.0
        for i, e in enumerate(page.elements):
            weight *= own[i] if labels[i] else 1
            weight *= model.follows[e.plain][labels[e.parent]][labels[i]] if i else 1
        weights[code] = weight
    total = sum(weights.values())
    want = [sum(w for code, w in weights.items() if code >> i & 1) / total for i in range(n)]
    assert model.marginals(page) == pytest.approx(want)


CASES = [
    (None, ""), ("", ""), ("<p", ""), ("<script>x</script>", ""),
    (f"<nav><ul><li><a href=/>Home</a></ul></nav><article><h1>Title</h1><p>{LONG}<p>a\n b<br>c &lt;d&gt; <b>e</b>f</article><footer>&copy; x</footer>",
     f"Title\n{LINE}\na b c <d> ef"),
    (f"<header>Site</header><main><article><header><h1>T</h1></header><p>{LONG}</p><aside>see</aside></article></main>"
     f"<section class=comments><p>{LONG}</p></section>", f"T\n{LINE}"),
    (f"<article><p>{LONG}</p><div class=newsletter><form>Mail</form></div><p>Short.</p><p>cut &am", f"{LINE}\nShort.\ncut &am"),
    (f'<div class="cookie-notice">{LONG}</div><div class="content"><p>{LONG}</p></div>', LINE),
    (f'<article><svg/><p>{LONG}</p><svg class="icon" /><p>After.</p><svg><text>drawn</text></svg><p>End.</p></article>', f"{LINE}\nAfter.\nEnd."),
]


def test_pages_of_many_shapes(spark):
    rows = [(i, "u", source, "clash") for i, (source, _) in enumerate(CASES)] + [(4, "u", CASES[4][0], ""), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"))
    assert found.columns == ["page_id", "url", "text"] and found.count() == len(rows)
    for r in found.where("page_id is not null").collect():
        assert r.text == CASES[r.page_id][1]


def test_very_long_page_and_empty_table(spark):
    page = f"<article>{'<p>' + LONG + '</p>'}" + "<p>x y</p>" * 20_000 + "</article>"
    schema = "page_id bigint, url string, html string"
    assert extract_main_text(spark.createDataFrame([(1, "u", page)], schema)).first().text.count("\n") == 20_000
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
