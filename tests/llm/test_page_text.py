"""Main text of web pages: wrappers of whole hosts against texts known beforehand. All pages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tally.llm import wrappers
from tally.llm.page_text import main_text

WORDS = "river stone lamp green quiet seven paper door cloud bread winter glass".split()


def sentence(rng, least=8):
    return " ".join(rng.choices(WORDS, k=rng.randint(least, 20))).capitalize() + "."


def semantic(rng, i):
    """A page with article tags, left-out end tags and everything that is not the article."""
    blocks = [sentence(rng) for _ in range(rng.randint(1, 6))]
    advert = '<div class="ad-slot">Buy now</div>' if rng.random() < 0.5 else ""
    return blocks, (
        f"<html><head><title>x</title><style>p{{}}</style></head><body class='has-sidebar'><header>Site {i}</header>"
        f"<nav><ul><li><a href=/>Home</a><li><a href=/a>More</a></ul></nav><!-- <p>no</p> --><article><header><h1>{blocks[0]}</h1>"
        f"</header>{advert}{''.join(f'<p>{b}' for b in blocks[1:])}<script>var a = '</p><p>no';</script></article>"
        f"<section id=comments><p>{sentence(rng)}</p></section><aside>{sentence(rng)}</aside><footer>&copy; x</footer></body></html>")


def plain(rng, i):
    """A page of mere div elements, where only the host's other pages tell the text from the frame."""
    blocks = [sentence(rng) for _ in range(rng.randint(3, 9))]
    inner = "".join(f"<h2>{b}</h2>" if k % 3 == 0 else f"<p>{b}</p>" for k, b in enumerate(blocks))
    return blocks, (
        "<body><div class=top><div>All the news of the town, every single morning, for everybody who can read it</div></div>"
        f"<div class=columns><div class=links>{'<a href=x>One more link to read</a> ' * 5}</div><div class=x{i}>{inner}</div></div>"
        "<div class=end><p>Printed on paper by the same people at the same place since the year it began</p></div></body>")


@pytest.mark.parametrize("make", [semantic, plain])
def test_articles_of_a_host_are_found_whole(spark, make):
    rng = random.Random(5)
    made = [make(rng, i) for i in range(60)]
    rows = [(i, "https://Example.org/a", page, "clash") for i, (_, page) in enumerate(made)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").repartition(5)).collect()
    assert {r.page_id: r.text for r in found} == {i: "\n\n".join(blocks) for i, (blocks, _) in enumerate(made)}
    assert all(r.n_chars == len(r.text) for r in found)


def test_white_space_references_and_inline_tags():
    page = wrappers.read_page("<article><p> a\n <b>b</b>c&amp;d &lt;e&gt;<br>f&nbsp; g</p>tail <i>x</i><table><tr><td>1<td>2</table></article>")
    wrappers.rank_regions(page)
    assert wrappers.extract(page, page) == ["a bc&d <e> f g", "tail x", "1", "2"]


def test_attributes_may_hold_signs_of_markup():
    page = wrappers.read_page("""<article><p title="a > b" data-x='<p class="ad">'>text</p><img alt="x > y">end""")
    wrappers.rank_regions(page)
    assert wrappers.extract(page, page) == ["text", "end"]


def test_repeats_and_gaps_become_groups():
    first = wrappers.read_page("<dl><dt>a<dd>b<dt>c<dd>d</dl>")
    wrapper = wrappers.merge(first, wrappers.read_page("<dl><dt>a<dd>b</dl><p>c"))
    pair, = wrapper.parts[0].parts
    assert (pair.name, pair.repeated, [p.name for p in pair.parts]) == ("(dt dd)", True, ["dt", "dd"])
    assert [(p.name, p.optional) for p in wrapper.parts] == [("dl", False), ("p", True)]


def test_long_and_deep_pages_keep_all_their_text():
    rng = random.Random(1)
    kinds = [rng.choice(["p", "h2", "pre", "blockquote"]) for _ in range(30_000)]
    for html in ("<article>" + "".join(f"<{k}>t{i}</{k}>" for i, k in enumerate(kinds)),
                 "<article>" + "".join(f"<div>t{i}" for i in range(30_000)), "<article>" + "<p>x" * 30_000 + '<a "' * 30_000):
        page = wrappers.read_page(html)
        wrappers.rank_regions(page)
        assert len(wrappers.extract(page, page)) == 30_000


def test_nulls_repeated_rows_and_empty_tables(spark):
    schema = "page_id long, url string, html string"
    rows = [(1, None, "<p>one two"), (1, None, "<p>one two"), (None, "no host", "<p>x"), (3, "http://a/", None), (4, None, ""),
            (5, "http://a/", "no tags at all"), (6, "http://a/", "<nav>menu</nav>")]
    found = main_text(spark.createDataFrame(rows, schema)).select("page_id", "url", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (1, None, "one two"), (1, None, "one two"), (None, "no host", "x"), (3, "http://a/", ""), (4, None, ""),
        (5, "http://a/", "no tags at all"), (6, "http://a/", "")]))
    assert main_text(spark.createDataFrame([], schema)).where(F.lit(True)).count() == 0
