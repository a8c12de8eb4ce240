import os
import random
from collections import Counter

import pytest
from conftest import as_docs, prose
from pyspark.sql import functions as F

from sparklift.llm import page_text, sharding

# A made-up site with everything that isn't its article.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><script>var x = "<p>no</p>";</script></head><body>
<div id="header"><a href="/">Home</a></div><ul class="menu"><li>One<li>Two</ul><div class="cookie-notice">We use cookies</div>
<div class="text"><h1>{title}</h1>{body}</div><div class="sidebar"><p>Popular {title}</p></div><form><label>Mail</label></form>
<div class="comments"><p>First {title}!</p></div><div class="footer">&copy; {title}</div></body></html>"""


def page(k):
    lines = [f"Tom  &amp;\n<b>Jerry</b> {k}", *(prose(100 * k + i, 20) for i in range(k % 5 + 1))]
    expected = "\n".join([f"Title {k}", *(" ".join(line.replace("&amp;", "&").replace("<b>", "").replace("</b>", "").split()) for line in lines)])
    return PAGE.format(title=f"Title {k}", body="".join(f"<p>{line}" + "</p>" * (k % 2) for line in lines)), expected


def test_only_the_article_of_a_site_is_left(spark):
    pages = [page(k) for k in range(25)]
    rows = [(k, f"https://www.site.example/{k}", text, "x", "y") for k, (text, _) in enumerate(pages)]
    rows += [(25, None, None, "x", "y"), (26, "nonsense", "", "x", "y"), (27, "http://a.example", "<div>" * 3000 + "deep", "x", "y"), (28, "http://b.example", "a < b & c", "x", "y")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, host string, text string").repartition(4)
    got = {row.page_id: row for row in page_text.page_texts(frame).collect()}
    assert {k: got[k].text for k in range(25)} == {k: expected for k, (_, expected) in enumerate(pages)}
    assert [got[k].text for k in (25, 26, 27, 28)] == ["", "", "deep", "a < b & c"]
    assert all(row.n_chars == len(row.text) for row in got.values())
    assert page_text.page_texts(frame.limit(0)).count() == 0


def texts_of(*pages, urls=None):
    """The main texts of the pages of one host."""
    trees = [page_text.read_page(*page) for page in (zip(pages, urls, strict=True) if urls else zip(pages))]
    wrapper = page_text.without_texts(trees[0])
    for tree in trees[1:]:
        wrapper = page_text.merge(wrapper, page_text.without_texts(tree))
    nodes = page_text.main_nodes(wrapper)
    return [page_text.main_text(page_text.read_page(page), wrapper, nodes) for page in pages]


def test_every_block_of_an_article_is_read():
    rng, pages, expected = random.Random(5), [], []
    for tags in (["h2", "p", "table", "h2", "table"], ["h2", "table", "h2"], *(rng.choices(["h2", "p", "table", "ul", "pre"], k=rng.randrange(1, 12)) for _ in range(60))):
        blocks = [f"{tag} {len(pages)} {k}" for k, tag in enumerate(tags)]
        pages.append("<nav>Menu</nav><article>" + "".join(f"<{tag}>{block}</{tag}>" for tag, block in zip(tags, blocks, strict=True)) + "</article><p>End</p>")
        expected.append("\n".join(blocks))
    assert texts_of(*pages[:2]) == expected[:2]
    assert texts_of(*pages) == expected


def test_drawings_and_tags_inside_a_line_split_and_lose_nothing():
    body = (
        '<h1>Title {0}</h1><svg class="i"/><p>One <svg><path d="M0"/><text>no</text></svg>two <math><mi>x</mi></math> <ruby>漢<rt>kan</rt></ruby> <acronym>HTML</acronym>'
        ' <picture><source srcset="a"><img src="b"></picture><my-tag>three</my-tag></p><p>Four <svg viewBox="0">five {0}</p>'
    )
    # made-up remarks of readers, in a part that isn't called comments
    page = "<article>" + body + '</article><section class="discussion"><div class="post"><b>Ann</b><time>1 May</time><p>Remark {0}</p></div></section>'
    expected = "Title {0}\nOne two x 漢kan HTML three\nFour five {0}"
    assert texts_of(*(page.format(k) for k in range(4))) == [expected.format(k) for k in range(4)]
    assert texts_of(page.format(9)) == [expected.format(9)]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "layout no-sidebar", "sidebar"])
@pytest.mark.parametrize("tag", ["main", "article", "div"])
def test_a_part_named_like_furniture_keeps_the_article_in_it(name, tag):
    page = '<div class="site-footer">About {0}</div><div class="{1}"><{2}><h1>Title {0}</h1><p>{3}</p></{2}><ul class="main-menu"><li>Menu {0}</ul></div>'
    bodies = [prose(k, 30) for k in range(4)]
    assert texts_of(*(page.format(k, name, tag, body) for k, body in enumerate(bodies))) == [f"Title {k}\n{body}" for k, body in enumerate(bodies)]


def test_copies_of_a_page_keep_its_text():
    page = "<div><h1>Title</h1><p>Some text</p><p>More text</p></div>"
    assert texts_of(*[page] * 5) == ["Title\nSome text\nMore text"] * 5
    others = [f"<div><h1>Title {k}</h1><pre>Same in all</pre></div>" for k in range(3)]
    assert texts_of(*[page] * 5, *others) == ["Title\nSome text\nMore text"] * 5 + [f"Title {k}" for k in range(3)]
    versions = [f"{page}<div>Seen {k} times</div>" for k in range(5)]
    assert all(text.startswith("Title\nSome text\nMore text") for text in texts_of(*versions, urls=["http://a.example/x"] * 5))


@pytest.mark.parametrize("depth", [10, 70, 20_000])
def test_text_after_and_in_deep_blocks_is_read(depth):
    deep = "<div>" * depth + "{}" + "</div>" * depth
    after = f"<p>Menu</p><div><article><h1>Title</h1>{deep.format('Reply')}<p>Rest</p></article></div><p>End</p>"
    inside = deep.format("<p>Menu</p><article><h1>Title</h1><p>Text</p></article><p>End</p>")
    assert texts_of(after) == ["Title\nReply\nRest"]
    assert texts_of(inside, inside) == ["Title\nText"] * 2
    wrapper = page_text.read_page(after + inside)
    copy = page_text.unpickled(page_text.pickled(wrapper))
    assert page_text.pickled(copy) == page_text.pickled(wrapper)
    assert page_text.main_text(wrapper, copy, page_text.main_nodes(copy)) == "Title\nReply\nRest\nTitle\nText"


def test_tables_are_balanced_and_few_slots_move():
    names = [f"s{k}" for k in range(20)]
    table = sharding.fill_table(names, 2003)
    assert set(Counter(table).values()) == {100, 101}
    fewer = sharding.fill_table(names[:-1], 2003)
    assert sum(a != b for a, b in zip(table, fewer, strict=True)) < 0.15 * 2003
    for shards, size in (([], 7), (["a", "a"], 7), (["a"], 8), (list("abcdefgh"), 7)):
        with pytest.raises(ValueError):
            sharding.fill_table(shards, size)


def test_rows_with_an_id_stay_together_and_others_spread(spark, odd_docs, tmp_path):
    docs = odd_docs.unionByName(odd_docs).unionByName(as_docs(spark, [f"t{k}" for k in range(300)]).withColumn("doc_id", F.lit(None).cast("long")))
    placed = sharding.assign_shards(docs, ["a", "b", "c"], size=101)
    assert placed.count() == docs.count() and placed.columns == [*(c for c in docs.columns if c != "slot"), "slot", "shard"]
    assert placed.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert placed.where("doc_id IS NULL").groupBy("shard").count().where("count > 60").count() == 3
    path = sharding.write_shards(placed, str(tmp_path / "shards"))
    assert spark.read.parquet(path).count() == docs.count() and {"shard=a", "shard=b", "shard=c"} <= set(os.listdir(path))
    assert sharding.assign_shards(docs.limit(0)).count() == 0
