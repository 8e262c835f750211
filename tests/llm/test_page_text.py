"""Main text of made-up pages in layouts that the sample does not hold."""

from pyspark.sql import functions as F

from jobsieve.llm.page_blocks import blocks_of
from jobsieve.llm.page_text import main_text, train_labeller

LINE = "This is a sentence of the article that goes on for some words."
PAGE = f"""<html><head><title>Title</title><style>p {{}}</style><script>var a = "</p>";</script></head><body>
<div class="site-header"><a href="/">Home</a></div><nav><ul><li><a href="/a>b">One</a><li><a>Two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>{LINE}<br>Next&nbsp;line <b>bold</b>.<p>{LINE}</article>
<aside class="sidebar"><h3>More</h3><p>Related things</p></aside><form><label>Mail</label><textarea>x</textarea></form>
<div id="comments"><div class="comment"><p>I liked this article a lot, thank you.</p></div></div>
<footer>&copy; Someone</footer></body></html>"""


def test_article_is_told_from_the_rest(spark):
    pages = spark.createDataFrame([(i, PAGE) for i in range(3)] + [(7, None), (8, ""), (9, "<p"), (10, "<nav>Menu</nav>")],
                                  "page_id long, html string")
    weights = train_labeller(pages)
    found = {row.page_id: row.text for row in pages.select("page_id", main_text(F.col("html"), weights).alias("text")).collect()}
    assert found[0] == f"A & B\n{LINE} Next line bold.\n{LINE}"
    assert [found[name] for name in (7, 8, 10)] == ["", "", ""]


def test_labeller_of_no_pages(spark):
    assert len(train_labeller(spark.createDataFrame([], "page_id long, html string"), layouts=50, passes=1)) == 5


def test_blocks_of_broken_markup():
    assert [block.text for block in blocks_of("a<p>b<i>c</p></div>d<!-- x -->e<script>f")] == ["a", "bc", "de"]
    assert [block.text for block in blocks_of("1 < 2 <p>x &lt;b&gt;")] == ["1 < 2", "x <b>"]


def test_text_after_custom_and_empty_elements_stays():
    for markup in ("<svg-icon></svg-icon>", "<select-menu>", "<template-card />", "<svg/>", '<svg class="a>b" />',
                   "<svg><path d='M0'/>x</svg>", "<SELECT><option>x</SELECT>"):
        assert [block.text for block in blocks_of(f"<p>a</p>{markup}<p>b</p><svg>x</svg><p>c</p>")] == ["a", "b", "c"], markup
