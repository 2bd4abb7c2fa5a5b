import re
import time
from html import unescape

from marketlens.llm import jobs, page_text


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, text int")


def texts(found):
    return [r.text for r in found.orderBy("page_id").collect()]


def shown(page):
    return [text for _, text in page_text.blocks(page)[1]]


def test_articles_of_the_tables(spark, data_root):
    table = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").collect()}
    rows = jobs.page_main_text(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == len(table)
    for row in rows:
        article = re.search(r"<article>(.*?)(?:</article>|\Z)", table[row.page_id], re.S)[1]
        plain = " ".join(unescape(re.sub(r"</?b>", "", re.sub(r"<(?!/?b>)[^>]*(>|$)", " ", article))).split())
        assert row.text == plain and row.n_chars == len(plain)


def test_parts_that_are_no_article(spark):
    # A page made up for the test, with every part that must go.
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="home">
    <header><h1>Site</h1></header><nav><a href="x">Menu</a></nav><div class="cookie-notice">We use cookies</div>
    <div id="content"><h1>A &lt;title&gt;</h1><p class="a>b">One  <b>bo</b>ld&nbsp;word &amp;amp;<br>next</p>
    <script>if (a < b) document.write("<p>no</p>")</script><!-- <p>no</p> --><aside>Also read</aside>
    <ul><li>first<li>second</ul><div class="ad">Buy</div><table><tr><td>1<td>2</table></div>
    <form><input>Search<button>Go</button></form><section class="comments"><p>First!</p></section>
    <footer>&copy; us</footer></body></html>"""
    wanted = "A <title> One bold word &amp; next first second 1 2"
    assert texts(page_text.extract_main_text(pages(spark, [(1, "http://a/b", page, "x", 0)]))) == [wanted]


def test_fixed_text_of_a_host_is_template(spark):
    body = "<div><p>Read by thousands every day</p><h1>Title {0}</h1><p>{1}</p></div><div><p>{0} o'clock</p></div>"
    rows = [(i, "https://Site.example/p", body.format(i, f"story {i} " * 30), None, None) for i in range(8)]
    rows += [(8, "http://other.example/", body.format(8, "story"), None, None)]
    found = texts(page_text.extract_main_text(pages(spark, rows)))
    # Both containers have one path, so together they are the slot of the text.
    assert found[:8] == [f"Title {i} {('story %d ' % i) * 30}{i} o'clock" for i in range(8)]
    assert found[8] == "Read by thousands every day Title 8 story 8 o'clock"


def test_text_belongs_to_the_template_only_with_a_container_of_its_own(spark):
    # Six of eight recipes have the heading "Method"; six others of them have the box "Join us".
    rows, wanted = [], []
    for i in range(8):
        heading, box = i < 6, i > 1
        method = "<h2>Method</h2>" if heading else ""
        page = f"<div class='top'><p>Our recipes</p></div><h1>Dish {i}</h1>{method}<p>Stir {i} times</p>"
        rows.append((i, "http://food.example/", page + "<div class='joined'><p>Join us</p></div>" * box, None, None))
        wanted.append(f"Dish {i} {'Method ' * heading}Stir {i} times")
    assert texts(page_text.extract_main_text(pages(spark, rows))) == wanted


def test_time_grows_with_the_page_however_deep_it_nests():
    def seconds(n):
        page = "<div class='ad'><p>x</p></ul>" * n + "<article>" + "<div>y" * n
        start = time.process_time()
        elements, found = page_text.blocks(page)
        assert len(elements) == 2 * n + 2 and len(found) == 2 * n
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 40 * seconds(2000) + 1


def test_all_parts_of_an_article_stay(spark):
    inner = "<h1>Title {0}</h1><p>lead {0}</p><div class='body'><p>{1}</p></div><div class='more'><p>end {0}</p></div>"
    frames = [f"<article>{inner}</article><div><p>teaser {{0}}</p></div>", f"<div class='post'>{inner}</div>"]
    rows = [
        (10 * k + i, f"http://site{k}/", frame.format(i, f"story {i} " * 30), None, None)
        for k, frame in enumerate(frames)
        for i in range(8)
    ]
    wanted = [f"Title {i} lead {i} {('story %d ' % i) * 30}end {i}" for i in range(8)]
    assert texts(page_text.extract_main_text(pages(spark, rows))) == wanted * 2


def test_names_of_wrappers_keep_the_article():
    article = "<article><p>A story</p><div class='comments'>First!</div></article>"
    names = ["layout with-sidebar", "no-sidebar", "post comments-open", "social-science", "sidebar", "main-nav"]
    for name in names:
        page = f"<div class='{name}'>{article}</div><div class='cookie-notice'>We use cookies</div>"
        assert shown(page) == ["A story"]
    for name in names[:4]:
        assert shown(f"<div class='{name}'>Short</div><p>A longer story</p>") == ["Short", "A longer story"]
    assert shown("<div class='promo'><p>Most of the text</p></div><p>Rest</p>") == ["Most of the text", "Rest"]
    comments = "<div id='comments'><article>First!</article></div>"
    assert shown(f"<article>A whole story</article>{comments}") == ["A whole story"]


def test_odd_rows(spark):
    odd = [None, "", "   ", "plain text", "<p>cut &am", "<p>a<", "<div", "</div></p>x", '<a href="x>y', "<p>" * 5000 + "deep"]
    odd += ["<div>" * 3000 + "x", "word " * 50_000, "<!-- open", "a < b > c"]
    rows = [(i, None if i % 2 else "no host", html, None, None) for i, html in enumerate(odd)] * 2 + [(None,) * 5]
    got = texts(page_text.extract_main_text(pages(spark, rows)))
    assert len(got) == len(rows) and got[0] == ""
    expected = ["", "", "", "plain text", "cut &am", "a<", "", "x", "y", "deep", "x", "word " * 49_999 + "word", "", "a < b > c"]
    assert got[1:] == [text for text in expected for _ in (0, 1)]
    assert page_text.extract_main_text(pages(spark, rows).where("false")).isEmpty()
