"""Main text of made-up pages, broken ones included."""

import random

from airshed.llm.html_text import extract_text, training_page

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li>
<li><a href="/b">More</a></li></ul></nav><!-- ad --><div class="ad">Buy this now.</div><article><h1>A &amp; B</h1>
<p><b>First   part</b> &lt;here&gt;<br>goes on.<p>Second paragraph, unclosed. It has a <a href="x">link</a> in it.</article>
<section id="comments"><div class="comment"><p>I was first.</p></div></section><footer>&copy; Someone</footer></body></html>"""


def test_pages(spark):
    long = PAGE.replace("Second", "Second " + "word " * 50000)
    rows = [PAGE, None, "", "<p", "plain text only", "<div>" * 3000 + "deep", PAGE, long]
    pages = spark.createDataFrame([(i, None, h, "x") for i, h in enumerate(rows)], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert len(got) == len(rows)
    assert got[0].text == "A & B\nFirst part <here> goes on.\nSecond paragraph, unclosed. It has a link in it."
    assert got[0].n_chars == len(got[0].text) and got[6].text == got[0].text
    assert (got[1].text, got[2].text, got[1].n_chars) == ("", "", 0)
    assert got[7].n_chars > 250000
    assert extract_text(pages.limit(0)).count() == 0


def test_training_pages_repeat():
    assert training_page(random.Random(1)) == training_page(random.Random(1))


def test_inline_marks_adverts_and_link_lists(spark):
    links = "".join(f'<li><a href="/{i}">Further reading number {i}</a></li>' for i in range(4))
    page = PAGE.replace("</article>", f"""</p><p>The <ins>new</ins> <dfn>term</dfn> <var>x</var> <del>was</del> <samp>is</samp>
        here. <span class="ad">Buy one now!</span> It goes on with more words.</p><ul>{links}</ul></article>""")
    text = extract_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first().text
    assert "\nThe new term x was is here. It goes on with more words.\n" in text
    assert text.endswith("\n".join(f"Further reading number {i}" for i in range(4)))
