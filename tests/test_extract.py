"""HTML record extraction on hand-made pages and on the stored review pages."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.functions import html as H
from tidewater.plans import reviews

REVIEW = ('<div class="a-section review aok-relative">'
          '<span class="a-profile-name extra"> Ann Lee </span>'
          '<span class="a-profile-name">Second</span>'
          '<span class="a-icon-alt">4.0 out of 5 stars</span>'
          '<a class="a-size-base a-link-normal review-title a-color-base '
          'review-title-content a-text-bold">Great</a>'
          '<span class="a-size-base review-text review-text-content">'
          '<span>Good &amp; <b>fast</b></span></span></div>')


def test_unclosed_paragraph_and_script_markup():
    # Made-up page: an unclosed <p> inside the body and a closing tag inside a script.
    page = ('<script>var s = "</p><div class=\\"k\\">";</script>'
            '<div class="k"><span class="t"><p>one <b>two</span> three</div>'
            '<div class="k"><span class="t">four</span></div>')
    recs = H.extract(page, H.selector("div", "k"), [("t", H.selector("span", "t"))])
    assert recs == [["one two three"], ["four"]]


def test_list_items_and_void_elements():
    page = "<ul><li><a>x<br>y</a><li>no link<li><a>z &lt; w</a></ul>"
    recs = H.extract(page, H.selector("li"), [("link", H.selector("a"))])
    assert recs == [["xy"], [None], ["z < w"]]


def test_stored_pages(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    out = reviews.review_extraction_job(spark, tables)
    assert out.count() > 0
    assert out.where(F.col("customer_name").isNull()).count() < out.count()
    summary = reviews.review_rating_summary(spark, tables).collect()
    assert all(r["pages"] >= 1 and r["rated"] <= r["reviews"] for r in summary)
    links = reviews.html_record_extraction(spark, tables)
    assert links.where(F.col("record_no") == 1).count() > 0
