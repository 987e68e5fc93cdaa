"""Main texts of pages with misleading or unclosed markup; all pages are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from hydrorank.llm import html_text, queries

BODY = "<p>One two three four five.</p><p>Six seven eight nine ten.</p>"
TEXT = "One two three four five.\nSix seven eight nine ten."
PAGE = "<html><body><nav><a>Home</a></nav><div class=ad>Buy now</div><article>{}</article><footer>All rights</footer></body></html>"


@pytest.fixture(scope="module")
def weights(spark):
    pages = spark.createDataFrame([(i, "u", PAGE.format(BODY * (1 + i % 3))) for i in range(50)], "page_id long, url string, html string")
    return html_text.fit(pages)


@pytest.mark.parametrize("page", [
    PAGE.format(BODY),
    PAGE.format(BODY).replace("<body>", '<body class="no-sidebar">'),
    PAGE.format(BODY).replace("<body>", '<body class="single comments-open">'),
    PAGE.format(BODY).replace("<body>", '<body class="sidebar">'),
    PAGE.format(BODY).replace("<article>", '<article class="post has-comments">'),
    PAGE.format(BODY).replace("<article>", "<form id=page><article>").replace("</article>", "</article></form>"),
    PAGE.format('<p class="ad">Buy' + BODY),
    PAGE.format("<ul><li class=share>Share</ul>" + BODY),
    PAGE.format("<ul><li class=share>Share<li>" + BODY.replace("</p><p>", "<li>").replace("<p>", "").replace("</p>", "") + "</ul>"),
    PAGE.format("<div class=ad><b>Buy</i></b> <div>this</div> now</div>" + BODY + "<div class=comments><p>First!</div>"),
])
def test_articles_survive_their_markup(weights, page):
    assert html_text.main_text(page, weights) == TEXT


def test_sections_with_telling_parts_of_names_stay(weights):
    page = PAGE.format('<section id="share-price"><p>One two three four five.</p></section><section id="related-work"><p>Six seven eight nine ten.</p></section>')
    assert html_text.main_text(page, html_text.ContentWeights(weights.words, {**weights.tags, "section.share-price": 0.01, "section.related-work": 0.01,
                                                                              "/section": 0.01})) == TEXT


def test_best_stretch_equals_a_search_of_all():
    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.randint(-5, 4) for _ in range(draw.randint(0, 14))]
        totals = {(i, j): sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)}
        i, j = html_text.best_stretch(scores)
        assert sum(scores[i:j]) == max([0, *totals.values()])


def test_pages_of_a_folder_and_no_pages(spark, odd, weights):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    got = queries.page_texts(spark, odd)
    assert got.count() == pages.count() and got.where(F.length("text") != F.col("n_chars")).count() == 0
    assert got.where("text like '%<%>%'").count() == 0 and got.where("n_chars > 0").count() > 0.9 * pages.where("html <> ''").count()
    assert html_text.extract(pages.limit(0), weights).count() == 0
