"""Tests for article extraction from synthetic HTML pages."""

import html
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyloom.llm import queries
from tallyloom.llm.html_text import (
    cluster_threshold,
    extract_text,
    gaussian_smooth,
    extract_main_text,
)
from tallyloom.llm.tables import PAGES
from tests.llm.support import read_table_rows, generate_text
from tests.support import assert_same_rows, create_df

BLOCKS = [
    "A title",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 90),
    "An item",
    generate_text(3, 40),
    "The end.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}<p>{}<p>{}</p><ul><li>{}</ul><blockquote>{}</blockquote><p>{}</p>".format(
    *BLOCKS
)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 120)}</p></div>" for n in range(10, 14)
)
TITLE, BODY = ARTICLE_HTML.split("</h1>")

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NAV_LINKS_HTML}</header><main><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside></main>",
    "named boxes": f"<div id=cookieNotice>{generate_text(5, 50)}</div><div>{ARTICLE_HTML}</div><div class=comments>{COMMENTS_HTML}</div>",
    "bare boxes": f"<div>{NAV_LINKS_HTML}</div><div><i>Buy</i> now</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>© Us</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><b>Offer</b> of the day<tr><td>Imprint</table>",
    "page-wide form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "misleading wrapper": f"<div class=has-sidebar><article>{ARTICLE_HTML}</article><div class=sidebar>{COMMENTS_HTML}</div></div>",
    "title apart": f"<div>{NAV_LINKS_HTML}</div><div>{TITLE}</h1><div>{BODY}</div></div><div>Imprint</div>",
    "unnamed comments": f"<article>{ARTICLE_HTML}</article><section>{COMMENTS_HTML}</section>",
    "many comments": f"<main><article class=has-comments>{ARTICLE_HTML}</article><div>{COMMENTS_HTML * 9}</div></main>",
    "teasers": f"<main>{ARTICLE_HTML}</main><div><article>{generate_text(7, 99)}</article><article>{generate_text(8, 99)}</article></div>",
    "bare comments": f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>4 replies</h3>{COMMENTS_HTML}</div></div>",
    "clutter inside": (
        f'<article><header>{TITLE}</h1></header><div class="ad">{generate_text(6, 30)}</div><p hidden>No<div>{NAV_LINKS_HTML}</div>'
        f"{BODY}<script>var end = '</p>';</script><form><label>Mail</label></form><footer>Tags</footer></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_main_text(page).split("\n") == BLOCKS


def test_prefers_short_article_over_long_boilerplate():
    page = f"<div>{generate_text(1, 60)}</div><article><h1>Hi</h1><p>Hi there.</article><div>{COMMENTS_HTML}</div>"
    assert extract_main_text(page) == "Hi\nHi there."


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p> Fish &amp;\n\t<a href=x>chi</a>ps &#233;&lt;b&gt;<!-- no --> </p><p></p><p>next<br>line"
    assert extract_main_text(page) == "Fish & chips é<b>\nnext\nline"


def test_malformed_html_does_not_raise():
    fragments = "<p> </p> <div> </div> <![x[ <! <a </a> <td> </table> <script> &#x110000; <?x <nav> word < > </html> <h1>"
    rng = random.Random(1)
    for _ in range(2000):
        extract_main_text("".join(rng.choices(fragments.split(), k=12)))
    assert (
        extract_main_text("<div>" * 20_000 + "deep &#" + "9" * 5000 + ";") == "deep �"
    )


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    assert gaussian_smooth(np.full(2, 5.0), 1) == pytest.approx([5, 5])
    assert cluster_threshold(np.array([0, 2, 1, 80, 100, 3, 90.0])) == 80


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def reference_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (*row[:2], reference_text(row[2]), len(reference_text(row[2])))
        for row in read_table_rows(sample_dir, "pages")
    ]
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}</nav>"),
        (3, "u", long_text),
    ]
    result = extract_text(
        create_df(spark, PAGES, rows).withColumn("text", lit(0)),
        keep=["page_id", "text"],
    )
    assert_same_rows(result, [(1, ""), (1, ""), (None, ""), (2, ""), (3, long_text)])
