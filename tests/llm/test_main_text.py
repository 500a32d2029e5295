"""Main-text extraction. The pages written out here are made up for the tests."""

import html
import re

import numpy as np
import pytest

from seqloom.llm.__main__ import main
from seqloom.llm.main_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    gaussian_smooth,
)
from seqloom.llm.tables import SCHEMAS
from tests.llm.corpora import collect_row_counts, prose, table
from tests.tables import read_rows

ONE, TWO = prose(1, 60), prose(2, 80)
MENU_HTML = "".join(f"<li><a href='/{n}'>Item {n}</a>" for n in range(6))
STORY = f"<h1>Title</h1><p>{ONE}<p>Short.<p>{TWO}</p>"
TEXT = f"Title\n{ONE}\nShort.\n{TWO}"
DIV_LINES_HTML = "".join(f"<div class=line>{line}</div>" for line in TEXT.split("\n"))
COMMENTS_HTML = "".join(
    f"<div class=r><b>Reader {n}</b><p>{prose(n, 50)}</p></div>" for n in range(4)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div><ul>{MENU_HTML}</ul></div><div>{STORY}</div><div>{MENU_HTML}</div><div><i>Our</i> firm</div>",
        f"<body class='has-sidebar'><ul>{MENU_HTML}</ul><div class='with-sidebar'>{STORY}</div>",
        f"<header>{ONE}</header><main>{STORY}<section id=comments><p>{TWO}</section></main>",
        f"<article>{STORY}<aside>{ONE}</aside><form><p>{ONE}</form></article><div>{TWO}</div>",
        f"<div class='cookie-notice'>{TWO}</div><div>{STORY}<p style='display: none'>x</p></div>",
        f"<title>{ONE}</title><script>'</p>{ONE}'</script><div>{STORY}<!-- {TWO} --></span>",
        f"<article><header><h1>Title</h1></header><p>{ONE}<br>Short.<div><p>{TWO}</div></article>",
        f"<article>{STORY}<article><b>Reader</b><p>{TWO} {TWO}</article></article>",
        f"<div class=a>{TWO}</div><div class=b><div class=c>{STORY}</div><div>{COMMENTS_HTML}</div>",
        f"<ul>{MENU_HTML}</ul><div class=c>{DIV_LINES_HTML}</div><div class=d>{COMMENTS_HTML}</div>",
        f"<h1>Title</h1><section><p>{ONE}<p>Short.</section><section><p>{TWO}<p>&nbsp;</section>",
        f"<table><tr><td>{MENU_HTML}</td><td>{STORY}</td><td><p>{ONE}</p></td></table>",
        f"<form><nav>{MENU_HTML}</nav><div>{STORY}</div><div class=sidebar><p>{TWO}</div></form>",
        f"<div class=content-sidebar-wrap><main>{STORY}</main><aside><p>{TWO}</aside></div>Imprint",
        f"<article class='post comments-open'>{STORY}</article><div id=comments>{COMMENTS_HTML}</div>",
        f"<div class=modal><h1>Join us</h1><p>{TWO} {TWO} {TWO}</div><article>{STORY}</article>",
    ],
)
def test_extracts_article_and_drops_boilerplate(page):
    assert main_text(page) == TEXT


@pytest.mark.parametrize(
    ("block", "kept"),
    [
        ("<h2 id=related-work>Related work</h2>", ["Related work"]),
        ("<h3><span id=Market_share>Market share</span></h3>", ["Market share"]),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        (
            "<p>Use <code><i class='token comment'>//</i></code> here.</p>",
            ["Use // here."],
        ),
        ("<div class='category-social tag-ads'><p>On topic.</div>", ["On topic."]),
        ("<h2 id=comments>Comments</h2>", []),
        ("<h2 class=related-title>See also</h2>", []),
        (
            "<pre><span hidden>1</span>x</pre><div class=ad-slot><p>Buy now.</div>",
            ["x"],
        ),
    ],
)
def test_anchors_topics_and_code_are_not_treated_as_boilerplate(block, kept):
    page = f"<nav>{MENU_HTML}</nav><article>{STORY}{block}<p>{ONE}</article>"
    assert main_text(page) == "\n".join([TEXT, *kept, ONE])


def test_decodes_html_entities_and_strips_inline_markup():
    page = "<p>\n Caf&eacute; <b>a</b>u <a href=x>lait</a>\t&amp;lt; &#x1F600;<script>x</script> "
    assert main_text(page) == "Café au lait &lt; 😀"


def test_smoothing_preserves_sum_and_clustering_finds_threshold():
    smoothed = gaussian_smooth(np.eye(9)[4], 1.0)
    assert (
        smoothed.sum() == pytest.approx(1) and smoothed[3] == smoothed[5] < smoothed[4]
    )
    assert cluster_threshold(np.array([0.2, 5, 1, 4, 0.5, 6])) == 4
    assert cluster_threshold(np.array([4.0, 5, 6])) == 4


def test_edge_case_pages_each_produce_one_row(spark):
    paragraphs = [prose(i, 30) for i in range(3000)]
    cases = [
        (None, None, None, ""),
        (1, "u", "", ""),
        (2, "u", f"<ul>{MENU_HTML}</ul>", ""),
        (
            7,
            "u",
            f"<div class=banner><h1>Site</h1><p>Motto</div><form><p>{TWO}</form>",
            "",
        ),
        *[(3, "u", "bare 😀", "bare 😀")] * 2,
        (4, "u", "<div>" * 5000 + "deep<![odd[ <", "deep"),
        (6, "u", f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (5, "u", "<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    result_df = extract_main_text(
        table(spark, [case[:3] for case in cases], SCHEMAS["pages"])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert collect_row_counts(result_df) == {
        row: expected.count(row) for row in expected
    }


def test_job_extracts_exact_article_text(spark, data_dir, folder):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = {row["page_id"]: row["html"] for row in read_rows(data_dir, "pages")}
    main(["page_texts", "--data", data_dir, "--result", folder.path])
    actual = dict(spark.read.parquet(folder.path).select("page_id", "text").collect())
    assert actual == {page_id: extract_article(page) for page_id, page in pages.items()}
    for page in pages.values():
        non_semantic_page = re.sub(
            "<(/?)(?:nav|article|footer|div)[^>]*>", r"<\1div>", page
        )
        assert main_text(non_semantic_page) == extract_article(page)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], SCHEMAS["pages"])).isEmpty()
