"""Headlines, menus and odd tables of pages. All pages are made up for the tests."""

import pytest

from panelspark.llm.main_text import extract_main_text, main_text

TEXT = "This is a sentence, and here is another one. It goes on for a while; then it ends."
LINKS = "".join(f"<li><a href=/{n}>{n}</a></li>" for n in ("News", "Sport", "Weather"))


@pytest.mark.parametrize("header", ["<header><h1>Title</h1></header>", "<div class='entry-header'><h1>Title</h1></div>",
                                    "<div class=header><h1><a href=/>Title</a></h1></div>"])
@pytest.mark.parametrize("around", ["article", "main"])
def test_an_article_keeps_its_own_header(header, around):
    page = (f"<body><header><h2>The Site</h2></header><{around}>{header}<p>{TEXT}</p>"
            f"<footer>Filed under news.</footer></{around}></body>")
    assert main_text(page) == f"Title\n\n{TEXT}"


def test_the_header_of_an_unmarked_article_is_kept():
    page = (f"<body><div class=site-header>The Site</div><div id=content><div class=entry-header><h1>Title</h1></div>"
            f"<p>{TEXT}</p><p>{TEXT}</p></div></body>")
    assert main_text(page) == f"Title\n\n{TEXT}\n\n{TEXT}"


def test_lists_of_links_in_an_article_go_and_other_lists_stay():
    points = "<ul><li>First point</li><li>Second <a href=b>point</a></li></ul>"
    sources = "<ol><li><a href=c>A. Writer, A Book, 1999.</a></li><li><a href=d>B. Writer, More, 2001.</a></li></ol>"
    page = f"<article><ul>{LINKS}</ul><p>{TEXT}</p>{points}<p><a href=e>One link</a></p><p>{TEXT}</p>{sources}</article>"
    assert main_text(page).split("\n\n") == [TEXT, "First point", "Second point", "One link", TEXT,
                                             "A. Writer, A Book, 1999.", "B. Writer, More, 2001."]


def test_very_long_pages_are_kept_whole():
    page = f"<article>{f'<p>{TEXT}</p>' * 20_000}</article>"
    assert main_text(page) == "\n\n".join([TEXT] * 20_000)


def test_tables_without_rows_and_with_further_columns(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
    row = extract_main_text(spark.createDataFrame([(1, "u", f"<p>{TEXT}</p>", "other", 7)], schema)).first()
    assert row.asDict() == {"page_id": 1, "url": "u", "text": TEXT, "n_chars": len(TEXT)}
