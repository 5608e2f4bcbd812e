"""Main text of made-up pages."""

import pytest

from arribo.llm import text_density
from arribo.llm.text_density import main_text

PROSE = "A long sentence of plain words stands here, without any link in it at all."
MENU = "".join(f'<li><a href="/{k}">Item {k}</a></li>' for k in range(8))


def page(body):
    return (f"<!DOCTYPE html><html><head><title>Title</title><style>p{{x}}</style></head><body>"
            f"<header><a href='/'>Site</a></header><nav><ul>{MENU}</ul></nav>{body}"
            f"<footer>&copy; Someone</footer></body></html>")


@pytest.mark.parametrize("furniture", [
    "<aside>Side words</aside>", '<div class="ad">Buy this now</div>', '<div id="sidebar"><p>Side</p></div>',
    '<section class="comments"><p>' + PROSE + "</p><p>I agree.</p></section>", "<form>Mail <input></form>",
    '<div class="cookie-notice">We use cookies</div>', '<script>var a = "<p>no</p>";</script>', "<!-- hidden -->"])
def test_page_furniture_is_left_out(furniture):
    article = f"<article><h1>Head</h1><p>{PROSE}</p><p>It.</p></article>"
    want = f"Head {PROSE} It."
    assert main_text(page(furniture + article)) == want
    assert main_text(page(article + furniture)) == want


def test_densest_part_without_an_article_element():
    body = f'<div class="has-sidebar"><div class="x">{MENU}</div><div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div></div>'
    assert main_text(page(body)) == " ".join([PROSE] * 3)


def test_all_sections_without_an_article_element():
    long = " ".join([PROSE] * 7)
    section = f"<section><p>{long}</p><p>{long}</p><p>{long}</p></section>"
    assert main_text(page(f"<h1>A heading of the page</h1>{section}{section}")) == " ".join(
        ["A heading of the page", *[long] * 6])


def test_a_form_around_the_page_loses_only_its_controls():
    article = f"<article><h1>Head</h1><p>{PROSE}</p></article>"
    form = f'<form id="aspnetForm"><input type="hidden"><div>{article}</div><button>Send</button></form>'
    assert main_text(page(form)) == f"Head {PROSE}"
    assert main_text(f"<body>{form}</body>") == f"Head {PROSE}"


@pytest.mark.parametrize("head", ['<header class="entry-header"><h1>Head</h1></header>', '<h1 class="article-header">Head</h1>'])
def test_headings_of_an_article_stay(head):
    assert main_text(page(f"<article>{head}<p>{PROSE}</p></article>")) == f"Head {PROSE}"
    assert main_text(page(f'<div class="header">Site</div><article>{head}<p>{PROSE}</p></article>')) == f"Head {PROSE}"


def test_short_parts_without_an_article_element():
    long = "".join(f"<p>{PROSE}</p>" for _ in range(6))
    body = f"<p>A short lead.</p><div>{long}</div><p>After it.</p><section><h2>End</h2><p>Short.</p></section>"
    assert main_text(page(body)) == " ".join(["A short lead.", *[PROSE] * 6, "After it. End Short."])


def test_every_article_but_comments():
    long = "".join(f"<p>{PROSE}</p>" for _ in range(6))
    body = f'<article>{long}</article><article><p>Short news.</p></article><article class="comment"><p>{PROSE}</p></article>'
    assert main_text(page(body)) == " ".join([*[PROSE] * 6, "Short news."])


@pytest.mark.parametrize("start", ["<body>", "", "<body><div>"])
def test_head_without_an_end_tag(start):
    head = "<html><head><meta charset=utf-8><title>Title</title><script>x</script>"
    assert main_text(f"{head}{start}<p>{PROSE}</p><p>{PROSE}</p>") == f"{PROSE} {PROSE}"
    assert main_text(f"{head}{start}{PROSE}") == PROSE


def test_white_space_references_and_unclosed_tags():
    body = "<article><p>a &amp;\n  b&#33; <b>c</b>d<br>e<p>f<ul><li>g<li>h</ul></article>"
    assert main_text(page(body)) == "a & b! cd e f g h"


def test_columns_with_odd_pages(spark):
    long = " ".join([PROSE] * 20_000)
    pages = [None, "", "plain", "<", "</p></div>", page(""), page(f"<article><p>{long}</p></article>"),
             "<div>" * 3000 + "deep" + "</div>" * 3000]
    docs = spark.createDataFrame([(k, p, 1) for k, p in enumerate(pages)], "page_id int, html string, text int")
    found = [r.t for r in docs.select("page_id", text_density.extract("html").alias("t")).orderBy("page_id").collect()]
    assert found == ["", "", "plain", "<", "", "", long, "deep"]
    assert docs.limit(0).select(text_density.extract("html")).count() == 0
