"""Articles are extracted from made-up pages of several templates."""

import random

from dbfleet.llm import extraction

pick = random.Random(6)


def sentence():
    return " ".join("".join(pick.choices(["ta", "ri", "mo"], k=3)) for _ in range(pick.randrange(3, 20)))


def semantic(parts):
    return ("<!DOCTYPE html><html><head><title>T</title><script>var a = '</p><p>no';</script></head><body class='has-sidebar'><header><h1>Site</h1></header>"
            f"<nav><ul>{'<li><a href=/>Menu</a></li>' * pick.randrange(1, 5)}</ul></nav><!-- <p>gone</p> --><div class=\"ad\">Buy</div>"
            f"<article><header><h2>{parts[0]}</h2></header>" + "".join(f"<p>{p.replace(' ', chr(10) + ' ', 1)}" for p in parts[1:])
            + "<div id=comments><p>First!</p></div></article><footer>&copy; me</footer></body></html>")


def plain(parts):
    return ("<html><body><div><a href=/>Home</a> <a href=/n>News</a></div><div>Welcome to our site</div>"
            + (f"<div class='cookie-notice'>{sentence()}</div>" if pick.random() < 0.5 else "") + f"<h1>{parts[0]}</h1>"
            + "".join(f"<div><b>{p[:4]}</b>{p[4:]}</div>" for p in parts[1:]) + "<form><p>Your name</p></form></body></html>")


def test_extracts_articles_of_each_template(spark):
    rows, want = [], {}
    for i in range(60):
        parts = [sentence() for _ in range(pick.randrange(2, 8))]
        rows.append((i, f"https://{'ab'[i % 2]}.example.com/{i}", (semantic, plain)[i % 2](parts), "x"))
        want[i] = "\n".join(parts)
    rows += [(100, None, None, "x"), (101, "https://a.example.com", "", "x"), (102, "no url", "<p>a &amp; b<br>c &#233;", "x"), (102, "no url", "<p>a &amp; b<br>c &#233;", "x"),
             (103, None, "< b <p", "x"), (104, "http://long.example.com", f"<article><p>{'word ' * 50_000}</p></article>", "x")]
    got = extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and {i: texts[i] for i in want} == want
    assert texts[100] == texts[101] == "" and texts[102] == "a & b c é" and len(texts[104]) == 249_999
    assert extraction.extract_articles(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wrapper_has_optional_and_repeated_groups():
    wrapper = extraction.merged(extraction.looks("<h1>a</h1><p>b</p><p>c</p>"), extraction.looks("<h1>d</h1><h2>e</h2><p>f</p>"))
    assert extraction.expression(wrapper) == "(h1) (h2)? (p)+"
    assert extraction.expression(extraction.looks("<h2>a</h2><p>b</p><h2>c</h2><p>d</p>")) == "(h2 p)+"


def read_all(pages):
    wrapper = extraction.looks(pages[0])
    for page in pages[1:]:
        wrapper = extraction.merged(wrapper, extraction.looks(page))
    return [extraction.main_text(page, wrapper) for page in pages]


def test_host_with_an_old_and_a_new_template():
    parts = [[sentence() for _ in range(4)] for _ in range(20)]
    assert read_all([(semantic, plain)[i % 2](p) for i, p in enumerate(parts)]) == ["\n".join(p) for p in parts]


def test_long_introductions_and_copies_stay():
    start = "word " * 60
    page = lambda n: f"<div>Welcome to our site</div><h1>Part {n}</h1><div>{start}{n}</div>"
    assert read_all([page(n) for n in range(8)]) == [f"Part {n}\n{start}{n}" for n in range(8)]
    assert read_all([page(1)] * 8) == [f"Welcome to our site\nPart 1\n{start}1"] * 8


def test_class_names_that_only_sound_like_furniture():
    pages = {'<div class="site has-sidebar"><article><p>One</p></article></div>': "One", '<article class="hentry comments-open"><p>Two</p></article>': "Two",
             '<article class="post category-notice"><p>Three</p></article>': "Three",
             '<article><p>a</p><section id="market-share"><p>b</p></section><div class="cookieNotice wrap">x</div><div id=comment-list>c</div></article>': "a\nb"}
    assert {page: extraction.main_text(page, []) for page in pages} == pages
