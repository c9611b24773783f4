import html
import re
from collections import Counter

import pytest

from classmill.frames import create_local_df
from classmill.llm import queries
from classmill.llm.html_outline import parse_outline
from classmill.llm.style_tree import extract_main_text
from tests.llm.corpus import generate_text, with_clashing_columns

MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "About us")
)
COOKIE_NOTICE = (
    "This site stores small files on your device, and by reading on you agree to that."
)

# Page templates. `other` and `more` are placeholders for non-article text that differs on every page.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1>
        <p>By {more}</p></header>{first}<aside>{other}</aside>{rest}<footer>{more}</footer></article>
        <section id="comments"><article><p>{other}</p></article></section></main><form><p>{notice}</p></form>""",
    "named": """<form id="page"><div class="wrap has-sidebar"><div class="topMenu">{menu}</div>
        <div class="post post-{n}"><div class="post-header"><h1>{title}</h1></div><div class="text">{first}
        <div class="ad-slot">{more}</div>{rest}</div></div><div class="comment-list"><p>{other}</p></div>
        <div class="sidebar">{other}</div></div></form>""",
    "misnamed": """<div class="content">{notice}</div><h1>{title}</h1><div class="sidebar-right">{first}{rest}</div>""",
    "threaded": """<div class="a"><h1><a href="/{n}">{title}</a></h1>{first}<div class="b">{advert}</div>{rest}
        <div class="c"><h3>{n} readers</h3><div><i>{more}</i><p>{other}</p></div></div></div><p>{notice}</p>""",
    "chatty": """<div><div><div><div><div><div><div><div><h1>{title}</h1>{first}{rest}</div></div></div></div></div>
        <div><div>{other}</div><div>{more} {other}</div><div>{other} {more}</div></div></div></div></div>""",
    "titled": """<title>{title} | Site</title><div><h1>Site</h1>{menu}</div><div><h2>{title}</h2>{first}{rest}</div>
        <div><article>{other}</article><article>{more} {other}</article></div>""",
    "nameless": """<div><ul>{menu}</ul></div><div><p>{notice}</p></div><div><div><h1>{title}</h1>{first}
        <div>{notice}</div>{rest}</div><div><p>{more}</p><a href="/x">{more}</a></div></div><div>{n} {notice}</div>""",
    "opaque": """<div class="x1">{notice}</div><div class="x2"><h1>{title}</h1></div><div class="k">{first}{rest}</div>
        <div class="q"><h3>Readers say</h3><div class="r"><b>reader {n}</b><p>{more}</p></div></div>""",
    "table": """<table><tr><td colspan=2>{notice}<tr><td><ul>{menu}</ul><td><h1>{title}</h1>{first}{rest}
        <tr><td>&copy; {notice}</table>""",
}


def run_extraction(spark, rows):
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id long, url string, html string").coalesce(
            2
        )
    )
    return extract_main_text(pages_df).collect()


def make_page_and_expected_text(template, n):
    # The last paragraph repeats on alternating pages but still belongs to the article.
    title, *paragraphs = [
        generate_text(n, 6),
        *(generate_text(1_000 * n + i, 30) for i in range(1, 3 + n % 4)),
        generate_text(n % 2, 10),
    ]
    first, *rest = (f"<p>{paragraph}</p>" for paragraph in paragraphs)
    boilerplate = {
        "menu": MENU_HTML,
        "notice": COOKIE_NOTICE,
        "other": generate_text(500 + n, 40),
        "more": generate_text(700 + n, 8),
    }
    boilerplate["advert"] = generate_text(900 + n % 4, 8)
    return template.format(
        n=n, title=title, first=first, rest="".join(rest), **boilerplate
    ), "\n".join([title, *paragraphs])


def test_removes_boilerplate_with_or_without_markup_hints(spark):
    cases = {
        f"http://{name}.example/{n}": make_page_and_expected_text(template, n)
        for name, template in TEMPLATES.items()
        for n in range(2, 14)
    }
    cases |= {
        f"http://lone-{name}.example/": make_page_and_expected_text(TEMPLATES[name], 3)
        for name in ("semantic", "named")
    }
    rows = run_extraction(spark, [(0, url, page) for url, (page, _) in cases.items()])
    assert {row.url: row.text for row in rows} == {
        url: article for url, (_, article) in cases.items()
    }


@pytest.mark.parametrize(
    "paragraph",
    ["<div>{}</div>", "<p class=t>{}</p>", "{}<br><br>", "<section><p>{}</section>"],
)
def test_extracts_full_article_regardless_of_paragraph_markup(spark, paragraph):
    def make_paragraphs(n):
        return [generate_text(100 * n + i, 5 + (n * i) % 35) for i in range(n % 6)]

    def make_page(n):
        return f"<ul>{MENU_HTML}</ul><div id='z'>{''.join(map(paragraph.format, make_paragraphs(n)))}</div><div>{COOKIE_NOTICE}</div>"

    rows = sorted(
        run_extraction(
            spark, [(n, "http://a.example/", make_page(n)) for n in range(18)]
        )
    )
    assert [row.text for row in rows] == [
        "\n".join(make_paragraphs(n)) for n in range(18)
    ]


def test_boilerplate_is_detected_per_host(spark):
    pages = [make_page_and_expected_text(TEMPLATES["nameless"], n)[0] for n in range(6)]
    urls = [
        "http://other.example/",
        None,
        *(f"HTTPS://user@Same.example/{n}?q#x" for n in range(4)),
    ]
    rows = sorted(run_extraction(spark, list(zip(range(6), urls, pages))))
    assert [COOKIE_NOTICE in row.text for row in rows] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t&amp;&nbsp;&#233;&lt;p&gt;<p>d<br>e",
            ["a bc & é<p>", "d", "e"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>no</p> -->yes',
            ["yes"],
        ),
        ('<P TITLE="a > b">1 < 2</P>', ["1 < 2"]),
        (
            '<div hidden><div>no</div>no</div>yes<span style="display: none">no</span>',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul></div></span>d<svg/><button>no</button>",
            ["a", "b", "c", "d"],
        ),
        ("<div><select><option>no</div>yes<a href='", ["yes"]),
        ("&#" + "9" * 5_000 + ";<!-- never closed <p>no", ["\ufffd"]),
    ],
)
def test_parses_malformed_markup(page, blocks):
    assert [block.text for block in parse_outline(page).blocks] == blocks


def test_extraction_handles_edge_case_pages(spark):
    long_text = generate_text(0, 200_000)
    table_html = "<table><tr><th>Size<td>{}<tr><th>Unit<td>cm</table>"
    cases = [
        (1, "http://a.example/", None, ""),
        (None, None, "", ""),
        (2, "not a url", "plain  text", "plain text"),
        (3, "http://b.example/", "<div>" * 20_000 + "deep", "deep"),
        (
            4,
            "http://c.example/",
            f"<nav>menu</nav><p>{long_text.replace(chr(10), '<p>')}",
            long_text,
        ),
        *[
            (
                5,
                "http://d.example/",
                "<nav>menu</nav><div><p>all</p><div>alike</div></div>",
                "all\nalike",
            )
        ]
        * 3,
        *(
            (
                6,
                "http://e.example/",
                f"<article><p>{text}</p>{table_html.format(text)}",
                f"{text}\nSize\n{text}\nUnit\ncm",
            )
            for text in (generate_text(seed, 10) for seed in range(5))
        ),
    ]
    assert Counter(run_extraction(spark, [case[:3] for case in cases])) == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert run_extraction(spark, []) == []


def test_job_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def get_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = queries.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in pages
    ]
    assert sorted(queries.extract_articles(spark, sample_dir).collect()) == sorted(
        expected
    )
