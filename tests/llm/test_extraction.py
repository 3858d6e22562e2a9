"""Tests for main text extraction, using synthetic sites and pages."""

import html
import random
import re

import pytest
from hypothesis import given, settings, strategies

from carelens.llm import queries
from carelens.llm.extraction import Cohort, _build_outline, extract_main_text
from carelens.llm.html_tokens import tokenize_html
from carelens.llm.wrappers import Term
from tests.llm.support import collect_sorted_by_id, generate_text
from tests.support import make_df, read_rows, records, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{menu}</nav></header><div role="dialog">We use cookies.</div>
        <main><article><header><h1>{title}</h1></header>{first}<div class="ad-slot">{advert}</div>{rest}
        <form><label>Your mail</label></form><section id="comments">{comments}</section></article>
        <aside>{teaser}</aside></main><footer>{teaser}</footer>""",
    "named": """<form><div class="page has-sidebar"><div class="topMenu">{menu}</div><div class="post"><h1>{title}</h1>
        <div class="text">{first}<span class="sponsored">{advert}</span>{rest}</div></div>
        <div class="sidebar"><p>{teaser}</div><div class="comment-list">{comments}</div></div></form>""",
    "nameless": """<div class="k1">{menu}</div><div class="q"><p>{notice}</p></div><div class="zz"><h1>{title}</h1>
        {first}<p>Read us every day.</p>{rest}<ul>{menu}</ul></div>
        <div class="w">{comments}</div><div>{teaser}</div>""",
    "tabular": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{teaser}<tr><td>{notice}</table>""",
    "sections": """<div>{menu}</div><div class="x"><h1>{title}</h1><section>{first}</section><section>{rest}</section>
        </div><div>{teaser}</div>""",
}


class LocalSite(Cohort):
    """Process all pages of a host as a single cohort, without Spark."""

    def __init__(self, streams: list[list]) -> None:
        super().__init__([_build_outline(stream, str) for stream in streams])
        self.counted = list(
            {
                tuple(block.text for block in page.content()): page
                for page in self.pages
            }.values()
        )
        for page in self.counted:
            for slot, text in {block[:2] for block in page.blocks}:
                slot.values[text] += 1
        self.add_totals(self.slot_counts())
        self.add_totals(self.prose_counts())

    def articles(self, min_constant_pages: int) -> list[str]:
        selections = zip(self.pages, self.article_places(min_constant_pages))
        return [
            "\n".join(page.blocks[index].text for index in indices)
            for page, indices in selections
        ]


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and expected article text. Some seeds make the article much shorter than the comments."""
    title, *paragraphs = (
        generate_text(100 * seed + part, 5 if seed % 4 == 1 or not part else 60)
        for part in range(3 + seed % 3)
    )
    body = LAYOUTS[layout].format(
        menu="".join(
            f'<li><a href="/{n}">{generate_text(seed + n, 2)}</a>'
            for n in range(3 + seed % 2)
        ),
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        advert=generate_text(seed + 1000, 8),
        teaser=generate_text(seed + 2000, 30),
        notice=generate_text(0, 300),
        comments="".join(
            f"<div><b>reader{n}</b><p>{generate_text(seed + 3000 + n, 50)}</p></div>"
            for n in range(seed % 5)
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{body}", "\n".join(
        [title, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = zip(*[make_page(layout, seed) for seed in range(12)])
    assert LocalSite([tokenize_html(page) for page in pages]).articles(
        min_constant_pages=5
    ) == list(articles)


def test_wrapper_infers_slots_optionals_and_repeated_groups_from_mismatches():
    pages = [
        "<h2>Books</h2><dl><dt>A<dd>1</dl>",
        "<h2>Books</h2><p>Sale</p><dl><dt>B<dd>2<dt>C<dd>3</dl>",
    ]
    wrapper = LocalSite([tokenize_html(page) for page in pages]).wrapper
    assert (
        str(wrapper)
        == "<page><h2>'Books'</>(<p>'Sale'</>)?<dl>(<dt>#text</><dd>#text</>)+</></>"
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text("abcd", max_size=9), min_size=1, max_size=5))
def test_inferred_wrapper_matches_all_input_streams(streams):
    wrapper = Term("")
    for stream in streams:
        assert (
            "".join(
                term.symbol for term in wrapper.align([[symbol] for symbol in stream])
            )
            == stream
        )
    pattern = re.sub("[</>]", "", str(wrapper))
    assert all(re.fullmatch(pattern, stream) for stream in streams)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c&nbsp;\n d<!-- <p>no --><p title='x>y'>1 < 2<br>e",
            "a &lt; bc d\n1 < 2\ne",
        ),
        (
            '<SCRIPT>w("</p><p>no")</script ><style>p{}</style><p hidden>no</p><p>yes<button>no</button>',
            "yes",
        ),
        ("<p>cut <a href='/x'>off</a> in a tag<a href=\"", "cut off in a tag"),
        ("<div>" * 5000 + "deep", "deep"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav></p></div>", ""),
    ],
    ids=range(6),
)
def test_handles_malformed_and_unusual_markup(markup, text):
    assert LocalSite([tokenize_html(markup)]).articles(min_constant_pages=5) == [text]


def test_handles_skewed_host_duplicates_and_edge_cases(spark):
    skewed = [
        (f"https://hot.example/{seed}", *make_page("nameless", seed))
        for seed in range(120)
    ]
    duplicates = [
        (f"https://copies.example/{n}", *make_page("semantic", 2)) for n in range(8)
    ]
    long_text = generate_text(0, 300_000)
    edge_cases = [
        (None, *make_page("named", 3)),
        ("no url", None, ""),
        ("http://a.example", "", ""),
        ("//b", f"<p>{long_text}", long_text),
    ]
    cases = [*skewed, *duplicates, *edge_cases]
    pages_df = make_df(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_by_id(
        extract_main_text(pages_df, cohort_pages=40), "text", key="page_id"
    ) == [text for *_, text in cases]


@pytest.mark.parametrize("cohort_pages", [1, 16])
def test_uses_host_level_statistics_regardless_of_cohort_size(spark, cohort_pages):
    mixed = [
        *(make_page("semantic", seed) for seed in range(300)),
        *(make_page("nameless", seed) for seed in range(12)),
    ]
    markup, article = make_page("semantic", 2)
    duplicates = [
        (f"{markup}<footer>visitor {index}</footer>", article) for index in range(12)
    ]
    cases = [("//mixed.example", *case) for case in mixed] + [
        ("//copies.example", *case) for case in duplicates
    ]
    pages_df = make_df(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    actual = collect_sorted_by_id(
        extract_main_text(pages_df, cohort_pages=cohort_pages), "text", key="page_id"
    )
    assert actual == [text for *_, text in cases]


# Article containers, content fragments with their expected text, and boilerplate that can appear inside an article.
ARTICLE_WRAPPERS = [
    '<article class="post has-comments">{}</article>',
    '<article class="post tag-social category-advertising">{}</article>',
    '<article class="post social">{}</article>',
    '<div class="entry with-comments">{}</div>',
    '<div class="content has-sidebar"><main>{}</main></div>',
]
CONTENT_FRAGMENTS = [
    (
        '<section id="discussion"><h2>Discussion</h2><p>{0}</p></section>',
        "Discussion\n{0}",
    ),
    ('<h2 id="related-work">{1}</h2><p>{0}</p>', "{1}\n{0}"),
    ('<h2><a href="#here">{1}</a></h2><p>{0}</p>', "{1}\n{0}"),
    ("<h2>Ingredients</h2><ul><li>{1}<li>{0}</ul>", "Ingredients\n{1}\n{0}"),
    ('<p>{0} <span class="hljs-comment">{1}</span></p>', "{0} {1}"),
    ('<pre>{0} <span class="token comment">{1}</span></pre>', "{0} {1}"),
]
BOILERPLATE_FRAGMENTS = [
    '<div class="vendor-ad-box">{0}</div>',
    '<h3>Share this</h3><ul><li><a href="/a">{0}</a></ul>',
    '<div id="acme-comments">' + "<div><b>reader</b><p>{0}</p></div>" * 3 + "</div>",
]


def generate_site(
    seed: int, num_pages: int, depth: int = 0
) -> list[tuple[str, str, str]]:
    """Return (URL, HTML, expected article text) for each page of a site with a seed-specific template."""
    rng = random.Random(seed)
    container = ARTICLE_WRAPPERS[seed % len(ARTICLE_WRAPPERS)]
    fragments = rng.sample(CONTENT_FRAGMENTS, 3)
    boilerplate = rng.choice(BOILERPLATE_FRAGMENTS)
    pages = []
    for page_index in range(num_pages):
        title, lead, *texts = (
            generate_text(rng.randrange(10**9), num_words)
            for num_words in (5, 90, 9, *[30, 3] * 3)
        )
        rendered = [
            [template.format(*texts[2 * n + 1 : 2 * n + 3]) for template in fragment]
            for n, fragment in enumerate(fragments)
        ]
        body = f"<h1>{title}</h1><p>{lead}</p>{''.join(markup for markup, _ in rendered)}{boilerplate.format(texts[0])}"
        header = '<header><h1>Site</h1></header><nav><a href="/">Home</a></nav>'
        markup = f"{'<div>' * depth}{header}{container.format(body)}<footer>{texts[0]}</footer>"
        pages.append(
            (
                f"//site{seed}.example/{page_index}",
                markup,
                "\n".join([title, lead, *(text for _, text in rendered)]),
            )
        )
    return pages


def assert_extracted(spark, cases: list[tuple[str, str, str]]) -> None:
    pages_df = make_df(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    assert collect_sorted_by_id(extract_main_text(pages_df), "text", key="page_id") == [
        text for *_, text in cases
    ]


def test_extracts_articles_across_site_sizes_and_nesting_depths(spark):
    shapes = [
        (num_pages, depth)
        for num_pages in (1, 4, 5, 8)
        for depth in (0, 0, 1, 150, 250, 3000)
    ] * 3
    assert_extracted(
        spark,
        [
            case
            for seed, shape in enumerate(shapes)
            for case in generate_site(seed, *shape)
        ],
    )


def test_preserves_article_text_regardless_of_revision_count(spark):
    def make_revision(num_revisions: int, index: int) -> tuple[str, str, str]:
        lines = [
            "One title",
            generate_text(1, 80),
            generate_text(2, 80),
            f"Revision {index}",
        ]
        body = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*lines)
        return (
            f"//r{num_revisions}.example",
            f"<article>{body}</article><div>{generate_text(index, 60)}</div>",
            "\n".join(lines),
        )

    assert_extracted(
        spark,
        [
            make_revision(num_revisions, index)
            for num_revisions in (4, 5, 40)
            for index in range(num_revisions)
        ],
    )


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    pages = [
        (None, "u", "<p>a", "x", 1),
        (1, "u", "<p>b", "x", 1),
        (1, "u", "<p>b", "y", 2),
        (1, "u", "<p>c", None, 3),
    ]
    pages = make_df(spark, pages, f"{PAGES_SCHEMA}, text string, copies int").coalesce(
        1
    )
    assert rows(extract_main_text(pages)) == [
        (None, "u", "a"),
        (1, "u", "b"),
        (1, "u", "b"),
        (1, "u", "c"),
    ]
    assert rows(extract_main_text(make_df(spark, [], PAGES_SCHEMA))) == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    actual = records(queries.page_articles(spark, sample_dir))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
