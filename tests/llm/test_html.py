"""Tests for HTML main text extraction. All pages in this file are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import frame, get_physical_plan, to_sorted_tuples
from tests.llm.corpora import PAGES_SCHEMA, documents
from tuneloom.llm import queries
from tuneloom.llm.html import (
    BoostedTrees,
    extract_main_text,
    starter_model,
    train_extractor,
)
from tuneloom.llm.html.dom import parse
from tuneloom.llm.html.extraction import extract_main_texts
from tuneloom.llm.html.forest import Forest
from tuneloom.llm.html.layouts import LAYOUT_FAMILIES, compose_page

TITLE = "The river rose overnight"
OPENING_SENTENCE = "Residents of the lower town woke to water in their cellars, and the bridge was closed until noon. "
FIRST_PARAGRAPH = OPENING_SENTENCE * 2 + "None was hurt."
SECOND_PARAGRAPH = "The council will meet on Friday to decide on new barriers, which engineers have asked for since the spring."
READER_COMMENT = "I have lived here for forty years, and I have never seen anything like it. Somebody should have acted sooner."
NAV_LINKS = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a> <a href="/c">Contact us</a>'

HAND_WRITTEN_PAGES = {
    "semantic": f"""<header><h1><a href="/">Town Post</a></h1><p>News since 1901</p><nav>{NAV_LINKS}</nav></header>
        <div role="dialog"><p>We use cookies to improve your visit, and to count readers.</p><button>OK</button></div>
        <main><article><header><h1>{TITLE}</h1></header><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy boots, half price.</div>
        <p>{SECOND_PARAGRAPH}</p><footer>Filed under <a href="/w">weather</a></footer></article>
        <section id="comments"><h2>3 comments</h2>{f"<article><p>{READER_COMMENT}</p></article>" * 3}</section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer><p>&copy; Town Post. All rights reserved.</footer>""",
    "named": f"""<body class="has-sidebar"><div id="siteHeader"><div class="topMenu">{NAV_LINKS}</div></div>
        <div class="content-sidebar-wrap"><div class="post"><h1>{TITLE}</h1><div class="entry-content"><p>{FIRST_PARAGRAPH}</p>
        <form class="newsletter"><p>Get our news by mail, every morning.</p><input></form><p>{SECOND_PARAGRAPH}</p></div>
        <ol class="commentlist comments">{f'<li class="comment"><b>Ann</b><p>{READER_COMMENT}</p>' * 6}</ol></div>
        <div id="sidebar"><p>{READER_COMMENT}</p></div></div><div id="footer">Imprint and privacy</div>""",
    "unmarked": f"""<div class="a1">{NAV_LINKS}</div><div class="a2"><div class="a3"><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <p>{SECOND_PARAGRAPH}</p></div><div class="a4"><h3>More</h3><ul>{'<li><a href="/x">Another story of the day</a>' * 5}</ul>
        </div></div><div class="a5">Copyright Town Post. {NAV_LINKS}</div>""",
    "interrupted": f"""<div id="topnav">{NAV_LINKS}</div><div class="story"><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}</p></div>
        <div class="promo"><p>{READER_COMMENT}</p></div><div class="story"><p>{SECOND_PARAGRAPH}</p></div>
        <div id="usercomments"><p>{READER_COMMENT}</p></div><div id="sitefooter">Imprint and privacy</div>""",
    "table": f"""<table><tr><td colspan=2>{NAV_LINKS}<tr><td>{NAV_LINKS}<td><h2>{TITLE}</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}
        <tr><td colspan=2>Copyright Town Post</table>""",
    "bare": f"""<body><ul>{NAV_LINKS.replace("<a ", "<li><a ")}</ul><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><hr>
        <p><small>&copy; 2024 Town Post</small></p></body>""",
    "captioned": f"""<nav>{NAV_LINKS}</nav><main><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>
        <div><span>Advertisement</span><p>{READER_COMMENT}</p></div><p>{SECOND_PARAGRAPH}</p>
        <section><h2>2 Comments</h2>{f"<div><p>{READER_COMMENT}</p></div>" * 2}</section></article></main>""",
    "tagged": f"""<nav>{NAV_LINKS}</nav><h1>{TITLE}</h1><div class="post category-social tag-advertising tag-comments">
        <p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div class="widget-area"><p>{READER_COMMENT}</p></div>""",
}


@pytest.mark.parametrize("layout", HAND_WRITTEN_PAGES)
def test_extracts_only_the_article_from_hand_written_layouts(layout):
    assert extract_main_texts([HAND_WRITTEN_PAGES[layout]], starter_model())[0].split(
        "\n\n"
    ) == [TITLE, FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_keeps_article_text_that_resembles_boilerplate():
    blocks = [
        TITLE,
        FIRST_PARAGRAPH,
        "Comments from the council",
        "Copyright 2019 The Authors. Free to copy.",
        SECOND_PARAGRAPH,
    ]
    page = "<nav>{}</nav><article><h1>{}</h1><p>{}<section><h2>{}</h2><p>{}<p>{}</section></article>"
    assert (
        extract_main_texts([page.format(NAV_LINKS, *blocks)], starter_model())[0].split(
            "\n\n"
        )
        == blocks
    )


def test_precision_and_recall_on_held_out_synthetic_pages():
    pages, blocks = zip(*map(compose_page, range(10_000, 10_300)))
    actual = {
        block
        for text in extract_main_texts(pages, starter_model())
        for block in text.split("\n\n")
    }
    expected = set(itertools.chain(*blocks))
    assert len(actual & expected) / len(actual) > 0.97
    assert len(actual & expected) / len(expected) > 0.97


@pytest.mark.parametrize(
    ("name", "heading"),
    [
        ("binary-search", "Binary search"),
        ("social-impact", "What it meant for the town"),
        ("discussion", "4. Discussion"),
        ("related-work", "Related work"),
        ("cookie-dough", "Making the dough"),
        ("comments", "Comments"),
        ("", "Comments"),
    ],
)
def test_keeps_article_section_with_boilerplate_keyword_in_id_or_heading(name, heading):
    section = (
        f'<section id="{name}"><h2>{heading}</h2><p>{SECOND_PARAGRAPH}</p></section>'
    )
    page = f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p>{section}</article><footer>Imprint</footer>"
    assert extract_main_texts([page], starter_model())[0].split("\n\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        heading,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "heading", ["Bình luận", "Ý kiến bạn đọc", "Lukijoiden kommentit (3)"]
)
@pytest.mark.parametrize(
    "entry",
    ["<div><b>Lan</b><p>{}</p></div>", "<article><p>Lan, 2.5.</p><p>{}</p></article>"],
)
def test_removes_comments_inside_article_regardless_of_language(heading, entry):
    thread = f'<section class="y-kien"><h2>{heading}</h2>{entry.format(READER_COMMENT) * 3}</section>'
    page = f"<nav>{NAV_LINKS}</nav><article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>{thread}</article>"
    assert extract_main_texts([page], starter_model())[0].split("\n\n") == [
        TITLE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    "middle",
    ["", "<main><form><h1>Sign in</h1><label>Name <input></label></form></main>"],
)
def test_page_without_article_returns_empty_text(middle):
    page = f"<header><nav>{NAV_LINKS}</nav></header>{middle}<footer><p>{SECOND_PARAGRAPH}</p></footer>"
    assert extract_main_texts([page], starter_model()) == [""]


@pytest.mark.parametrize(
    "left_out", [("table", "manual"), ("bare", "misleading wrapper")]
)
def test_model_generalizes_to_unseen_layout_families(left_out):
    model = starter_model(
        families=tuple(family for family in LAYOUT_FAMILIES if family not in left_out)
    )
    for family in left_out:
        pages, blocks = zip(
            *[compose_page(seed, [family]) for seed in range(10_000, 10_200)]
        )
        actual = {
            block
            for text in extract_main_texts(pages, model)
            for block in text.split("\n\n")
        }
        expected = set(itertools.chain(*blocks))
        assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_subtree_and_path_sums_match_naive_ancestor_traversal():
    forest = Forest(
        [
            *HAND_WRITTEN_PAGES.values(),
            None,
            *[compose_page(seed)[0] for seed in range(5)],
        ]
    )
    n_chars, n_blocks, path_hints, nearest_hinted = np.zeros((4, len(forest.texts)))
    for node, text in enumerate(forest.texts):
        path = [node]
        while forest.parent[path[-1]] != path[-1]:
            path.append(forest.parent[path[-1]])
        n_chars[path] += len(text)
        n_blocks[path] += bool(text)
        path_hints[node] = forest.hints[path].sum()
        nearest_hinted[node] = next(
            (ancestor for ancestor in path if forest.hints[ancestor]), path[-1]
        )
    assert (forest.features()[:2] == [n_chars, n_blocks]).all()
    assert (forest.path_sum(forest.hints) == path_hints).all()
    assert (forest.nearest(forest.hints > 0) == nearest_hinted).all()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a<b>b</b> c<br>d\n\te&nbsp;&amp;lt; &#x1F600;<p>1 < 2",
            ["ab c d e &lt; 😀", "1 < 2"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</style ><!-- <p>no -->yes<title>no</title>',
            ["yes"],
        ),
        (
            "<div title='a > b'>one<div>two</div>three</div><ul><li>x<li>y</ul>",
            ["one", "two", "three", "x", "y"],
        ),
        (
            '<p hidden>no<p style="display: none">no<p>yes<svg><text>no</text></svg><select><option>no',
            ["yes"],
        ),
        ("</div></b>a</p>b<hr>c<!-- never closed", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";<a href='", ["�"]),
        ("<b><p>" + "<i>" * 100_000 + "</b>" * 100_000 + "end", ["end"]),
        (
            "<button>no<article>a<button>no</button><video><p>no</video></article><select>no<p>b",
            ["a", "b"],
        ),
    ],
    ids=[
        "inline",
        "raw text",
        "nesting",
        "hidden",
        "stray ends",
        "endless reference",
        "misnested",
        "open controls",
    ],
)
def test_parsed_text_matches_browser_rendering(page, blocks):
    assert [node.text for node in parse(page) if node.text] == blocks


@given(
    st.lists(
        st.sampled_from("<div>|</div>|<p>|<li>|<a href>|</a>|x|<".split("|")),
        max_size=9,
    ),
    st.randoms(),
)
def test_decode_finds_optimal_consistent_labeling(fragments, rng):
    forest = Forest(["".join(fragments) + " end"])
    log_odds = np.array([rng.uniform(-3, 3) for _ in forest.texts])

    def propagate_text_labels(labels: np.ndarray) -> np.ndarray:
        return forest.subtree_sum(labels & forest.is_text) > 0

    labelings = itertools.product([False, True], repeat=len(log_odds))
    decoded = forest.decode(log_odds)
    assert (decoded == propagate_text_labels(decoded)).all()
    assert log_odds[decoded].sum() == pytest.approx(
        max(
            log_odds[propagate_text_labels(np.array(labels))].sum()
            for labels in labelings
        )
    )


def test_handles_edge_case_rows(spark):
    long_page = f"<article>{f'<p>{SECOND_PARAGRAPH}' * 20_000}</article>"
    nested_page = f"{'<div>' * 5000}<article><p>{FIRST_PARAGRAPH}"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", long_page),
        (4, "u", nested_page),
        (4, "u", nested_page),
        (None, "u", f"<nav>{NAV_LINKS}"),
    ]
    pages = documents(spark, rows, PAGES_SCHEMA).withColumnRenamed("key", "text")
    extracted = extract_main_text(pages)
    assert extracted.columns == pages.columns
    expected = [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, "\n\n".join([SECOND_PARAGRAPH] * 20_000)),
        (4, FIRST_PARAGRAPH),
        (4, FIRST_PARAGRAPH),
    ]
    assert to_sorted_tuples(extracted, "page_id", "text") == expected
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0


def test_custom_labels_change_what_is_extracted(spark):
    def make_page(i: int) -> str:
        return f"<article>{f'<p>{SECOND_PARAGRAPH}' * (1 + i % 4)}</article><div class=comments><p>Reader {i} says so.</div>"

    rows = [(make_page(i), f"Reader {i} says so.") for i in range(60)] + [
        (None, "x"),
        ("x", None),
    ]
    model = train_extractor(frame(spark, rows, "html string, text string"))
    assert extract_main_texts([make_page(99)], model) == ["Reader 99 says so."]


def test_reloaded_model_recognizes_site_specific_class_names(spark, tmp_path):
    def make_page(i: int) -> str:
        divs = [
            f"<div class=rumpf><p>Wanted {i:03d}</div>",
            f"<div class=beiwerk><p>Not me {i:03d}</div>",
        ]
        return "".join(divs[:: (-1) ** i])

    model = train_extractor(
        frame(
            spark,
            [(make_page(i), f"Wanted {i:03d}") for i in range(60)],
            "html string, text string",
        )
    )
    loaded = BoostedTrees.load(spark, model.save(spark, str(tmp_path)))
    assert extract_main_texts([make_page(98), make_page(99)], loaded) == [
        "Wanted 098",
        "Wanted 099",
    ]


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in to_sorted_tuples(
        queries.read_corpus_table(spark, sample_dir, "pages")
    ):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    actual = queries.main_texts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(actual)
    assert to_sorted_tuples(actual) == expected
