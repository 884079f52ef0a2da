"""Example-based and property-based tests for HTML-to-text rendering."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import jobs
from reelrank.llm.html_text import MAX_ALIGNED_WIDTH, extract_text, render_html
from reelrank.llm.tables import read_corpus_table
from tests.llm.corpus import documents
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id bigint, html string"
EXAMPLES = {
    "blocks": (
        "<h1>Title</h1><p>One\n  two<p>Three<div>a</div><div>b</div>",
        "Title\n\nOne two\n\nThree\n\na\nb",
    ),
    "inline": (
        "<p> in<b>li</b>ne <i> and </i> more&nbsp;&amp; &copy; 1 < 2",
        "inline and more & © 1 < 2",
    ),
    "breaks": (
        "a<br>b<br><br>c<br><p>d</p>e</br>f</p>g",
        "a\nb\n\nc\n\nd\n\ne\nf\n\ng",
    ),
    "head": (
        "<head><title>t</title><style>p{}</style><script>x='</p>'</script>shown<!-- <p>no -->",
        "shown",
    ),
    "hidden": (
        "<p hidden>a<p>b<span style='DISPLAY: none !important'>c<b>d</b></span><template>e</template>",
        "b",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b><i>c</i></div>",
        "b",
    ),
    "closed": (
        "<details><summary>a</summary>b<p>c</details><dialog>d</dialog><details open>e</details>",
        "a\ne",
    ),
    "attributes": (
        "<a title='>' href=/x?a=b>link</a><img alt=\"<p>\"><svg><title>t</title><path/></svg>.",
        "link.",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f",
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>b<li>c<li value=7>d</ol>",
        "3. a\n2. c\n7. d",
    ),
    "indents": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote><p>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "preformatted": ("x<pre>\n  a  b\n\n\tc</pre>y", "x\n\n  a  b\n\n\tc\n\ny"),
    "misnested": ("<b hidden><p>a</b></p>b<p><i>c<p>d</span></div>", "b\n\nc\n\nd"),
    "table": (
        "<table><caption>Stock<tr><th>Name<th>Count<tr><td>Fig<td align=right>7<tr><td>漢字漢<td>12</table>",
        "Stock\nName    Count\nFig         7\n漢字漢  12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>b<br>bb<td>c<tr><td colspan=2>wide cell<tr><td><td><td>d</td>stray</table>",
        "stray\na  b   c\n   bb\n   wide cell\n       d",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "long numbers": (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    "cut off": ("a<p class='x", "a"),
}
TAGS = "p div b a ul ol li dl dd table tr td th tbody caption pre h1 br select option button blockquote".split()
MARKUP_STRATEGY = st.lists(
    st.sampled_from(
        [*(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS), *["word"] * 15]
    )
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_renders_expected_text(name):
    markup, expected = EXAMPLES[name]
    assert render_html(markup) == expected


@settings(max_examples=500, deadline=None)
@given(MARKUP_STRATEGY)
def test_renders_each_word_once_for_any_tag_nesting(tokens):
    markup = "".join(
        f" w{index} " if token == "word" else token
        for index, token in enumerate(tokens)
    )
    assert sorted(re.findall(r"w\d+", render_html(markup))) == sorted(
        re.findall(r"w\d+", markup)
    )


@settings(deadline=None)
@given(st.text("<>/!-='\" abp&#;\n"))
def test_renders_arbitrary_input_without_trailing_newline(markup):
    assert not render_html(markup).endswith("\n")


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<i></p>", "<a b='"]
)
def test_deep_nesting_does_not_overflow_or_hang(opening):
    word_count = render_html(f"{opening}x " * 5000).count("x")
    assert word_count == (0 if opening.endswith("'") else 5000)


@pytest.mark.parametrize(
    "rows",
    [
        "<tr><td rowspan=99999>x" * 4000,
        "<td>x" * 4000 + "<br>x" * 4000,
        ("<td>x" * 200 + "<table>") * 30 + "<td>x",
    ],
    ids=["stairs", "wide and tall", "nested"],
)
def test_large_table_preserves_words_with_bounded_padding(rows):
    text = render_html(f"<table>{rows}")
    assert text.split() == ["x"] * rows.count("x")
    assert max(map(len, re.findall(" +", text))) < MAX_ALIGNED_WIDTH


def test_extract_text_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "b"),
        (3, "b"),
        (4, "<p>long" * 50_000),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n\n".join(["long"] * 50_000)),
    ]
    assert (
        collect_tuples(extract_text(documents(spark, rows, PAGES_SCHEMA))) == expected
    )
    assert extract_text(documents(spark, [], PAGES_SCHEMA)).isEmpty()


def test_sample_pages_preserve_visible_words_in_order(spark, sample):
    pages_df = jobs.page_texts(spark, sample).join(
        read_corpus_table(spark, sample, "pages"), "page_id"
    )
    for text, markup in collect_tuples(pages_df.select("text", "html")):
        body = re.sub("<head>.*</head>|<!--.*?-->|</?b>", "", markup).replace(
            "<li>", " * "
        )
        assert text.split() == html.unescape(re.sub("<[^>]*>", " ", body)).split()
