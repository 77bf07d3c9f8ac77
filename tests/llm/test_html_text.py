import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streetgauge.llm import jobs
from streetgauge.llm.html_text import extract_text, render
from tests.llm.corpus import make_corpus_df, with_conflicting_columns
from tests.support import values

# Synthetic markup, much of it intentionally malformed.
LAYOUT_CASES = {
    "blocks": (
        "<h1>T</h1><div>a</div><div><div>b</div></div><p>c</p>d<hr>e",
        "T\n\na\nb\n\nc\n\nd\n\ne",
    ),
    "white space": (
        "<p> a \n <b> b</b>c&nbsp;d <i></i> &lt;e&gt; </p>",
        "a bc\N{NO-BREAK SPACE}d <e>",
    ),
    "line breaks": ("<br>a <br> b<br><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "preformatted": ("a<pre>\n x  y\r\n\n  z\n</pre>b  c", "a\n\n x  y\n\n  z\n\nb c"),
    "implied paragraph ends": ("<p>a<p><b>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "lists": (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><li>f</ul>",
        "- a\n- b\n  9. c\n     d\n  10. e\n- f",
    ),
    "list first in item": (
        "<ol><li value=3><ul><li>a<li>b</ul><li>c</ol>d",
        "3. - a\n   - b\n4. c\n\nd",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>q<br>r</blockquote>",
        "a\n  b\nc\n\n  q\n  r",
    ),
    "table": (
        "<table><tr><th>Name<th>N<tr><td>a<td>100<tr><td>日本<td>2</table>",
        "Name | N\na    | 100\n日本 | 2",
    ),
    "spans": (
        "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>",
        "a | bb | c\n  | d  | e\nf |    | g",
    ),
    "lines in a cell": (
        "<table><tr><th>Site<th>N<tr><td>Mill Lane<br>York<td>1<tr><td>b<td><ul><li>2<li>3</table>",
        "Site      | N\nMill Lane | 1\nYork      |\nb         | - 2\n          | - 3",
    ),
    "menu beside a page": (f"<table><td>{'m<br>' * 9}<td>b</table>", "m\n" * 9 + "b"),
    "table in a table": (
        "<table><td>a<td><div><table><td>b<td>c<tr><td>d<td>e</table></table>",
        "a\nb | c\nd | e",
    ),
    "strays in a table": (
        "<table><caption>C</caption><tr><td>a</td>stray</tr></table>",
        "C\nstray\na",
    ),
    "layout table": (
        "<table><td><p>a<p>b<td><table><td>c<td>d</table></table>",
        "a\n\nb\nc | d",
    ),
    "cells outside a table": ("<td>a</td><td>b", "ab"),
    "never shown": (
        "<style>p{}</style>a<script>x='</p>'</script><!-- c --><template><p>t</template>b",
        "ab",
    ),
    "hidden": (
        "a<p hidden>x<p>b<span style='color:red; DISPLAY : none'>y</span><dialog>z</dialog>",
        "a\n\nb",
    ),
    "hidden item ends": (
        "<ul><li hidden>x<b>y<li>a</ul><table><tr hidden><td>z<tr><td>b</table>",
        "- a\n\nb",
    ),
    "visibility": (
        "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b><i>y</i></div>",
        "a",
    ),
    "details": (
        "<details><summary>a</summary>x<p>y</details><details open><summary>b</summary>c</details>",
        "a\nb\nc",
    ),
    "display": (
        "<div style='display:inline'>a</div>b<span style='display:block'>c</span>",
        "ab\nc",
    ),
    "self-closing": (
        "<svg><title>x</title><defs/><text>a</text></svg><div hidden/>y</div>b",
        "ab",
    ),
    "unclosed head": (
        "<head><title>T</title><meta charset=utf-8>a</body></html> b",
        "a b",
    ),
    "endless number": (f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
    "raw text": (
        "<title>a<b</title><textarea><p>&lt;</textarea><XMP>&lt;<i></XMP >",
        "<p><\n\n&lt;<i>",
    ),
    "declarations": ("<![if IE]>a<![endif]><?php x ?><!-->b<![ >c<!-- open", "abc"),
    "attributes": (
        "<a title='a>b' HIDDEN>x</a><a href=/a/hidden/>y</a><a b='open>z",
        "y",
    ),
    "stray signs": ("a < b > c &unknown; </nothing>", "a < b > c &unknown;"),
}


@pytest.mark.parametrize(("html", "text"), LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render(html)[1] == text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.booleans(),
            st.sampled_from(
                "a b br dd div h1 li ol p pre table tbody td tr ul".split()
            ),
        )
    )
)
def test_tag_soup_does_not_drop_or_duplicate_text(tags):
    html = "".join(
        f"<{'/' * is_end}{tag}>[{i}]" for i, (is_end, tag) in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"\[(\d+)\]", render(html)[1]))) == list(
        range(len(tags))
    )


FRAGMENTS = "< </ > /> <! <![ <!-- --> ]]> <? & &# ; = ' svg table tr td li ol start title script select x".split()


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from([*FRAGMENTS, " ", "\0"])).map("".join))
def test_preserves_text_before_malformed_markup(malformed_html):
    assert render(f"<p>kept</p>{malformed_html}")[1].startswith("kept")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><tr><td colspan=999999 rowspan=999999>"],
)
def test_deep_nesting_preserves_text_with_bounded_output(opening):
    text = render(f"{opening}x" * 3000 + "<p hidden><b>y")[1]
    assert text.count("x") == 3000 and "y" not in text and len(text) < 3000 * 300


@pytest.mark.parametrize("unclosed", ["<a ", "<a b='", "<!--", "<![", "<script>"])
def test_unclosed_markup_is_not_rescanned(unclosed):
    assert render("kept" + unclosed * 200_000)[1] == "kept"


def test_preserves_body_and_title_text_of_sample_pages(spark, sample_data):
    corpus_dir = str(sample_data / "sf0.01")
    joined_df = jobs.page_texts(spark, corpus_dir).join(
        jobs.read_table(spark, corpus_dir, "pages"), "page_id"
    )
    for html, title, text in values(joined_df, "html", "title", "text"):
        body = re.sub("<[^>]*>", "", html.partition("<body>")[2].replace("<li>", "-"))
        assert "".join(text.split()) == "".join(unescape(body).split())
        assert (
            title.split()
            == unescape(re.search("<title>(.*?)</title>", html, re.DOTALL)[1]).split()
        )


def test_handles_edge_case_rows(spark):
    html_with_title = "<title> A\n&amp; B</title>c"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", html_with_title),
        (3, "u", html_with_title),
        (None, "u", "<p>word" * 100_000),
    ]
    pages_df = with_conflicting_columns(make_corpus_df(spark, "pages", rows))
    assert extract_text(pages_df).columns == [*pages_df.columns, "text"]
    long_text = "\n\n".join(["word"] * 100_000)
    expected = [
        (None, long_text),
        (None, ""),
        (None, ""),
        ("A & B", "c"),
        ("A & B", "c"),
    ]
    assert values(extract_text(pages_df), "title", "text", by="page_id") == expected
    assert extract_text(make_corpus_df(spark, "pages", [])).count() == 0
