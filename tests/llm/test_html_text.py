"""Tests for extracting visible text from HTML. The test pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.llm import queries
from deedbook.llm.html_text import render_page, extract_visible_text
from tests.comparing import get_final_plan, collect_rows
from tests.llm.building import query_corpus, make_corpus_df

TAGS = "p b li ol table tr td th tbody caption pre dd h1 a".split()
RENDER_CASES = {
    "white space": (
        "  a \n <b> b</b><i>c </i>\td&nbsp;&amp;&#65;&copy 1 < 2",
        "a bc d &A© 1 < 2",
    ),
    "blocks": (
        "<h1>A</h1><p>b</p><div>c</div><div><div>d</div></div>e<hr>f",
        "A\n\nb\n\nc\nd\ne\n\nf",
    ),
    "implied ends": (
        "<p>a<p>b<div>c</div></p><h1>d<h2>e</h1>f",
        "a\n\nb\n\nc\n\nd\n\ne\n\nf",
    ),
    "breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "head": (
        "<!DOCTYPE html><head><title>t</title><meta x><style>p{}</style><body>a</body></html>b",
        "ab",
    ),
    "scripts": (
        "a<script>if (1<2) w('</p><p>x')</SCRIPT >b<!-- <p>c --><template><p>d</template>e<?x?>",
        "abe",
    ),
    "attributes": ('<a title=\'1>2\' href=x"y>a</a><img alt="<p>">b<p class="', "ab"),
    "hidden": (
        "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c</span><dialog>d</dialog>",
        "b",
    ),
    "visibility": (
        "<i style='visibility:hidden'>a<b style='visibility:visible'>b</b></i>c",
        "bc",
    ),
    "style sheet": (
        "<style>.ad,#x{display:none}@media print{b{display:none}}</style>"
        "<i class='big ad'>a</i><i id=x>b</i><b>c</b><i class=ad style='display:block'>d</i>",
        "c\nd",
    ),
    "compound selectors": (
        "<style>I.a.b,b#c{display:none}i:hover,i+i,[x]{display:none}</style>"
        "<i class='b a'>1</i><i class=a>2</i><b id=c>3</b><i id=c>4</i>",
        "24",
    ),
    "descendants and children": (
        "<style>.menu .sub,s>b{display:none}</style><i class=menu>1<u><i class=sub>2</i></u></i><i class=sub>3</i>"
        "<s><b>4</b><u><b>5</b></u></s><i class='menu sub'>6</i>",
        "1356",
    ),
    "cascade": (
        "<style>.on i{display:inline}i{display:none}b{display:none!important;display:inline}"
        "u{display:none}u{display:inline}</style>"
        "<s class=on><i>1</i></s><i>2</i><b style='display:inline'>3</b><u>4</u><i style='display:inline'>5</i>",
        "145",
    ),
    "misnested formatting": ("<a hidden>a<div>b<p>c</a>d</p>e</div>f", "d\n\ne\nf"),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "preformatted": ("a<pre>\n  b  c\r\n\n <b>d</b></pre>e", "a\n\n  b  c\n\n d\n\ne"),
    "lists": (
        "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li></li><li>e</ul>f",
        "* a\n  b\n  9. c\n  10. d\n* e\n\nf",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li value=7>b<li>c</ol>",
        "3. a\n7. b\n6. c",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "table": (
        "<table><caption>T</caption><th>Name<th>Sum<tr><td>语言<td align=right>1<tr><td>a<br>b<td>22</table>z",
        "T\nName  Sum\n语言    1\na     22\nb\n\nz",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>b<tr><td>c<td>d<td>e<tr><td><td>f</table>",
        "a  wide cell  b\n   c  d       e\n   f",
    ),
    "nested table": (
        "<table>x<td><table><td>a<td>b<tr><td>cc</table><td>d</table><td>e",
        "x\na   b  d\ncc\n\ne",
    ),
    "foreign": ("<svg><title/><desc>x</desc><text>a</text></svg><div/>b", "a\nb"),
}


@pytest.mark.parametrize("page, text", RENDER_CASES.values(), ids=RENDER_CASES)
def test_rendered_text_matches_browser_layout(page, text):
    assert render_page(page) == text


@settings(deadline=None, max_examples=400)
@given(st.lists(st.tuples(st.booleans(), st.sampled_from(TAGS))))
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_text(tags):
    text = render_page(
        "".join(
            f"<{'/' * is_closing}{tag}>[{i}]"
            for i, (is_closing, tag) in enumerate(tags)
        )
    )
    assert all(text.count(f"[{i}]") == 1 for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td colspan=999999999>", "<a x='", "&#1"],
)
def test_renders_deeply_nested_or_malformed_pages(opening):
    assert render_page(opening * 20_000 + "1" * 5000 + "'> end").endswith("end")


def test_handles_null_empty_duplicate_and_very_long_pages(spark):
    pages_df = make_corpus_df(
        spark,
        "pages",
        [(1, None, page) for page in (None, "", "a", "a", "<p>word</p>" * 200_000)],
    )
    expected_texts = ["", "", "a", "a", "\n\n".join(["word"] * 200_000)]
    assert collect_rows(pages_df.select(extract_visible_text("html"))) == [
        (text,) for text in expected_texts
    ]


def test_page_texts_preserves_headings_and_strips_markup(spark, sample_data):
    rendered_df = queries.page_texts(spark, sample_data)
    texts = dict(collect_rows(rendered_df))
    sql = (
        r"SELECT page_id, regexp_extract(coalesce(html, ''), '<h1>(\w*)', 1) FROM pages"
    )
    headings = query_corpus(sql, sample_data)
    assert all(
        heading in texts[page_id] and "</" not in texts[page_id]
        for page_id, heading in headings
    )
    assert "Exchange" not in get_final_plan(rendered_df)
