"""Test that articles embedded in synthetic site layouts are extracted exactly."""

import html
import random
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlake.llm.html_tokens import END, START, read_page
from chatterlake.llm.page_slots import (
    OPENS_ARTICLE,
    Page,
    Placement,
    place_nested_classes,
)
from chatterlake.llm.page_templates import infer_templates, extract_main_text
from tests.llm.corpus import prose
from tests.support import make_df


def pages(spark, rows):
    return make_df(spark, rows, host="string", html="string", expected="string")


def extract_without_template(markup):
    outline, texts = read_page(markup)
    return [texts[index] for index in Page(outline).article_blocks({})]


def make_paragraphs(blocks):
    return "".join(f"<p>{html.escape(block)}</p>" for block in blocks)


def declared_layout(rng, title, body):
    return (
        "<html><head><title>t</title><script>x = '</p>'</script></head><body class=has-sidebar>"
        f"<header><h1>The site</h1></header><div class='cookie-notice'>{prose(rng, 30)}</div>"
        f"<div class='page with-sidebar'><main><article><h1>{title}</h1>{make_paragraphs(body[:1])}"
        f"<div class=ad>{prose(rng, 9)}</div>{make_paragraphs(body[1:])}<form>{prose(rng, 5)}</form>"
        f"<section id=comments>{make_paragraphs([prose(rng, 400)])}</section></article></main>"
        f"<aside>{prose(rng, 300)}</aside></div><footer>{prose(rng, 9)}</footer>"
    )


def silent_layout(rng, title, body):
    """Render a page with no semantic hints, so extraction requires comparing pages."""
    links = "".join(
        f"<li><a href=/{n}>{prose(rng, 2)}</a>" for n in range(rng.randint(3, 6))
    )
    comments = "".join(
        f"<div class=k7><div class=k8>{prose(rng, 2)}</div><p>{prose(rng, 30)}</div>"
        for _ in range(rng.choice([0, 1, 3, 9]))
    )
    ad_text = rng.choice(["Buy a kettle today", "Socks at half price"])
    return (
        f"<div class=k1><ul>{links}</ul></div><div class=k2>{'We store biscuits. ' * 90}</div>"
        f"<div class=k3 id=post-{rng.randrange(99)}><h1>{title}</h1>{make_paragraphs(body[:1])}"
        f"<div class=k4>{ad_text}</div>{make_paragraphs(body[1:])}<p>Thank you for reading.</p>"
        f"<div class=k5>See <a href=/x>{prose(rng, 6)}</a></div></div>"
        f"<div class=k6>{comments}</div><div class=k9><p>{prose(rng, 25)}</div>"
    )


def lead_layout(rng, title, body):
    """Render a page with the lead paragraph in its own div, between the byline and the body."""
    return (
        f"<div class=k1><h1>{title}</h1><div class=k2>By {prose(rng, 2)}</div>"
        f"<div class=k3>{make_paragraphs(body[:1])}</div><div class=k4>{'Buy a kettle. ' * 9}</div>"
        f"<div class=k5 role=main>{make_paragraphs(body[1:])}</div>"
        f"<div class=k6>{make_paragraphs([prose(rng, 20)])}</div></div>"
    )


def sectioned_layout(rng, title, body):
    """Render a page whose article sections share a parent with the comment and link sections."""
    sections = "".join(
        f"<section id={name}>{make_paragraphs([block])}</section>"
        for name, block in zip("abcdef", body)
    )
    comments = f"<div class=k2>{prose(rng, 20)}</div>" * rng.randint(0, 3)
    return (
        f"<div class=k1><h1>{title}</h1>{sections}<section class=k3>{comments}</section>"
        f"<section class=k4>See <a href=/x>{prose(rng, 6)}</a></section></div>"
    )


def nested_layout(rng, title, body):
    """Render a page with each paragraph's section nested inside the previous one."""
    sections = "".join(
        f"<section id={name}>{make_paragraphs([b])}" for name, b in zip("abcdef", body)
    )
    return f"<section><h1>{title}</h1>{sections}{'</section>' * (len(body) + 1)}<p>{prose(rng, 9)}"


def site(host, layout, n_pages):
    rng = random.Random(str(host))
    for page_index in range(n_pages):
        n_words = 3 if page_index % 10 == 9 else 40
        body = [f"{prose(rng, n_words)} <&>" for _ in range(rng.randint(1, 5))]
        title = prose(rng, 5)
        yield host, layout(rng, title, body), "\n\n".join([title, *body])


def test_extracts_exact_article_text(spark):
    duplicate_rows = list(site("copies", declared_layout, 1)) * 6
    long_body = ["word " * 200_000 + "end", "tail"]
    rows = [
        *site("declared", declared_layout, 20),
        *site("silent", silent_layout, 40),
        *site("single", declared_layout, 1),
        *site(None, declared_layout, 4),
        *duplicate_rows,
        (
            "silent",
            silent_layout(random.Random(1), "Long", long_body),
            "\n\n".join(["Long", *long_body]),
        ),
        (
            "silent",
            "<article><p>Another layout</article><footer>f</footer>",
            "Another layout",
        ),
        ("declared", "<nav>only a menu</nav>", ""),
        ("declared", None, ""),
        (None, "", ""),
    ]
    conflicting_df = pages(spark, rows).withColumns(
        {"text": F.lit(1), "site": F.lit("s")}
    )
    extracted = extract_main_text(conflicting_df, F.col("host")).collect()
    assert len(extracted) == len(rows) and {row.site for row in extracted} == {"s"}
    assert [(row.host, row.text) for row in extracted if row.text != row.expected] == []
    assert all(
        "\n\n".join(extract_without_template(page)) != text
        for _, page, text in site("s", silent_layout, 9)
    )


def test_extracts_full_article_split_across_containers(spark):
    rng, rows = random.Random(2), []
    for layout in (lead_layout, sectioned_layout, nested_layout):
        for _ in range(20):
            title = prose(rng, 5)
            body = [prose(rng, 20), *(prose(rng, 60) for _ in range(rng.randint(1, 5)))]
            rows.append(
                (layout.__name__, layout(rng, title, body), "\n\n".join([title, *body]))
            )
    extracted = extract_main_text(pages(spark, rows), F.col("host")).collect()
    assert len(extracted) == len(rows)
    assert {row.host for row in extracted if row.text != row.expected} == set()


def test_keeps_short_intro_before_long_subsection():
    body = ["Short.", prose(random.Random(1), 80)]
    assert extract_without_template(nested_layout(random.Random(1), "Title", body)) == [
        "Title",
        *body,
    ]


def test_tokens_with_same_occurrence_vector_form_class_in_parent_slot(spark):
    rows = [
        ("h", f"<main><p>Fixed</p>{f'<div class=item>item {n}</div>' * n}</main>", "")
        for n in range(1, 6)
    ]
    template = (
        infer_templates(pages(spark, rows), F.col("host")).orderBy("place").collect()
    )
    root_rows = [row for row in template if row.parent_class_id is None]
    child_rows = [
        row for row in template if row.parent_class_id == root_rows[0].class_id
    ]
    _, main, fixed_text, _, _ = root_rows
    assert main.role == OPENS_ARTICLE
    assert [row.slot for row in child_rows] == [fixed_text.token] * 2 and len(
        template
    ) == 7


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, []), F.col("host")).isEmpty()


def test_only_ordered_and_nested_classes_are_placed():
    class_by_token = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30, 8: 40, 9: 40}
    placements = place_nested_classes(
        [1, 4, 0, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3], class_by_token
    )
    assert placements == {10: Placement([1, 2, 3], None), 20: Placement([4, 5], 1)}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("just\n text", ["just text"]),
        (
            "<p><b>a<br>b<p>c<i>d</i> &amp;lt; &#233; &am 1 < 2",
            ["a b", "cd &lt; é &am 1 < 2"],
        ),
        (
            "<P title='a > b'>a<!-- <p>no --> b<style>p{}</style><button>no</button> c",
            ["a b c"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        (
            "<p>a<span hidden>no<span>no</span>no</span>b<svg><text>no</text></svg>",
            ["ab"],
        ),
        (
            "<article><header><h1>T</h1>by me</header><div><p>body</div></article>",
            ["T", "body"],
        ),
        (
            "<h2 id=related-work>Related work</h2><p>a</p><script>unclosed",
            ["Related work", "a"],
        ),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
)
def test_parses_markup_like_a_browser(markup, blocks):
    assert extract_without_template(markup) == blocks


_HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <li> <svg> </svg> <a href> <h1> <nav> <!-- --> < > ' = x &"


@given(st.lists(st.sampled_from(_HTML_FRAGMENTS.split())).map(" ".join))
def test_start_and_end_tokens_are_balanced_for_any_markup(markup):
    flags = read_page(markup)[0].flags
    assert sum(bool(flag & START) for flag in flags) == sum(
        bool(flag & END) for flag in flags
    )
    extract_without_template(markup)


@pytest.mark.parametrize("piece", ["<", "<a b='", "<div>", "</i>", "<!--", "<b x=y "])
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.perf_counter()
    extract_without_template(piece * 50_000)
    assert time.perf_counter() - start_time < 10
