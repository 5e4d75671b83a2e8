"""Tests comparing column expressions with plain Python. Malformed text is synthetic."""

import datetime as dt
import hashlib
import html
import random
import re
import uuid
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chatterlake.functions import ids, numbers, quality, text, times
from tests.support import make_df


@pytest.fixture
def apply(spark):
    def evaluate(function, values, dtype="string"):
        input_df = make_df(
            spark, enumerate(values), place="bigint", value=dtype
        ).repartition(3)
        output_df = input_df.select("place", function(F.col("value")).alias("value"))
        return [row.value for row in output_df.orderBy("place").collect()]

    return evaluate


def random_concatenations(fragments, count=1500):
    rng = random.Random(3)
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randrange(9)))
        for _ in range(count)
    ]


def test_strip_matches_python_strip(apply):
    values = [f"{chr(code)}a{chr(code)}b{chr(code)}" for code in range(0x3100)]
    values += ["", " \n ", "\N{BOM}", " \U0001f642 ", "a\n"]
    assert apply(text.strip, values) == [value.strip() for value in values]


def test_html_to_text_decodes_once_before_dropping_tags(apply):
    fragments = ["<", ">", "<p>", " ", "  ", "\n", "a", "é"]
    fragments += ["&", "amp;", "lt;", "&amp;", "&lt;", "&gt;"]
    fragments += [
        "&nbsp;",
        "&#x27;",
        "&#128;",
        "&#0065",
        "&#0;",
        "&notit;",
        "&#xD800;",
        "&quot;",
        "7",
    ]
    values = random_concatenations(fragments)

    def reference_html_to_text(value):
        words = " ".join(re.split("<[^>]+>", html.unescape(value))).split(" ")
        return " ".join(filter(None, words)).strip() or None

    assert apply(text.html_to_text, [*values, None]) == [
        *map(reference_html_to_text, values),
        None,
    ]


def test_html_to_text_handles_very_long_numeric_entities(apply):
    values = [f"&#{'9' * 5000};", f"&#{'0' * 5000}65;"]
    assert apply(text.html_to_text, values) == ["\N{REPLACEMENT CHARACTER}", "A"]


def test_html_to_text_does_not_truncate_long_text(apply):
    (cleaned,) = apply(text.html_to_text, ["<p>word &hellip;" * 100_000])
    assert cleaned == " ".join(["word …"] * 100_000)


def test_decode_utf8_drops_only_invalid_bytes(apply):
    boundary_bytes = b"a\n\x00\x80\x90\x9f\xa0\xbd\xbf\xc0\xc3\xe0\xed\xef\xf0\xf4"
    fragments = [bytes([code]) for code in boundary_bytes]
    values = random_concatenations(
        [*fragments, "\N{REPLACEMENT CHARACTER}".encode(), "\U0001f642".encode()], 5000
    )
    expected = [value.decode("utf-8", "ignore") for value in values]
    assert apply(text.decode_utf8, values, "binary") == expected


def test_extracts_prefixed_words_and_link_hosts(apply):
    hashtags = apply(
        lambda value: text.extract_prefixed_words(value, "#"),
        ["#a b#c é#d ##e #f#g #é", None],
    )
    assert hashtags == [["a", "d", "e", "f"], None]
    urls = [
        "HTTP://WWW.www.A.test:80/x",
        "https://É.test?q",
        "ftp://a.test",
        "http://www.",
    ]
    assert apply(text.link_host, urls) == ["www.a.test", "É.test", "", ""]


def test_parse_count(apply):
    cases = {
        "-3.9": -3,
        "\xa07 ": 7,
        "1.2e+03": 1200,
        "+.5": 0,
        "5.": 5,
        str(-(2**63)): -(2**63),
    }
    invalid = ["", ".", "NaN", "inf", "1,234", "1_000", "1d", "0x10", "٣"]
    invalid += ["1e30", "-1e30", "1e999", None]
    cases |= dict.fromkeys([*invalid, "9223372036854775807"])
    assert apply(numbers.parse_count, cases) == list(cases.values())


def test_parse_flag(apply):
    cases = {
        "True": True,
        "\xa0tRUE\t": True,
        "": False,
        "1": False,
        "yes": False,
        None: None,
    }
    assert apply(numbers.parse_flag, cases) == list(cases.values())


def test_floor_div_is_exact_at_bigint_limits(apply):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 1000, 2**63 - 1]
    quotients = apply(lambda value: numbers.floor_div(value, 1000), values, "bigint")
    assert quotients == [value // 1000 for value in values]


def test_parse_x_time(apply):
    cases = {
        "2020-7-5 1:2:3": dt.datetime(2020, 7, 5, 1, 2, 3),
        "\xa02024-02-29 \t 23:59:59\n": dt.datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2020-07-05",
        "2020-07-05T01:02:03",
        "2020-07-05 24:00:00",
        "",
    ]
    invalid += [
        "2020-07-05 01:02:60",
        "2020-07-05 01:02:03Z",
        "20-07-05 01:02:03",
        "0000-1-1 0:0:0",
    ]
    cases |= dict.fromkeys([*invalid, None])
    assert apply(times.parse_x_time, cases) == list(cases.values())


def test_epoch_seconds_format_as_iso_or_null_when_out_of_range(apply):
    values = [
        times.FIRST_SECOND - 1,
        times.FIRST_SECOND,
        -1,
        times.LAST_SECOND,
        2**63 - 1,
    ]
    formatted = apply(
        lambda value: times.format_iso_timestamp(times.epoch_to_utc(value)),
        values,
        "bigint",
    )
    in_range = ["0001-01-01T00:00:00Z", "1969-12-31T23:59:59Z", "9999-12-31T23:59:59Z"]
    assert formatted == [None, *in_range, None]


def test_content_hash_treats_null_as_empty_string(apply):
    first, last = F.lit("é "), F.lit("hi")
    hashed = apply(
        lambda value: ids.content_hash_id(first, value, last), ["x", "", None]
    )
    assert hashed == [
        hashlib.sha256(f"é |{v}|hi".encode()).hexdigest() for v in ("x", "", "")
    ]


def test_user_ids_differ_by_platform_and_exact_name(apply):
    names = ["ann", "Ann", "ann ", "é", "e\N{COMBINING ACUTE ACCENT}"]
    user_ids = apply(lambda name: ids.surrogate_user_id(F.lit("X"), name), names)
    user_ids += apply(
        lambda name: ids.surrogate_user_id(F.lit("HackerNews"), name), names
    )
    assert len(set(user_ids)) == 10
    assert all(str(uuid.UUID(user_id)) == user_id for user_id in user_ids)


def test_dq_score_rounds_half_to_even(spark):
    pairs = [
        (cells, nulls)
        for cells in (*range(1, 70), 800, 20_000)
        for nulls in range(cells + 1)
    ]
    scored_df = make_df(
        spark, [*pairs, (0, 0)], cells="bigint", nulls="bigint"
    ).withColumn("score", quality.dq_score(F.col("cells"), F.col("nulls")))
    for cells, nulls, score in scored_df.collect():
        assert score == (
            float(round(Fraction(100 * (cells - nulls), cells), 2)) if cells else 100
        )


def test_html_to_text_preserves_long_run_of_unclosed_brackets(apply):
    tail = "<" * 1_000_000
    assert apply(text.html_to_text, [f"a<b>c<>{tail}"]) == [f"a c<>{tail}"]
