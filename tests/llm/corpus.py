"""Helpers for building small test corpora."""

import random

from tests.support import make_df

_SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zu", "th", "an", "ß"]


def prose(rng: random.Random, n_words):
    """Generate text from random synthetic words, some of which repeat."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_words(rng, text, n_changes):
    """Replace ``n_changes`` randomly chosen words in the text."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) tuples."""
    return make_df(spark, rows, doc_id="bigint", text="string")


def make_sourced_df(spark, rows):
    """Create a DataFrame from (doc_id, text, source) tuples."""
    return make_df(spark, rows, doc_id="bigint", text="string", source="string")


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
