"""Synthetic texts and DataFrame helpers for the corpus operator tests."""

import random

from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ne ru sta ven dor pli gu té sö".split()
_FUNCTION_WORDS = "the of and to in is".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "A",
    "\0\0",
    "É é 日本語 🙂",
    "x" * 5000,
    "one two\vTHREE",
]


def generate_text(seed, num_words=120):
    """Generate ``num_words`` words, one sentence per line. Different seeds share no long passage."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        parts.append(rng.choice(_FUNCTION_WORDS) if rng.random() < 0.25 else pseudoword)
        parts.append(
            "." if position == num_words else ".\n" if position % 30 == 0 else " "
        )
    return "".join(parts)


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, texts, ids=None):
    """Create a documents DataFrame from ``texts``, with the input index in the ``row`` column."""
    ids = range(len(texts)) if ids is None else ids
    return create_df(
        spark, zip(ids, texts, range(len(texts))), "doc_id long, text string, row long"
    )


def with_clashing_columns(docs, *output_cols):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    column_names = [
        *output_cols,
        "digest",
        "_digest",
        "_found",
        "shard",
        "rows",
        "node",
        "a.b",
    ]
    return docs.withColumns(dict.fromkeys(column_names, lit("mine")))


def collect_in_order(df):
    """Collect rows sorted by ``row``, asserting ``with_clashing_columns`` values are preserved."""
    rows = sorted(df.collect(), key=lambda row: row.row)
    if "a.b" in df.columns:
        assert all(
            row.digest == row._found == row.shard == row["a.b"] == "mine"
            for row in rows
        )
    return rows
