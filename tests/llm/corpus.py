"""Small synthetic test corpora."""

import random
import re
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ther", "on", "su", "ré", "an", "ti", "ö"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "a",
    "A",
    "one two",
    "One  Two\n",
    "it's they'll  I'M 'd ''s 12 345,6 ... !? ",
    "trailing spaces   ",
    "   leading\n\n\n \n lines\r\n",
    "no break    em　wide \x85next\x1cfile",
    "ÉCOLE école école ́ ΟΔΟΣ İstanbul ß",
    "漢字かな交じり文 한국어 русский текст 👩‍👩‍👧 🙂🙂 \U0010ffff �",
    "nul\x00byte \x00 nul\x00",
    "<|endoftext|> x<|startoftext|>y",
    "again " * 400,
    "x" * 5_000,
    "=" * 700 + " " * 300 + "\n" * 70,
    generate_text("long", 30_000),
]

# Covers null IDs, a duplicate ID, duplicate rows, duplicate texts, null sources and the min and max bigint IDs.
EDGE_CASE_DOCS = [
    *(
        (3 * index - 7, text, ("web", "books", None)[index % 3])
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, "a text without an id to its name", "web"),
    (None, None, None),
    (100, "one id with two different texts in it", "web"),
    (100, "and this is the other one of them", "books"),
    *[(101, "the very same row comes three times over", "web")] * 3,
    (2**63 - 1, "one two", ""),
    (-(2**63), "the least id of all there can be", "web"),
]


def documents(spark, docs, n_partitions=3):
    return spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df, *extra_cols):
    """Add extra columns, including ones whose names collide with the operators' intermediate columns."""
    default_cols = (
        "key",
        "copy",
        "record",
        "size",
        "count",
        "node",
        "row",
        "draw",
        "bucket",
        "value0",
        "odd.name",
    )
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in (*default_cols, *extra_cols)),
        "map('k', doc_id) AS tags",
    )
