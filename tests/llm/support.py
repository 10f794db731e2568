"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.support import make_df

# Column names that operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = "block part row key count copies fingerprint bucket vector node label _salt a.b".split()

_SYLLABLES = "ba ko Ri mu te zé Ñu la os 7 ist".split()


def random_words(n_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def edge_case_rows(first_id):
    """Return null, blank, short and very long texts, a duplicate row, a duplicate ID and a null ID."""
    long_text = " ".join(random_words(30_000, "long"))
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "one\n",
        "a\x00b c 🙂",
        "x" * 5000,
        long_text,
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[3],
        (first_id + 4, "another text"),
        (None, "a text without an id"),
    ]


def texts_by_id(rows):
    """Map each non-null document ID to its lexicographically greatest text."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


def documents(spark, rows, partitions=3):
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string")
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def lower_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def plan_uses_python(df):
    return bool(re.search("Python|Arrow|Pandas", df._jdf.queryExecution().toString()))
