"""Helpers for building small test corpora. All texts, addresses and numbers in this folder are synthetic."""

import hashlib
import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from shelfcast.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Ünï\u00a0côdé 😀 İ ß\u2028ǅ",
    "\x00\x01\x1f \x7f",
    "12 !?",
    "ab" * 30_000,
]

# Names that the operators use for intermediate columns.
CLASHING_COLUMNS = (
    "vertex",
    "root",
    "group",
    "spans",
    "slot",
    "features",
    "document",
    "page",
    "position",
    "text_key",
    "count",
)

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def random_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_documents(spark, records):
    """Create a DataFrame of ``(doc_id, text)`` pairs with three partitions."""
    return create_small_table(spark, records, "doc_id bigint, text string").repartition(
        3
    )


def with_clashing_columns(df, but=()):
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in but}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER_CASE)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(df))
