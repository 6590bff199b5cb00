"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ID_BUCKETS = 1024


def document_key() -> dict[str, Column]:
    """Return the document join key: the id, plus a text hash to disambiguate duplicate ids."""
    return {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}


def compact_document_key(documents: DataFrame) -> dict[str, Column]:
    """Return a ``document_key`` with the hash set to 0, for better compression, where the id is known to be unique.

    Ids are hashed into a fixed number of buckets, and only buckets containing a duplicate id keep the text hash.
    """
    key = document_key()
    bucket = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), _ID_BUCKETS)
    duplicate_buckets = (
        documents.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select(bucket)
        .distinct()
    )
    needs_hash = bucket.isin(
        [bucket_id for (bucket_id,) in duplicate_buckets.collect()]
    )
    return key | {"text_key": F.when(needs_hash, key["text_key"]).otherwise(0)}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine(earlier, later)``.

    Doubling the stride takes ``log n`` passes (Hillis and Steele 1986); appending would copy the array ``n`` times.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        last_step = F.floor(F.log2(F.greatest(F.size(array) - 0.5, F.lit(1)))).cast(
            "int"
        )
        # Append and drop a null to make the element type nullable, since a pass may return nullable elements.
        initial = F.slice(F.array_append(array, F.get(array, -1)), 1, F.size(array))
        return F.aggregate(F.sequence(F.lit(0), last_step), initial, scan_step)

    return let(values, scan)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def count_chars(text: Column, char_class: str) -> Column:
    """Count the characters that match a regex character class, such as ``0-9``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def char_ratio(text: Column, char_class: str) -> Column:
    """Return ``count_chars`` as a fraction of the text length, or 0 for empty text."""
    return count_chars(text, char_class) / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of the text, in bits."""

    def compute_entropy(value: Column) -> Column:
        distinct_chars = F.array_remove(F.array_distinct(F.split(value, "")), "")
        probabilities = F.transform(
            distinct_chars,
            lambda char: 1 - F.length(F.replace(value, char)) / F.length(value),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return let(text, compute_entropy)
