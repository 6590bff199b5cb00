"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs one operator over a full table.

Texts and ids are summarized as counts and checksums, so results are cheap to store and compare. Where a query
can be expressed in SQL, the constant next to it holds the DuckDB equivalent.
"""

import os
from collections.abc import Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.chat import format_conversations
from shelfcast.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from shelfcast.llm.chosen_path import SimilaritySettings
from shelfcast.llm.decontamination import find_benchmark_overlap
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.mixing import schedule_sources
from shelfcast.llm.near_duplicates import find_near_duplicates
from shelfcast.llm.neighbours import nearest_neighbours
from shelfcast.llm.personal_data import find_personal_data, fit_span_model
from shelfcast.llm.repeats import remove_repeats
from shelfcast.llm.span_candidates import RULE_KINDS
from shelfcast.llm.span_examples import generate_examples
from shelfcast.llm.token_store import read_token_store, write_token_store
from shelfcast.llm.tokenizing import Vocabulary
from shelfcast.llm.urls import (
    ALLOW,
    BLOCK,
    fit_url_model,
    classify_urls,
    label_by_host_words,
)
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table, read_tables

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_LOWER_TEXT = f"translate(coalesce(text, ''), {_TO_LOWER})"
_PLAIN_WORD = r"'[0-9a-z\x{80}-\x{10FFFF}]+'"
_WORD = r"'[^\x20\x09-\x0D]+'"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a data mixture that downweights large sources, and whether it is included."""
    return schedule_sources(read_table(spark, data_dir, "documents"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into a new token store and read back each document's offset, length and checksum."""
    return store_and_verify_tokens(
        read_table(spark, data_dir, "documents"), unique_folder_path(spark, "tokens")
    )


def store_and_verify_tokens(
    documents: DataFrame,
    output_dir: str,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write and checksum a token store using the word-level BPE in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocab_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    write_token_store(
        documents,
        output_dir,
        Vocabulary.from_file(vocab_path, end_id=2, by_word=True),
        order=order,
    )
    stored = read_token_store(documents.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, and summarize the matched items."""
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_overlap(
        *read_tables(spark, data_dir, "documents", "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_PLAIN_WORD}) AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, hash(words) AS item, place AS origin, words[place : place + 9] AS quoted
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS places(place) WHERE len(words) > 0),
pieces AS (
    SELECT doc_id, place, width, words[place : place + width - 1] AS quoted
    FROM texts, (SELECT DISTINCT len(quoted) AS width FROM windows),
        unnest(generate_series(1, len(words) - width + 1)) AS places(place)),
runs AS (
    SELECT *, place - dense_rank() OVER (PARTITION BY doc_id, item, place - origin ORDER BY place) AS run
    FROM pieces JOIN windows USING (quoted)),
hits AS (
    SELECT doc_id, item_id::TEXT AS id, unnest(range(place, place + width)) AS word,
        max(place) OVER (PARTITION BY doc_id, item, place - origin, run) + width - place AS matched
    FROM runs)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT id, ',' ORDER BY id), '')) AS items_sha256, count(word) > 0 AS contaminated,
    coalesce(max(matched), 0) AS longest_match
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a tree model trained on abusive host names."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(label_by_host_words(pages)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


URL_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules AS (SELECT rule, split_part(rule, '/', 1) AS site FROM unnest({list(URL_RULES)}) AS listed(rule))
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(site || path, rule) GROUP BY ALL"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a checksum of the rule-based spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    with_spans = find_personal_data(
        read_table(spark, data_dir, "documents"),
        fit_span_model(generate_examples(spark)),
    )
    return with_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(serialize_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by at least 80% Jaccard similarity of four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilaritySettings(shingle_words=4)
    )


NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 3], ' ') AS shingle
    FROM texts, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS places(place) WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS origin, b.doc_id AS target FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts UNION SELECT doc_id, target FROM reached JOIN links USING (origin))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, returning word counts and a checksum of the remainder."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
windows AS (
    SELECT doc_id, place, min(doc_id) OVER (PARTITION BY array_to_string(words[place : place + 12], ' ')) AS earliest
    FROM texts, unnest(generate_series(1, len(words) - 12)) AS places(place)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS word FROM windows WHERE earliest < doc_id),
cuts AS (SELECT doc_id, list(word) AS removed FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(len(removed), 0) AS n_removed,
    sha256(coalesce(array_to_string(
        list_filter(words, lambda word, place: NOT coalesce(list_contains(removed, place), false)), ' '
    ), '')) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc_id)"""


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations for fine-tuning and checksum the result."""
    return chat_round_trip(read_table(spark, data_dir, "conversations"))


def chat_round_trip(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Format conversations, then checksum the turns parsed from the output and the text included in the loss."""
    loss_texts = F.transform(
        F.filter("segments", lambda seg: seg["loss"]),
        lambda seg: template.unescape(seg["text"]),
    )
    parsed_columns = {
        "turns": template.parse(F.col("formatted")),
        "trained": F.array_join(loss_texts, ""),
    }
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    examples = format_conversations(turns, template).withColumns(parsed_columns)
    return examples.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
    )


CHAT_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS lines,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined"""
