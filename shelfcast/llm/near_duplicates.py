"""Cluster near-duplicate documents and keep one per cluster.

1. Compute a sketch of each document, and collapse documents with identical shingle sets into one *vertex*.
2. Generate candidate groups with chosen-path trees over the vertices' MinHash signatures (see ``chosen_path``).
3. Compare full shingle sets in each group, emitting only a spanning forest of verified edges (see ``group_links``).
4. Find the connected components of the forests, which are the near-duplicate clusters.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.chosen_path import SimilaritySettings, candidate_groups
from shelfcast.llm.expressions import document_key
from shelfcast.llm.group_links import link_groups
from shelfcast.llm.resources import frugal_settings
from shelfcast.llm.shingles import SKETCH_TYPE, shingle_sets, sketch
from shelfcast.llm.words import text_slices
from shelfcast.operators.lookup import join_lookup, temp_column_name
from shelfcast.sources.scratch import (
    materialize,
    materialize_summary,
    stores_only_result,
)

# Comparing a block needs memory quadratic in its document count, so each document counts as at least this many bytes.
_MIN_WEIGHT = 3000
_SKETCH_SLICE_BYTES = 1 << 20


def find_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true if it equals ``doc_id``.
    Null texts and texts with no words never match. Rows that share an id are each matched on their own text. Rows
    with a null id are matched as usual, but are kept only if every id in their cluster is null. Other columns are
    ignored. Empty input returns no rows.
    """
    return _assign_duplicate_classes(documents, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unchanged row with the smallest id per near-duplicate cluster.

    Rows with no words belong to no cluster and are always kept.
    """
    clustered = _assign_duplicate_classes(documents, settings).filter(
        F.col("root").isNotNull()
    )
    tied_roots = (
        clustered.filter("kept").groupBy("root").count().filter(F.col("count") > 1)
    )
    duplicates = clustered.filter(~F.col("kept")).unionByName(
        clustered.filter("kept").join(tied_roots, "root", "semi")
    )
    status_col = temp_column_name()
    statuses = duplicates.select(
        *document_key(), F.struct("kept", "root").alias(status_col)
    )
    statuses = materialize_summary(statuses.distinct())
    with_status = join_lookup(documents, statuses, document_key(), "left")
    retained = with_status.filter(F.col(status_col).isNull()).drop(status_col)
    if statuses.filter(F.col(status_col)["kept"]).isEmpty():
        return retained
    ties = with_status.filter(F.col(status_col)["kept"]).groupBy(
        F.col(status_col)["root"]
    )
    representatives = (
        ties.agg(F.min_by(F.struct("*"), "text").alias("winner"))
        .select("winner.*")
        .drop(status_col)
    )
    return retained.union(representatives)


@stores_only_result
def _assign_duplicate_classes(
    documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return document keys with their ``kept`` flags. ``root`` identifies the cluster and is null for singletons."""
    with frugal_settings(documents.sparkSession):
        sketches = materialize(_sketch_documents(documents, settings))
        digest_groups = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("vertex"), F.min("doc_id"), F.count("*")
        )
        digest_groups = materialize_summary(
            digest_groups.toDF("digest", "vertex", "least_id", "rows")
        )
        vertices = materialize(
            join_lookup(
                sketches.drop("digest"), digest_groups.select("vertex"), ["vertex"]
            )
        )
        roots = _find_component_roots(vertices, documents, settings)

        clustered = digest_groups.join(roots, "vertex", "left").filter(
            F.col("root").isNotNull() | (F.col("rows") > 1)
        )
        clustered = materialize(
            clustered.select(
                "digest", "least_id", F.coalesce("root", "vertex").alias("root")
            )
        )
        component_ids = materialize_summary(
            clustered.groupBy("root").agg(F.min("least_id").alias("component_id"))
        )
        clusters = materialize(
            join_lookup(
                clustered.drop("least_id"), component_ids, ["root"], spread="digest"
            )
        )
    return (
        join_lookup(sketches, clusters, ["digest"], "left", spread="vertex")
        .select(
            *document_key(),
            "n_shingles",
            "root",
            F.coalesce("component_id", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _sketch_documents(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    @F.arrow_udf(SKETCH_TYPE)
    def sketch_texts(texts: pa.Array) -> pa.Array:
        chunks = (
            shingle_sets(texts[rows], settings.shingle_words)
            for rows in text_slices(texts, _SKETCH_SLICE_BYTES)
        )
        return pa.concat_arrays(
            [sketch(chunk, settings.tokens, settings.seed) for chunk in chunks]
        )

    weight = F.greatest(F.octet_length("text"), F.lit(_MIN_WEIGHT))
    sketches = documents.select("doc_id", "text").withColumns(
        {**document_key(), "sketch": sketch_texts("text")}
    )
    vertex_id = F.monotonically_increasing_id()
    return sketches.select(
        vertex_id.alias("vertex"), *document_key(), weight.alias("weight"), "sketch.*"
    )


def _find_component_roots(
    vertices: DataFrame, documents: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``root`` of each ``vertex`` with an edge. Only candidate texts are materialized for comparison."""
    members = materialize(
        join_lookup(
            vertices.drop("signature"), candidate_groups(vertices, settings), ["vertex"]
        )
    )
    candidate_keys = materialize_summary(
        members.select("vertex", *document_key()).distinct()
    )
    texts = join_lookup(
        documents.select("doc_id", "text"), candidate_keys, document_key()
    )
    texts = materialize_summary(texts.select("vertex", "text").distinct())
    return link_groups(members.drop(*document_key()), texts, settings)
