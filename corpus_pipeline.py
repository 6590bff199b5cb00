"""Five-stage pipeline that turns raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder containing ``documents.parquet`` and
``benchmark.parquet``. Each result is materialized as Parquet in the shared folder and read back by the next stage.
The first four stages only filter rows: they preserve the schema and return empty output for empty input.
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.language import drop_unidentified, fit_language_model
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.queries import store_and_verify_tokens
from shelfcast.llm.token_store import written_order
from shelfcast.session import get_or_create_session
from shelfcast.sources.scratch import (
    materialize,
    unique_folder_path,
    scratch_scope,
    stores_only_result,
)
from shelfcast.sources.tables import read_table

logger = logging.getLogger(__name__)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and drop documents it cannot classify confidently.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a document from training.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Identical rows are reduced to one. Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Null and empty texts never match and are retained.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources using weights that downsample the large ones.

    Null is treated as its own source. Rows with the same id and source are kept or dropped together.
    """
    return mix_sources(docs)


def store_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a token store, by default under the shared folder, and return each document's location and checksum.

    The previous stage's write order is preserved, so a sequential read of the store yields interleaved sources.
    Rows that were never materialized are ordered by id. A null text is stored as an empty one.
    """
    folder = folder or unique_folder_path(spark, "tokens")
    return store_and_verify_tokens(docs, folder, order=written_order(docs)).withColumn(
        "store", F.lit(folder)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_quotations),
    ("source_mixing", mix_to_target_weights),
    ("token_store", store_token_ids),
]


@stores_only_result
def run(spark: SparkSession, sf_dir: str, store_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in the data folder. Intermediate tables are deleted at the end."""
    *filter_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
        logger.info("%d documents are left after %s", docs.count(), name)
    return write_stage(spark, docs, sf_dir, store_folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    with scratch_scope():
        stored_df = run(get_or_create_session("corpus pipeline"), args.data, args.store)
        logger.info(
            "Stored %d documents with %s ids",
            *stored_df.agg(F.count("*"), F.sum("n_tokens")).first()
        )


if __name__ == "__main__":
    main()
