from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import write_table


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory, sample_dir):
    folder = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "benchmark", "pages", "embeddings", "conversations"):
        write_table(
            pq.read_table(Path(sample_dir) / f"{name}.parquet").slice(0, 0),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def hash_twins(spark):
    """Return two 15-word texts with no shared words whose 32-bit hashes collide, as is common in large corpora."""
    text_col = F.concat_ws(
        " ", *(F.concat(F.lit(letter), "id") for letter in "abcdefghijklmno")
    )
    by_hash_df = (
        spark.range(300_000)
        .groupBy(F.hash(text_col))
        .agg(F.min(text_col).alias("one"), F.max(text_col).alias("other"))
    )
    return tuple(
        by_hash_df.filter("one < other").select("one", "other").orderBy("one").first()
    )
