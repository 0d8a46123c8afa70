import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id start end size count shard slot rank score spans rest row record block group digest owner token tokens "
    "length offset piece ids host path rule verdict toxic held_out kept n_words class_id predicted position"
).split()


@pytest.fixture(scope="session")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture
def frame(spark):
    """Return a factory for three-partition DataFrames with extra columns that expose column name collisions."""

    def create_df(rows, schema="doc_id long, text string"):
        df = spark.createDataFrame(list(rows), schema).coalesce(3)
        return df.withColumns(
            {
                name: F.lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return create_df
