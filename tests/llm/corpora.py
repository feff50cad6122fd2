"""Small test corpora and shared helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use themselves, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = """key document digest salt score sentences spans fingerprint component_id language label
    size route learned found clean token_ids n_tokens result term item_id keeper""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans("0123456789", "aeioulmnst"))
        for word_id in word_ids
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, blank, very long and non-Latin texts, duplicate rows, and null or duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Ünï cödé 日本語。 🙂 İß x \x00 ▁ end"),
        (6, random_text(1, 60_000)),
        (7, "x" * 30_000),
        (8, "la " * 5000),
        (9, random_text(2, 80)),
        (9, random_text(2, 80)),
        (10, random_text(2, 80)),
        (11, random_text(3, 50)),
        (11, random_text(4, 50)),
        (None, random_text(3, 50)),
        (None, random_text(5, 50)),
        (None, None),
        (-(2**63), "12 34"),
        (2**63 - 1, random_text(6, 30)),
    ]


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of id and text in several partitions, with other columns that must not interfere."""
    documents_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(
        3
    )
    return documents_df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS}
    )


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a null-safe sort order."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted_rows(zip(*pa.table(connection.sql(sql)).to_pydict().values()))
