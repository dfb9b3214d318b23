"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill import llm
from cohortmill.runtime import create_local_df

# Names of the intermediate columns that the operators use internally.
CLASHING_NAMES = (
    "document _document _finding _doc _origin _source _salt _score _dropped count size words start line number "
    "names kind node origin page payload message part digest space"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows spread across several partitions."""
    return create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )


def clashing_columns_preserved(df: DataFrame) -> bool:
    return {
        value
        for row in df.select(*CLASHING_NAMES).distinct().collect()
        for value in row
    } == {"extra"}


def generate_words(seed: object, count: int) -> list[str]:
    """Generate seeded random words with a low probability of duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def words_of(text: str | None, word: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        word, (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node in `range(num_nodes)`."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    return components


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named `.sql` file from the `llm` package in DuckDB and return the result."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.sql(
        files(llm).joinpath(f"{query_name}.sql").read_text()
    ).to_arrow_table()
