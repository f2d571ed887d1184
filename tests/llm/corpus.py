"""Synthetic text and tables for testing the corpus operators."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadstone.llm.tables import SCHEMAS
from tests.support import make_arrow_table, frame

Doc = tuple[int | None, str | None]

# Null and duplicate IDs, duplicate rows, and null, empty, whitespace-only or non-ASCII text.
EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r "),
    (None, "a row without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9004, "the same id with another text"),
    (
        9005,
        "Grüße\u00a0aus\x0bKöln 😀 ΟΔΥΣΣΕΥΣ e\u0301 \x00 \x01 <|endoftext|> it's 42",
    ),
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row digest statistics kept rule n_words block rank lot count node leader words shingle item "
    "size bin spans outline host path tree header counts ids piece fold suffix record a.b"
).split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate random words with occasional commas and periods."""

    def random_word() -> str:
        syllables = (
            rng.choice("bdfgklmnprst") + rng.choice("aeiouäé") for _ in range(3)
        )
        return "".join(syllables)[: rng.randint(3, 6)] + rng.choice(
            [""] * 10 + [",", "."]
        )

    return " ".join(random_word() for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = random_text(rng, 1)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing ``CONFLICTING_COLUMNS``, each with its own name as its value."""
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the columns match :func:`make_documents_df` and the extra ones are unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert {tuple(row[2:]) for row in result.collect()} == {tuple(CONFLICTING_COLUMNS)}


def write_corpus_dir(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.execute(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_no_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python operators or UDFs."""
    plan = get_executed_plan(df)
    assert not [
        keyword for keyword in ("Python", "Pandas", "Arrow", "UDF") if keyword in plan
    ]
