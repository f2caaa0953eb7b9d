"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from careworth.operators.staging import local_table

_SYLLABLES = (
    "ka lo mi ren tas vu or el an sha bri nod que zim fa ul dre po ys get".split()
)
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ta")
]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMN_NAMES = """row row_hash size group shard count rows copies kept rate target label features
    toxicity fingerprint digest tag secrets ratio words start license window ids _salt""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


# (doc_id, text, source): nulls in every column, blank and very long texts, ties and duplicates.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "web"),
    (1, generate_text(1), "web"),
    (2, generate_text(1), "books"),
    (3, generate_text(3), None),
    (3, generate_text(4), None),
    (None, generate_text(5), "web"),
    (None, generate_text(1), "web"),
    (None, None, None),
    (-4, None, "web"),
    (5, "", "books"),
    (6, " \n\t", "blank"),
    (7, "Ünï cödé \N{HOSPITAL} 医\0x", "web"),
    (2**62 + 1, generate_text(6, 70_000), "books"),
]


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` rows."""
    return local_table(spark, rows, "doc_id BIGINT, text STRING, source STRING")


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of the edge-case rows, with an extra column for each colliding name."""
    return table(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra"))
    )


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return local_table(spark, rows, "doc_id BIGINT, label INT")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
