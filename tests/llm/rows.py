"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_literal_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row block bit digest host text_no copies group root features wrapper _salt secrets ids "
    "decoded fingerprint lang_pred score predicted repeats class_id n_links rank offset"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstéß", k=5)) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 60_000)

# Null and duplicate ids, duplicate rows, and null, empty, blank, unusual Unicode and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(1, 50)),
    (4, generate_text(1, 50)),
    (4, generate_text(2, 50)),
    (None, generate_text(3, 50)),
    (None, None),
    (-(2**63), "😀\x00 İǅ 12"),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_literal_df(spark, rows, "doc_id bigint, text string")


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that clash with operator columns, a dotted column and an unhashable map column."""
    extra_columns = {name: lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return df.withColumns({**extra_columns, "tags": create_map(lit("key"), lit(1))})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_by_id(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value for _, value in sorted(df.select("doc_id", column).collect(), key=_first)
    ]


def collect_by_text(df: DataFrame, column) -> dict:
    """Map each edge-case text to its ``column`` value, asserting that all rows are preserved."""
    rows = df.select("doc_id", "text", column, "row").collect()
    assert sorted(repr(row[:2]) for row in rows) == sorted(map(repr, EDGE_CASE_ROWS))
    assert {row[3] for row in rows} == {"theirs"}
    return {row[1]: row[2] for row in rows}


def _first(row: tuple):
    return row[0]
