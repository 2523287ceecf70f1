"""Helpers and small corpora for testing the corpus operators. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallwatch.plain_sql import build_standalone_sql
from tests.support import bag

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    """row id key text_hash spans lines start end found label score count document shard
    route n_hit n_tokens n_shingles ids group vector cell main_text a.b""".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        lit(name).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(arrow_table).select("*", *extra_columns).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vi do né pra"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, very long texts, a duplicate row and an ID shared by two texts."""
    multiline_text = "\n".join(generate_text(line, 12) for line in range(4))
    long_text = "\n".join(generate_text(1000 + line, 50) for line in range(600))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\n\n\r\n"),
        (903, " \t\n\n\n\r\n"),
        (904, multiline_text),
        (904, multiline_text),
        (905, "Ünï \x00 😀 東京 " * 8),
        (905, "Ünï \x00 😀 東京 " * 9),
        (906, long_text),
        (907, long_text + "\nthe very end"),
        (908, "z" * 30_000),
        (909, "y" + "z" * 20_000),
        (-5, "One"),
        (None, multiline_text),
        (None, None),
    ]


def later_id(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        expected = connection.sql(build_standalone_sql(query_name))
        assert result.columns == expected.columns
        assert bag(result) == bag(expected.fetchall())
