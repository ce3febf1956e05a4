"""Builders for small test corpora. All texts, toxic terms and addresses are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bad bytes cell count digest doc domain draw epoch host kept key n_tokens node page payload rank root row score "
    "slot toxic vector verdict _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "x",
    "a\x00b",
    "É ß İ ǅ",
    "日本語",
    "🙂\U0001f9ff",
    "a\xa0b\u2028c\x1cd",
    "12 34",
]


def create_df(spark, schema: str, rows: Iterable[tuple]):
    """Create a DataFrame given a DDL schema or a corpus table name. Omitted trailing values are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df):
    unsortable_col = F.create_map(F.lit("a"), F.lit(1))
    return df.withColumns(
        {name: unsortable_col for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows: Iterable[tuple]):
    """Create a documents DataFrame with extra unsortable columns whose names conflict with internal ones."""
    return with_conflicting_columns(create_df(spark, "documents", rows))


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnop", longest: int = 7
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, longest))) for _ in range(count)
    ]


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()
