"""Sample corpora and test helpers. All texts, including the deliberately garbled ones, are synthetic test data."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickgrid.crosscheck import load_sql

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two  words \n\n",
    " \t lead and trail \r\n\x0b\x0c",
    "it's they're we'Ve I'M 'll''d x's's",
    "12345 3.14 ½ ٣٤ Ⅷ",
    "a\n\n<|endoftext|> b<|startoftext|>c <|ENDOFTEXT|><|endoftext|><|endoftext|>",
    "ΣΑΣ İstanbul STRAẞE ǅ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a \N{ANGSTROM SIGN}",
    "x\xa0 y\x85 \nz\N{EM SPACE}  w\N{IDEOGRAPHIC SPACE} \N{LINE SEPARATOR}\n\nv \x1c \x1f u\N{ZERO WIDTH SPACE} t",
    "voilà  été  groß  déjà\n\n\nfin",
    "日本語のテキスト。中文！ 한국어 😀👩‍👩‍👧 \U0010ffff \x00 nul",
    "!!! ### $$$ ??? ...",
)


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate text from random syllables, with one sentence per line."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vel",
        "on",
        "di",
        "ber",
        "é",
        "th",
    )
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]).capitalize() + "."
        for start in range(0, n_words, words_per_line)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and very long texts, followed by a duplicate row, a duplicate id, and null and extreme ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        "ab" * 20_000,
        " " * 5_000 + "x",
        generate_text(2, 50),
    ]
    last_id = len(texts) - 1
    id_edge_cases = [
        (last_id, generate_text(3, 40)),
        (None, generate_text(4, 30)),
        (None, None),
        (2**63 - 1, "max"),
        (-(2**63), "min"),
    ]
    return [*enumerate(texts), (last_id, texts[last_id]), *id_edge_cases]


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to three partitions."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output or intermediate columns."""
    internal_columns = (
        "row",
        "document",
        "key",
        "keep",
        "lines",
        "position",
        "_range",
        "_salt",
        "_row",
        "_part",
        "odd.name",
    )
    return df.withColumns({name: lit("extra") for name in (*internal_columns, *names)})


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by content even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(name: str, input_table: str, data_dir: str) -> pa.Table:
    """Run one of the ``llm`` subpackage's DuckDB reference queries and return the result."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{input_table}.parquet").create_view(input_table)
        return conn.sql(load_sql(f"llm/{name}")).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
