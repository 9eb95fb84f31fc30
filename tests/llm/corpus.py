"""Small test corpora. All text, including PII and toxic language, is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "  leading and   inner and trailing  ",
    "no\xa0break\u2003em space \u3000wide \x1c\x85 ",
    "ÉCOLE École école STRASSE Straße",
    "漢字とかな 😀👍🏽 \U0010ffff ▁mark ▁ ▁▁",
    "nul\x00inside <s> </s> <unk> <0x41> <|endoftext|>  <|endoftext|>x",
    "it's they'll 'tis 1234567 3.14 a\n\n b\n",
    "12345 !!! ...",
    "a" * 3000,
    " " * 100 + "x" + " " * 37,
]

# Column names that the operators use in their intermediate and final results.
CLASHING_COLUMNS = (
    "doc row score label fold family scan guess measures safe shard group size block counted fingerprint "
    "component_id count draw excerpt turn n_words n_tokens start length ids node copies least shingle passage"
).split()

_SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa"],
    "bb": ["str", "öch", "zig", "würf", "pf", "eng"],
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    benchmark_text = generate_text(7, 14)
    docs = [
        (n, generate_text(n, 60, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb"] * 20, start=100)
    ]
    docs += [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        (
            50,
            f"{generate_text(50, 60_000)} {benchmark_text} call 212-555-0142",
            "aa",
            "book",
        ),
        *[(51, f"{generate_text(51, 30)} {benchmark_text}", "aa", "web")] * 2,
        *[(52, generate_text(52, 30), "aa", "web")] * 3,
        (52, generate_text(53, 30), "aa", "web"),
        (None, generate_text(54, 30), "aa", "web"),
        (None, None, None, None),
    ]
    benchmark_items = [
        (1, benchmark_text),
        (1, benchmark_text),
        (None, benchmark_text),
        (2, None),
        (3, ""),
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1.0, 0.01],
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, 0.0],
        [1.0, 0.0],
    ]
    return {
        "documents": make_arrow_table(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [(*doc, None if doc[1] is None else len(doc[1])) for doc in docs],
        ),
        "benchmark": make_arrow_table("item_id bigint, text string", benchmark_items),
        "labels": make_arrow_table(
            "doc_id bigint, quality int, toxic int",
            [
                *((n, n % 2, n % 3 // 2) for n in range(140)),
                (52, 1, 1),
                (51, None, None),
                (None, 1, 1),
                (53, 7, -1),
            ],
        ),
        "embeddings": pa.table(
            {
                "vec_id": pa.array([1, 1, None, 3, 4, 5, 6, 7, None], pa.int64()),
                "embedding": pa.array(vectors, pa.list_(pa.float32())),
                "label": pa.array([0] * 7 + [None] * 2, pa.int32()),
            }
        ),
    }


def write(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=20)
    return str(output_dir)


def with_clashing_columns(table: pa.Table) -> pa.Table:
    for name in [*CLASHING_COLUMNS, "dotted.name"]:
        if name not in table.column_names:
            table = table.append_column(
                name, pa.array(["other"] * len(table), pa.string())
            )
    return table
