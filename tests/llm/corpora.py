"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "a",
    "One  two\tthree\nFOUR ",
    "one two three four",
    "  12 + 30 = 42!",
    "ÉCOLE école é ́ İi ΟΔΟΣ ǅ",
    "nul\x00byte nul nul\x00 \x1c\x1f \x85 \xa0 no\xa0break   ▁ a▁ b",
    "<|endoftext|> a<|startoftext|>b <s> </s> it's",
    "日本語のテキスト 한국어 😀😀 текст",
    "x" * 5_000,
    " ".join(f"w{n % 977}x{n % 13}" for n in range(30_000)),
]
# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "size",
    "count",
    "rank",
    "position",
    "part",
    "shard",
    "_slice",
    "row",
    "found",
    "key_0",
    "a.b",
]


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], **columns: list
) -> DataFrame:
    """Build a multi-partition corpus from ``texts``, with IDs starting at 0 unless ``columns`` provides ``doc_id``."""
    texts = list(texts)
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    extra_cols = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())} | extra_cols)
    ).repartition(3)


def make_edge_case_corpus(
    spark: SparkSession, texts: list[str | None] = EDGE_CASE_TEXTS
) -> DataFrame:
    """Build a corpus from ``texts``, adding a duplicate of row 5, a null-ID row and columns with conflicting names."""
    filler = ["x"] * (len(texts) + 2)
    ids = [*range(len(texts)), 5, None]
    return make_corpus(
        spark,
        [*texts, texts[5], "no id"],
        doc_id=ids,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, filler),
    )


def generate_zipf_words(
    rng: random.Random,
    num_words: int,
    alphabet: str = "aeiklmnost",
    vocabulary: int = 2_000,
) -> list[str]:
    """Generate random words over ``alphabet`` with roughly Zipfian frequencies."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return ["".join(alphabet[int(digit)] for digit in str(rank * 37)) for rank in ranks]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def run_sql(sql: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
