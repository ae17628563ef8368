"""Synthetic documents for testing the corpus operators."""

import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from certifeed.llm.queries import TOKENIZER
from certifeed.llm.tokenizing import resolve_tokenizer_path

# Edge cases: unusual whitespace, combining marks, special tokens and scripts without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "İstanbul'S ΟΔΟΣ it's\u00a0e\u0301 \u0301x \u0344\u0323 \x00\x1c ☃\U0001f600",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "中文没有空格，但是有标点。" * 40,
    "x" * 3000,
]

# Column names that the operators use internally, and some that are tricky to reference.
CONFLICTING_COLUMN_NAMES = """
    bitmap block count edits group key kept length line node number offset piece position range row score size
    sequence_id start tile value word a.b
""".split()


def random_text(seed: object, num_words: int) -> str:
    """Return seeded random text. Texts from different seeds share almost no word bigrams."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("aeiolnrstdé", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame with three partitions from (doc_id, text) pairs or a mapping."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    table = pa.Table.from_struct_array(
        pa.array(pairs, pa.struct({"doc_id": pa.int64(), "text": pa.string()}))
    )
    return spark.createDataFrame(table).repartition(3, "text")


def create_dirty_documents(spark, texts: dict[int, str | None]) -> DataFrame:
    """Build a DataFrame equal to `texts` once cleaned, with extra columns, duplicate rows and IDs, and a null ID."""
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    rows = [
        *texts.items(),
        (longest_id, texts[longest_id]),
        (longest_id, ""),
        (longest_id, None),
        (None, texts[longest_id]),
    ]
    extra_cols = [lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return documents(spark, rows).select(
        "*", *extra_cols, create_map(lit(1), lit(None).cast("int")).alias("notes")
    )


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(file)))


@cache
def library_ids(text: str | None, file: str = TOKENIZER) -> list[int]:
    return _tokenizer(file).encode(text or "", add_special_tokens=False).ids
