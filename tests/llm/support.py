"""Helpers for building small test corpora. All text, names and credentials are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka ki ko ku ma mi mo na ni ta ti to".split(),
    "bb": "sch ung ber ein lich keit ach tz pf ö".split(),
    "cc": "да ли мо ре ст ов ни ка пу жи".split(),
}
# Column names that the operators use for output or intermediate results.
COLLIDING_COLUMNS = (
    "_result _salt bucket chunk copies count digest document draw dropped held_out kept key leaks line n_lines others "
    "position row score size spans target text_hash toxic with.dot"
).split()


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], **dtypes: str) -> DataFrame:
    schema = pa.schema(
        {name: pa.type_for_alias(dtype) for name, dtype in dtypes.items()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(dtypes, row)) for row in rows], schema)
    ).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_dtypes: str
) -> DataFrame:
    return table(spark, rows, doc_id="int64", text="string", **extra_dtypes)


def write_corpus(
    folder: Path, rows: Sequence[tuple], items: Sequence[str | None] = ()
) -> str:
    """Write all corpus tables from (doc_id, text, lang, source) rows, adding `COLLIDING_COLUMNS` to each."""
    ids, texts, languages, sources = (
        pa.array([row[n] for row in rows], "string" if n else "int64") for n in range(4)
    )
    lengths = pa.array(
        [None if row[1] is None else len(row[1]) for row in rows], "int64"
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": languages,
            "source": sources,
            "n_chars": lengths,
        },
        "pages": {"page_id": ids, "url": sources, "html": texts},
        "labels": {
            "doc_id": ids,
            "toxic": pa.array([row[0] and row[0] % 2 for row in rows], "int32"),
        },
        "benchmark": {
            "item_id": pa.array(range(len(items)), "int64"),
            "text": pa.array(items, "string"),
        },
    }
    for name, columns in tables.items():
        placeholders = pa.array(["clash"] * len(pa.table(columns)), "string")
        extra_columns = {
            column: placeholders
            for column in COLLIDING_COLUMNS
            if column not in columns
        }
        pq.write_table(pa.table(columns | extra_columns), folder / f"{name}.parquet")
    return str(folder)
