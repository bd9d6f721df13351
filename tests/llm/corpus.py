"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Column names that collide with the operators' own columns or require escaping.
CONFLICTING_COLUMNS = "key row node size count text_hash score ids shard spans removed_spans contaminated a.b `x".split()


class TextGenerator(random.Random):
    """Seeded generator of synthetic text built from random syllables."""

    def __init__(
        self,
        seed: int,
        syllables: str = "an ber cli dor en fa gul hin is jo ka lem mo nur pé ra sto tü",
    ):
        super().__init__(seed)
        self._syllables = syllables.split()

    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(self._syllables, k=self.randint(1, 4)))
            for _ in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        """Return `text` with `num_edits` randomly chosen words replaced."""
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = f"q{self.getrandbits(40):x}"
        return " ".join(words)


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, blanks, extreme ids, a duplicate row, different texts with one id, very long texts."""
    generator = TextGenerator(0)
    duplicate_text = generator.text(30)
    shared_text = generator.text(40)
    long_text = generator.text(70_000)
    return [
        (-(2**63), shared_text),
        (2**63 - 1, shared_text + " tail"),
        (None, shared_text),
        (None, None),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "\x00" * 70 + " 🩺 µ  \u0085 漢字 é ▁ <|endoftext|>"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, duplicate_text + " " + generator.text(30)),
        (9006, generator.text(9)),
        (9007, long_text),
        (9008, long_text[3000:]),
        (9009, "z" * 20_000),
    ]


def make_documents(
    spark: SparkSession, rows: Rows, id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame from (id, text) rows and add `CONFLICTING_COLUMNS`, each filled with its own name."""
    ids, texts = (
        pa.array([row[index] for row in rows], dtype)
        for index, dtype in enumerate(("int64", "string"))
    )
    df = spark.createDataFrame(pa.table({id_col: ids, "text": texts})).coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that each extra `make_documents` column appears once and is unchanged unless in `overwritten_cols`."""
    assert all(df.columns.count(name) == 1 for name in CONFLICTING_COLUMNS)
    row = df.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_cols
    )


def to_utf8_array(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())
