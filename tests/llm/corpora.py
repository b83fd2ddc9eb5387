"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ke li mo nu pra sho te vin gor dal que é ñu zet".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "_doc _version _salt _given0 _origin count first position hash line key size pool threshold epochs words start "
    "end node copies least cut parts address token is_first missing target a.b `tick`"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\r\x0b\x0c",
    "one",
    "É İ ß ǅ 𝔘 😀 nul\x00byte no\u00a0break",
    "x" * 5000,
]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into tokens, lowercasing ASCII letters only."""
    return re.findall(pattern, ascii_lower(text or ""))


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


class TextGenerator:
    """Generates random text varied enough to avoid accidental duplicates."""

    def __init__(self, seed: int = 0):
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(self.random.choices(_SYLLABLES, k=self.random.randint(2, 4)))

    def words(self, count: int) -> list[str]:
        return [
            self.random.choice(_FUNCTION_WORDS) if i % 3 == 1 else self.word()
            for i in range(count)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def prose(self, num_lines: int = 6) -> str:
        return "\n".join(
            f"{self.text(self.random.randint(15, 25)).capitalize()}."
            for _ in range(num_lines)
        )

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text with words replaced, inserted or deleted at random positions."""
        words = text.split(" ")
        for _ in range(num_edits):
            i = self.random.randrange(len(words))
            words[i : i + 1] = self.random.choice(
                [[self.word()], [words[i], self.word()], []]
            )
        return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame from rows of ``doc_id``, ``text`` and an optional ``source``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CLASHING_COLUMNS``, using its name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def assert_clashing_columns_kept(rows: Sequence[dict]) -> None:
    assert rows and all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)
