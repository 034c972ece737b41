"""Builders and assertions for small test corpora. All texts are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.building import make_df
from tests.comparing import get_physical_plan

# Edge cases for tokenisation, case folding and byte offsets.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "Éa éa\u00a0b\u2003c\x85d \x1c \x00 \x00\x00",
    "x" * 40 + " " + "x" * 39 + "y " + "x" * 8 + " " + "x" * 9,
    "\n\nline\nline\nline \n\r\n",
    "😀 漢字 <|endoftext|> it's  \n  spaced ",
)

# Column names that the operators use internally.
CLASHING_NAMES = tuple(
    "row key size set lot block lines removed spans new stays measured n_words failure_bits weight source_rank uses "
    "digest prefix payload sha1 turn _salt _slices _key_hash".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenise(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def random_words(seed: object, n_words: int) -> list[str]:
    """Generate reproducible random words that rarely repeat."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def text_of(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], *positions: int) -> list[str]:
    """Return a copy of `words` with new words substituted at the given positions."""
    return [
        f"edit{position}x{sum(positions)}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that clash with internal names, plus a map column that needs quoting and cannot be hashed or compared."""
    return df.withColumns(
        {"odd. name": expr("map(1, 2)"), **dict.fromkeys(CLASHING_NAMES, lit("x"))}
    )


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    assert "odd. name" in df.columns
    assert {value for row in df.select(*CLASHING_NAMES).collect() for value in row} == {
        "x"
    }


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(df))
