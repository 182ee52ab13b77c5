"""Small test corpora. All languages, low-quality texts and edge cases are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import table

SYLLABLES = {
    "aa": "ka lo mi tu na ke ri po".split(),
    "bb": "sch ung ber tz ö ein ach pf".split(),
    "cc": "жа бо ли ст ку вн ей ро".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!!",
    "🔥",
    "\x00",
    "One",
    " Two  WORDS\n",
    "İ ẞ Σ É\xa0é\u2028x\x85y\x1fz e\u0301 \u0301a",
    "x" * 5000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score held_out count row node key words shingles size rank salt _salt _draw identity piece "
    "length found quality label component_id fingerprint site vector rule verdict"
).split()


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate lines of roughly one to three sentences with the given total word count."""
    text = ""
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        text += word.capitalize() if text[-2:] in ("", ". ", ".\n") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
    return text.rstrip(",. \n") + "."


def junk(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    corrupt_word = rng.choice(
        [
            lambda word: f"{word} |",
            lambda word: f"{word.upper()}!!",
            lambda word: word + rng.choice("$#%") * 3,
            lambda word: " ".join([word] * 6),
        ]
    )
    return re.sub(r"\S+", lambda match: corrupt_word(match[0]), prose(rng, words, lang))


def tokenize_ascii(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and conflicting column names."""
    records = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_conflicting_columns(table(spark, "doc_id long, text string", records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )
