"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa te vo zu pi"
) -> str:
    """Generate sentences of random pseudo-words with almost no repeated word trigrams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def edited(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "###",
    "word",
    "12 34",
    "  padded \n\n text\t",
    "İstanbul ǅ ſ K ß ΣΑΣ é ́ a b c\x1cd\x85e\x00f",
    "😀 𝒜stral 漢字の文。次の文。",
    "<|endoftext|> it's <|ENDOFTEXT|>",
    "x" * 5000,
    "again " * 3000,
    generate_prose(0, 60_000),
]


def documents(spark: SparkSession, texts: list, lang: str | None = "en") -> DataFrame:
    """Create a documents DataFrame with up to 3 partitions from texts or (doc_id, text) tuples."""
    id_text_pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (i, text, lang, None, text and len(text) or None) for i, text in id_text_pairs
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in names})
