"""Test document generators. All words and texts are synthetic, including the corrupted ones."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "su",
    "té",
    "vor",
    "ß",
    "an",
    "el",
    "pu",
    "dri",
    "os",
    "ñe",
)
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(5, len(WORDS) + 5)))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "One two",
    "\0",
    "🙂    É é",
    "a\r\nb\r\n",
    "x" * 3000,
]
# Names that the operators use for output and temporary columns.
CONFLICTING_COLUMN_NAMES = """
    key row bucket sender batch line lines content spans items vector origin stratum label features score component
    component_id party cell digest shared start end value before after path probability finding kept kept_text
    n_words N_LINES n_tokens n_hit n_dropped n_bytes token_ids decoded secrets contaminated distance count
""".split()


def prose(chance: random.Random, words: int) -> str:
    """Generate sentences of Zipf-distributed words, with a few sentences per line."""
    sampled_words = chance.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
    sentences = []
    while sampled_words:
        sentence = " ".join(
            sampled_words.pop()
            for _ in range(min(chance.randint(4, 16), len(sampled_words)))
        )
        sentences.append(
            sentence[0].upper() + sentence[1:] + chance.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).rstrip()


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = chance.randrange(len(words) + 1)
        words[position : position + chance.randint(0, 1)] = chance.choices(
            WORDS, k=chance.randint(0, 1)
        )
    return " ".join(words)


def generate_corpus_with_duplicates(
    seed: int = 0, num_originals: int = 40
) -> list[tuple[int, str | None]]:
    """Generate originals, exact and near duplicates, texts sharing a passage, periodic texts and edge cases."""
    chance = random.Random(seed)
    passage, texts = prose(chance, 60), [
        prose(chance, chance.choice([3, 8, 25, 90, 300])) for _ in range(num_originals)
    ]
    texts += [
        apply_random_edits(chance, chance.choice(texts), chance.choice([0, 0, 1, 2, 5]))
        for _ in range(num_originals)
    ]
    texts += [
        f"{prose(chance, chance.randrange(30))}\n{passage}\n{prose(chance, 9)}"
        for _ in range(num_originals)
    ]
    texts += 2 * [
        *EDGE_CASE_TEXTS,
        "la " * 21,
        "tick tock " * 70,
        f"{passage} {passage}",
    ]
    return list(zip(chance.sample(range(-50, 5000), len(texts)), texts, strict=True))


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (ID, text) or (ID, text, language, source) rows."""
    records = [
        (doc_id, text, *(metadata or ("en", "web")), text and len(text) or 0)
        for doc_id, text, *metadata in rows
    ]
    return create_small_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "odd.name"], F.lit("extra"))
    )


def export(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
