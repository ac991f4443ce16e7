"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pulsefold.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no break here",
    "\x00 nul",
    "日本語 🙂 ▁ text",
    "a" * 700,
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate text from random pseudo-words and the language's stop words, with punctuation and line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        pseudo_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else pseudo_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(words).rstrip()


def with_ids(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    """Return ``(doc_id, text)`` rows with sequential IDs."""
    return list(enumerate(texts, start_id))


def documents(spark, rows: Sequence[tuple], lang: str | None = "en") -> DataFrame:
    """Build a documents DataFrame with three partitions from ``(doc_id, text)`` rows."""
    records = [
        (doc_id, text, lang, None, None if text is None else len(text))
        for doc_id, text in rows
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.withColumns({name: lit("theirs") for name in names})


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
