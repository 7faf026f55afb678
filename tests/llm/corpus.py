"""Helpers for building small test corpora. All text is synthetic, including the corrupted samples."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ta ri mo ne lu ka so vi den par mel tor sch é ña ü".split()
_COMMON_WORDS = "the of and a to in is".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 12 o'clock,  I'll go.\r\n\r\n  Indented ... text!  ",
    "naïve café\u00a0no\u2003break \u0085 é é\u3000 日本語のテキスト 🙂🙂 e\u0301 \u0301 ΟΔΟΣ İ",
    "spelled out: <|endoftext|> <|startoftext|>",
    "nul \x00 and \x1c separators \x1f \ufffd",
    "x" * 5_000,
]


def prose(seed: int, num_words: int = 200) -> str:
    """Generate random sentences and paragraphs totaling exactly ``num_words`` words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def junk(seed: int, num_words: int = 200) -> str:
    """Generate low-quality text by corrupting prose in one of three ways, selected by ``seed``."""
    words = prose(seed, num_words).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(dict.fromkeys(words)),
    ][seed % 3]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None, sources=None
) -> DataFrame:
    """Create a multi-partition documents DataFrame, by default with IDs from 0 and a single source."""
    texts = list(texts)
    entries = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        sources or ["site"] * len(texts),
    )
    rows = [
        (doc_id, text, None, source, text and len(text) or None)
        for doc_id, text, source in entries
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns that collide with internal names and ``output_cols``, plus one that needs quoting."""
    names = [
        "key",
        "id",
        "node",
        "row",
        "line",
        "position",
        "_computed",
        "_key",
        "_lines",
        "_piece",
        "a.b`c",
    ]
    return df.withColumns(dict.fromkeys([*names, *output_cols], F.lit("extra")))


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
