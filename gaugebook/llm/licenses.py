"""Licence recognition by sentences and rules (German, Manabe and Inoue, 2010), in one scan.

A text is split into normalised sentences, and each is replaced by the identifiers of the known licence
sentences that it holds. Ordered rules are then matched against that sequence. Everything is a built-in
expression: there is no Python on the executors and no shuffle.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.llm.columns import sanitize_text
from gaugebook.llm.license_catalog import (
    CATEGORIES,
    KEYWORDS,
    HEADER,
    RULES,
    SENTENCE_KEYWORDS,
    SENTENCES,
    Rule,
)
from gaugebook.operators.frames import with_column_no_inline, unique_column_name

# Sentences that are not in the catalog and may stand between two of a rule, such as list numbers.
_MAX_GAP = 3

# After a stop that is not that of "v. 2.0", or at a line without letters or digits.
_SENTENCE_END = r"(?<!\bv)[.!?][\"')]*+\s|\n[^\n\p{L}\p{N}]*+\n"

_NORMALISATION_RULES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def _contains_any(text: Column, cues: tuple[str, ...]) -> Column:
    return reduce(or_, (text.contains(cue) for cue in cues))


def _normalise_sentence(sentence: Column) -> Column:
    """The normal form of a lower-case sentence, or null if it cannot be in the catalog."""
    normal = reduce(
        lambda text, form: F.regexp_replace(text, *form), _NORMALISATION_RULES, sentence
    )
    return F.when(_contains_any(sentence, SENTENCE_KEYWORDS), F.trim(normal))


def _match_sentence_ids(sentence: Column) -> Column:
    """``<identifier>`` for each known sentence that this one holds, or else a question mark."""
    known = (
        F.when(sentence.rlike(rf"\b(?:{text})\b"), f"<{name}>")
        for name, text in SENTENCES.items()
    )
    found = F.when(sentence.isNotNull(), F.concat_ws("", *known))
    return F.coalesce(F.regexp_replace(found, r"\A\z", "?"), F.lit("?"))


def _apply_rule(sequence: Column, rule: Rule) -> Column:
    """Replace each run of identifiers that the rule matches by ``[license]``."""
    header = "".join(f"(?:<{name}>)?" for name in HEADER)
    steps = rf"\?{{0,{_MAX_GAP}}}".join(
        f"<{re.escape(name)}>" for name in rule.sentences
    )
    return F.regexp_replace(sequence, header + steps, f"[{rule.license}]")


def _resolve_category(licenses: Column, sentences: Column) -> Column:
    def among(category: str) -> Column:
        members = sorted({rule.license for rule in RULES if rule.category == category})
        return F.when(F.arrays_overlap(licenses, F.lit(members)), category)

    unmatched = F.when(F.size(F.array_remove(sentences, "copyright")) > 0, "unknown")
    return F.coalesce(*map(among, CATEGORIES), unmatched, F.lit("none"))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, ``license_sentences`` and ``license_category`` for each whole text.

    ``licenses`` names each licence once, in order of appearance, and ``license_sentences`` is the
    evidence: the identifiers of all recognised sentences. The category is that of the most
    restrictive licence. It is ``unknown`` for licence wording that completes no rule, and ``none``
    without any, as in a null or empty text. Case, punctuation, comment signs and line wrapping do
    not matter.
    """
    lowered = unique_column_name(docs, "lowered")
    sequence = unique_column_name(docs, "sequence")
    sentences = F.transform(F.split(lowered, _SENTENCE_END), _normalise_sentence)
    identifiers = F.array_join(F.transform(sentences, _match_sentence_ids), "")
    rows = with_column_no_inline(docs, lowered, F.lower(sanitize_text(text)))
    rows = with_column_no_inline(
        rows,
        sequence,
        F.when(_contains_any(F.col(lowered), KEYWORDS), identifiers).otherwise(""),
    )

    matched = F.when(
        F.col(sequence).contains("<"), reduce(_apply_rule, RULES, F.col(sequence))
    ).otherwise("")
    licenses = F.array_distinct(F.regexp_extract_all(matched, F.lit(r"\[(.+?)\]")))
    return (
        with_column_no_inline(rows, "licenses", licenses)
        .withColumn(
            "license_sentences", F.regexp_extract_all(sequence, F.lit("<(.+?)>"))
        )
        .withColumn(
            "license_category",
            _resolve_category(F.col("licenses"), F.col("license_sentences")),
        )
        .drop(lowered, sequence)
    )
