"""Shuffle-free licence detection using sentence rules (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Those containing a legal keyword are normalised and mapped to the
identifiers of known licence sentences. Rules then map identifier sequences to licences in priority
order, so that, for example, a three-clause BSD notice does not also match its two-clause prefix.
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.license_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    NEGATION_MARKER,
    LEGAL_STEMS,
    LINKING_WORDS,
    LICENSE_MENTION_PATTERN,
    NEXT_HOLDER,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from branchwise.llm.workers import select_id_and_text

_LEGAL_PATTERN = f"(?i){'|'.join(LEGAL_STEMS)}"
_RELEVANT_PATTERN = (
    _LEGAL_PATTERN + "|" + LICENSE_MENTION_PATTERN.replace(" ", r"(?:\W++)")
)
# Every match of ``_RELEVANT_PATTERN`` starts with one of these literal prefixes.
_KEYWORDS = [
    re.split(r"[ \\\[]", pattern)[0] for pattern in (*LEGAL_STEMS, *LINKING_WORDS)
]
# A sentence ends at terminal punctuation (except in "v. 2"), at a line with no words, or before a
# copyright line or licence field. Other single line breaks are treated as line wrapping.
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b[vV]\.)[\"')]?\s+|\n[ \t\r*#/;-]*+"
    r"(?:\n|(?=Copyright\b|©|\([cC]\) ?\d{4}|(?i:licen[cs]es?) ?:))"
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licence notices in each full text, returning one row per input row regardless of id.

    * ``sentences``: the identifiers of the legal sentences, in order. ``Unknown`` marks one that
      matches no pattern, and ``Denial`` a clause stating what the text is *not* licensed under.
    * ``licenses``: the distinct licences matched by the rules, in order of appearance.
    * ``category``: the most restrictive category among those licences. If no licence matches, it
      is ``unknown`` when there are legal sentences, which need manual review, and otherwise
      ``none``, including for null or empty texts.

    Duplicate rows are preserved, empty input gives an empty result, and other columns are ignored.
    """
    relevant = F.filter(F.split("text", SENTENCE_END_PATTERN), _is_relevant)
    normalised = F.transform(
        relevant,
        lambda x: F.struct(
            _normalise_sentence(x).alias("words"),
            x.rlike(_LEGAL_PATTERN).alias("is_legal"),
        ),
    )
    identifiers = F.transform(
        normalised,
        lambda x: _match_identifiers(x["words"], x["is_legal"], sentence_patterns),
    )
    sentences_df = select_id_and_text(docs).select(
        "doc_id", F.flatten(identifiers).alias("sentences")
    )
    licenses_df = sentences_df.withColumn(
        "licenses", _match_licenses(F.col("sentences"), rules)
    )

    def match_category(category: str) -> Column:
        names = sorted({rule.license for rule in rules if rule.category == category})
        return F.when(
            F.arrays_overlap("licenses", F.lit(names).cast("array<string>")), category
        )

    default_category = F.when(F.size("sentences") > 0, "unknown").otherwise("none")
    return licenses_df.withColumn(
        "category", F.coalesce(*map(match_category, CATEGORIES), default_category)
    )


def _is_relevant(sentence: Column) -> Column:
    """Check for licence wording. A keyword prefilter skips the slow regex for most sentences."""

    def has_keyword(lowercased: Column) -> Column:
        return reduce(operator.or_, map(lowercased.contains, _KEYWORDS))

    # Wrap the sentence in an array so it is lowercased once rather than once per keyword.
    return F.exists(F.array(F.lower(sentence)), has_keyword) & sentence.rlike(
        _RELEVANT_PATTERN
    )


def _normalise_sentence(sentence: Column) -> Column:
    us_spelling = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    expanded = F.regexp_replace(
        F.replace(us_spelling, F.lit("©"), F.lit(" c ")), r"(?<=\d)\+", " or later"
    )
    words = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, NEGATION_PATTERN, NEGATION_MARKER)


def _match_identifiers(
    sentence: Column, is_legal: Column, patterns: Mapping[str, str]
) -> Column:
    """Return all matching identifiers in order, as unpunctuated lines merge into one sentence."""
    matches = (
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    )
    identifiers = F.sort_array(
        F.filter(F.array(*matches), lambda match: match["at"] > 0)
    )["name"]
    return F.filter(
        F.array_append(identifiers, "Unknown"),
        lambda name, index: (name != "Unknown") | ((index == 0) & is_legal),
    )


def _match_licenses(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Find licences by encoding identifiers as ``<A><B>`` and rewriting matches to ``[licence]``."""

    def build_pattern(sequence: str) -> str:
        return "".join(
            f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
            for name in sequence.split()
        )

    holders_pattern = f"{build_pattern(PREAMBLE)}(?:{build_pattern(NEXT_HOLDER)})++"
    rewrites = [[holders_pattern, "".join(f"<{name}>" for name in PREAMBLE.split())]]
    rewrites += [
        [
            f"(?:{build_pattern(PREAMBLE)})?{build_pattern(rule.sentences)}",
            f"[{rule.license}]",
        ]
        for rule in rules
    ]
    encoded = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    rewritten = F.aggregate(
        F.lit(rewrites),
        encoded,
        lambda text, rule: F.regexp_replace(text, rule[0], rule[1]),
    )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]")))
    return F.when(F.size(identifiers) > 0, licenses).otherwise(identifiers)
