"""Recognise licences sentence by sentence (German, Manabe and Inoue, 2010), in built-in functions.

A text is split into sentences, each is normalised and mapped to the identifiers of the known
licence sentences, and the sequence of those is matched against ordered rules. So a three-clause
BSD text is told from a two-clause one by its sentences, however it is wrapped or commented.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.llm.columns import text_or_empty, with_struct_fields
from tallyhouse.llm.license_rules import (
    CATEGORIES,
    CLAUSES,
    LICENSE_KEYWORDS,
    NEGATION_PATTERN,
    EXPLICIT_GRANT_PATTERN,
    GRANT_PATTERN,
    LICENSE_NAME_PATTERNS,
    RULES,
    LicenseRule,
)
from tallyhouse.operators.joins import any_of

UNKNOWN_SENTENCE = "UNKNOWN"
# Closing punctuation, but not that of "v. 2.0" or "License:"; a line without words; and the start
# and end of a line that labels a licence. Of a run of marks only the last is matched, which keeps
# the search linear.
_SENTENCE_END = (
    r"(?<!\bv)[.!?][\"')]?\s|(?<!licen[cs]e|identifier):\s|\n[^\p{L}\p{N}\n]*+\n"
    r"|\n(?=[^\p{L}\p{N}\n]*+(?:spdx-|licen[cs]e:))"
)
_LABEL_LINE = r"((?:licen[cs]e|identifier): *+[\w(][^\n]*+)"
# The quoted value of a package manifest's licence field, which is read as such a label.
_MANIFEST_FIELD = (
    r"""licen[cs]e(?<![\w-]licen[cs]e)["']? *+[:=] *+["']([^"'\n]++)["']"""
)
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    docs: DataFrame, text: str = "text", rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add what each whole text says about its licence.

    ``license_sentences`` are the identifiers of its licence sentences in order, ``UNKNOWN`` for one
    that grants something not known. ``licenses`` are the distinct licences in order of appearance.
    ``license_category`` is that of the most restrictive; it is ``unknown`` if licence sentences fit
    no rule, and ``none`` without any, as for a null or empty text. "All rights reserved" just
    before a licence is part of its copyright notice. Other columns are kept unless they have one of
    these names. Rows are neither dropped nor merged, and nothing is shuffled.
    """
    strictness = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    strictness_of = map_from_arrays(
        lit(list(strictness)), lit(list(strictness.values()))
    )

    def findings(sentences: Column, licenses: Column) -> Column:
        strictest = array_max(transform(licenses, lambda name: strictness_of[name]))
        category = get(lit(list(CATEGORIES)), strictest)
        otherwise = when(size(sentences) > 0, "unknown").otherwise("none")
        return struct(
            licenses.alias("licenses"),
            coalesce(category, otherwise).alias("license_category"),
            sentences.alias("license_sentences"),
        )

    def of_sentences(sentences: Column) -> Column:
        return _evaluate_once(
            match_rules(sentences, rules),
            lambda licenses: findings(sentences, licenses),
        )

    return with_struct_fields(
        docs, _evaluate_once(classify_sentences(text), of_sentences)
    )


def classify_sentences(text: Column | str) -> Column:
    """The identifiers of the text's licence sentences, in order."""

    def of_lowered(lowered: Column) -> Column:
        labelled = regexp_replace(lowered, _MANIFEST_FIELD, ". license: $1. ")
        sentences = split(regexp_replace(labelled, _LABEL_LINE, "$1. "), _SENTENCE_END)
        normalised = transform(
            F.filter(sentences, _has_license_keyword), _normalize_sentence
        )
        identifiers = flatten(transform(normalised, _classify_sentence))
        return when(_has_license_keyword(lowered), identifiers).otherwise(array())

    return _evaluate_once(lower(text_or_empty(text)), of_lowered)


def match_rules(identifiers: Column, rules: Sequence[LicenseRule] = RULES) -> Column:
    """The distinct licences that the rules find in a sequence of sentence identifiers."""
    known = F.filter(
        identifiers,
        lambda name, at: (name != UNKNOWN_SENTENCE)
        & ~name.eqNullSafe(get(identifiers, at - 1)),
    )
    sequence = concat(lit("<"), array_join(known, "><"), lit(">"))
    patterns = [
        (rule.license, _build_sequence_pattern(f"RESERVED? {rule.sentences}"))
        for rule in rules
    ]
    return array_distinct(_find_matching_pattern_names(sequence, patterns))


def _build_sequence_pattern(sentences: str) -> str:
    def pattern(step: str) -> str:
        either = "|".join(
            f"<{re.escape(name)}>" for name in step.rstrip("?*").split("|")
        )
        # A run is never given back, or a long one would overflow the matcher's stack.
        return f"(?:{either})" + {"?": "?", "*": "*+"}.get(step[-1], "")

    return "".join(map(pattern, sentences.split()))


def _has_license_keyword(text: Column) -> Column:
    return any_of(text.contains(cue) for cue in LICENSE_KEYWORDS)


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _classify_sentence(sentence: Column) -> Column:
    """The known clause that a sentence is, if any, and the licences that it grants by name."""
    clause = _first_match(
        sentence, [(name, rf"\b{words}") for name, words in CLAUSES.items()]
    )
    clauses = F.filter(array(clause), lambda name: name.isNotNull())
    patterns = [(name, pattern) for name, (_, pattern) in LICENSE_NAME_PATTERNS.items()]
    named = _find_matching_pattern_names(
        sentence, patterns, before=r"\b", after="(?![^ ])"
    )
    unknown = when(
        sentence.rlike(EXPLICIT_GRANT_PATTERN), lit([UNKNOWN_SENTENCE])
    ).otherwise(array())
    granted = _evaluate_once(
        concat(clauses, named),
        lambda found: when(size(found) > 0, found).otherwise(unknown),
    )
    is_grant = sentence.rlike(GRANT_PATTERN) & ~sentence.rlike(NEGATION_PATTERN)
    return when(is_grant, granted).otherwise(clauses)


def _find_matching_pattern_names(
    text: Column, patterns: Sequence[tuple[str, str]], before: str = "", after: str = ""
) -> Column:
    """The names of the patterns that match, from the left without overlap, earlier ones first."""
    either = "|".join(pattern for _, pattern in patterns)
    whole = [(name, f"^(?:{pattern})$") for name, pattern in patterns]
    matches = regexp_extract_all(text, lit(f"{before}(?:{either}){after}"), 0)
    return transform(matches, lambda match: _first_match(match, whole))


def _first_match(text: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    return coalesce(*(when(text.rlike(pattern), name) for name, pattern in patterns))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return transform(array(value), use)[0]
