"""Sentence-based license detection, following German, Manabe and Inoue (ASE 2010).

Each legal sentence is normalised and mapped to the identifier of a known sentence. Ordered rules
then match sequences of identifiers. The scan is one projection of built-in functions and needs no
shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import license_terms as terms
from wardbook.llm.columns import let, sanitized_text, with_struct_fields

UNKNOWN = "UNKNOWN"

_COMMENT_MARKS = r"[^\w\n]{0,20}"
# Notices are often line-wrapped, so a single line break ends a sentence only after a tag or a
# license name, or before a common opening phrase.
_SENTENCE_END = "|".join(
    [
        r"[.!?]\s++(?!\d\.\d)",
        r":(?<!Identifier:|Licen[sc]e:)\s",
        rf"\n{_COMMENT_MARKS}\n",
        r"\n(?<=(Identifier|Licen[sc]e):[^\n]{2,80}\n)",
        r"\n(?<=(Licen[sc]e|\d\.\d)\r?\n)(?=\p{Lu}\p{Ll})(?!Version|International|Licen)",
        rf"\n(?={_COMMENT_MARKS}(Copyright|SPDX|Licen[sc]e[d:]|Released|All rights|This |Permis))",
    ]
)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add `license_sentences`, `licenses` and `license_class` columns to each document.

    `license_sentences` holds an identifier for each legal sentence, in order. Unrecognised
    sentences, including grants with an extra condition, are `UNKNOWN`. They interrupt a rule's
    sequence, so a license with an added clause is not mistaken for the standard one.

    `licenses` lists the distinct licenses in order of appearance. `license_class` is the most
    restrictive of their classes, `unknown` if the legal sentences match no rule, or `none` if there
    are no legal sentences, as in a null or empty text. Each row is scanned independently and in
    full.
    """

    def build_result(identifiers: Column) -> Column:
        fallback = F.when(F.size(identifiers) > 0, "unknown").otherwise("none")
        return let(
            _match_licenses(identifiers),
            lambda licenses: F.struct(
                identifiers.alias("license_sentences"),
                licenses.alias("licenses"),
                F.coalesce(_get_strictest_class(licenses), fallback).alias(
                    "license_class"
                ),
            ),
        )

    return with_struct_fields(
        documents,
        let(let(sanitized_text(), _extract_sentence_identifiers), build_result),
    )


def _extract_sentence_identifiers(text: Column) -> Column:
    sentences = F.when(_has_legal_terms(text), F.split(text, _SENTENCE_END)).otherwise(
        F.array()
    )
    return F.array_compact(
        F.transform(F.filter(sentences, _has_legal_terms), _classify_sentence)
    )


def _has_legal_terms(text: Column) -> Column:
    return _has_stems(text, terms.LEGAL_STEMS + terms.EVERYDAY_STEMS)


def _has_stems(text: Column, stem_groups: tuple[str, ...]) -> Column:
    def matches_any_group(lower_text: Column) -> Column:
        return reduce(
            or_,
            [
                reduce(and_, map(lower_text.contains, stems.split()))
                for stems in stem_groups
            ],
        )

    return let(F.lower(text), matches_any_group)


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later")
    normalised = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    for pattern, replacement in terms.EQUIVALENT_PHRASES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return normalised


def _classify_sentence(sentence: Column) -> Column:
    def find_first_match(normalised: Column) -> Column:
        patterns = {**terms.SENTENCE_PATTERNS, UNKNOWN: terms.LEGAL_WORDING}
        matches = {
            name: normalised.rlike(pattern) for name, pattern in patterns.items()
        }
        # Normalisation rewrites common phrases to "licensed under", so that phrase alone is not
        # evidence of a license.
        has_license_name = normalised.rlike(terms.KNOWN_NAME_PATTERN) | sentence.rlike(
            terms.PROPER_NAME_PATTERN
        )
        for name in ("DENIAL", UNKNOWN):
            matches[name] &= _has_stems(sentence, terms.LEGAL_STEMS) | has_license_name
        return F.coalesce(
            *[F.when(is_match, name) for name, is_match in matches.items()]
        )

    return let(_normalise_sentence(sentence), find_first_match)


def _match_licenses(identifiers: Column) -> Column:
    """Return the licenses found by rewriting each rule's `[identifier]` sequence to `<license>`."""
    sequence = F.concat(F.lit("["), F.array_join(identifiers, "]["), F.lit("]"))
    for rule in terms.RULES:
        rule_sequence = "".join(f"[{sentence}]" for sentence in rule.sentences.split())
        sequence = F.replace(sequence, F.lit(rule_sequence), F.lit(f"<{rule.license}>"))
    has_rights_reserved = F.array_contains(
        identifiers, terms.ALL_RIGHTS_RESERVED_RULE.sentences
    )
    return let(
        F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>"))),
        lambda licenses: F.when(
            has_rights_reserved & (F.size(licenses) == 0),
            F.array(F.lit(terms.ALL_RIGHTS_RESERVED_RULE.license)),
        ).otherwise(licenses),
    )


def _get_strictest_class(licenses: Column) -> Column:
    rules = (*terms.RULES, terms.ALL_RIGHTS_RESERVED_RULE)
    licenses_by_class = {
        name: [rule.license for rule in rules if rule.license_class == name]
        for name in reversed(terms.CLASSES)
    }
    return F.coalesce(
        *[
            F.when(F.arrays_overlap(licenses, F.lit(members)), name)
            for name, members in licenses_by_class.items()
        ]
    )
