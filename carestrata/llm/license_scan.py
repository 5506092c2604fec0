"""Licence detection by sentence matching.

Each text is reduced to a sequence of legal sentence identifiers, which is then matched against ordered
rules (German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", 2010). This distinguishes licences that share most of their sentences, and avoids
mistaking a licence with an inserted clause for the original.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carestrata.llm.blocks import map_texts
from carestrata.llm.license_catalog import LEGAL_WORDS, RULES, SENTENCE_PATTERNS

UNKNOWN = "unknown"

_SENTENCE_END = re.compile(
    r"(?<!\b[vV])(?<!\bInc)(?<!\bLtd)[.!?][\"')\]]*(?=\s|$)|\n[ \t\r#*/;%-]*(?=\n)"
)
_PUNCTUATION = re.compile(r"(?:[^\w+.]|_|(?<!\d)\.|\.(?!\d))+")
_SPDX_TAG = re.compile(
    r"SPDX-License-Identifier:[ \t]*(\(?[\w.+-]*[\w+](?:\)? (?:AND|OR|WITH) \(?[\w.+-]*[\w+])*\)?)"
)
_NEGATION = re.compile(r"\b(?:not|never|no longer|isn t|aren t) (?:\w+ )?$")
_FIRST_WORD = re.compile(r"\w")


@dataclass(frozen=True)
class _Sentence:
    identifier: str
    start: int
    end: int
    details: dict[str, str | None]


def find_licenses(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keyword_pattern: str = LEGAL_WORDS,
) -> DataFrame:
    """Return each row's ``keep`` columns with its ``licenses`` and legal ``sentences``, both in text order.

    Each licence has a ``name`` and the ``start`` and ``end`` offsets of its sentences in code points. ``sentences``
    holds identifiers, with ``unknown`` for legal wording missing from the catalog; such rows should be reviewed.
    Null and empty texts produce empty arrays, long texts are not truncated, duplicate rows and null ids are
    scanned normally, and empty input returns no rows.
    """
    patterns = [
        (identifier, re.compile(rf"\b(?:{pattern})(?![\w.])"))
        for identifier, pattern in sentence_patterns
    ]
    parsed_rules = [(name, sequence.split()) for name, sequence in rules]
    keyword_regex = re.compile(keyword_pattern, re.IGNORECASE)

    def scan_texts(texts: pa.Array) -> tuple[list, list]:
        legal_texts = pc.if_else(
            pc.match_substring_regex(texts, keyword_pattern, ignore_case=True),
            texts,
            "",
        )
        parsed_docs = [
            list(_identify_legal_sentences(text, keyword_regex, patterns))
            for text in legal_texts.to_pylist()
        ]
        return [list(_match_licenses(doc, parsed_rules)) for doc in parsed_docs], [
            [s.identifier for s in doc] for doc in parsed_docs
        ]

    result_schema = "licenses array<struct<name string, start long, end long>>, sentences array<string>"
    return map_texts(docs, scan_texts, result_schema, keep)


def normalize_sentence(sentence: str) -> str:
    """Lowercase a sentence, normalise its spelling, and strip comment markers and punctuation outside numbers."""
    normalized = (
        unicodedata.normalize("NFKC", sentence).lower().replace("licenc", "licens")
    )
    return _PUNCTUATION.sub(" ", normalized).strip()


def _identify_legal_sentences(
    text: str, keyword_regex: re.Pattern, patterns: Sequence[tuple[str, re.Pattern]]
) -> Iterator[_Sentence]:
    ends = [match.end() for match in _SENTENCE_END.finditer(text)]
    for start, end in zip([0, *ends], [*ends, len(text)]):
        if not keyword_regex.search(text, start, end):
            continue
        tags = _SPDX_TAG.finditer(text, start, end)
        sentences = [
            _Sentence("spdx_tag", *tag.span(), {"expression": tag[1]}) for tag in tags
        ]
        start = (
            word.start() if (word := _FIRST_WORD.search(text, start, end)) else start
        )
        matches = _match_sentence_patterns(
            normalize_sentence(text[start:end]), patterns
        )
        sentences += [
            _Sentence(identifier, start, end, details)
            for identifier, details in matches
        ]
        yield from sentences or [_Sentence(UNKNOWN, start, end, {})]


def _match_sentence_patterns(
    sentence: str, patterns: Sequence[tuple[str, re.Pattern]]
) -> list[tuple[str, dict]]:
    """Return the non-overlapping, non-negated pattern matches in a normalised sentence, from left to right."""
    matched_mask = bytearray(len(sentence))
    matches_by_start = {}
    for identifier, pattern in patterns:
        for match in pattern.finditer(sentence):
            start, end = match.span()
            if not any(matched_mask[start:end]) and not _NEGATION.search(
                sentence, max(0, start - 32), start
            ):
                matched_mask[start:end] = b"\1" * (end - start)
                matches_by_start[start] = identifier, match.groupdict()
    return [matches_by_start[start] for start in sorted(matches_by_start)]


def _match_licenses(
    sentences: Sequence[_Sentence], rules: Sequence[tuple[str, list[str]]]
) -> Iterator[tuple[str, int, int]]:
    position = 0
    while position < len(sentences):
        rule_matches = (
            (name, matched)
            for name, steps in rules
            if (matched := _match_rule(steps, sentences, position))
        )
        name, matched = next(rule_matches, (None, []))
        if matched:
            details = {
                key: value
                for sentence in matched
                for key, value in sentence.details.items()
                if value
            }
            yield name.format_map(_get_spdx_name_parts(details)), matched[
                0
            ].start, matched[-1].end
        position += max(len(matched), 1)


def _match_rule(
    steps: Sequence[str], sentences: Sequence[_Sentence], start: int
) -> Sequence[_Sentence]:
    """Return the sentences a rule matches from ``start``, or an empty list if a required one is missing."""
    end = start
    for step in steps:
        if end < len(sentences) and sentences[end].identifier == step.rstrip("?"):
            end += 1
        elif not step.endswith("?"):
            return []
    return sentences[start:end]


def _get_spdx_name_parts(details: dict[str, str]) -> dict[str, str]:
    """Format the captured version and variant as SPDX identifier components."""
    version = details.get("version")
    terms = details.get("terms", "")
    term_patterns = {
        "-NC": r"\bnc|commercial",
        "-ND": r"\bnd|deriv",
        "-SA": r"\bsa|share",
    }
    return details | {
        "version": f"-{float(version)}" if version else "",
        "later": "-or-later" if "later" in details else "-only" if version else "",
        "scope": details.get("scope", "")[:1].upper(),
        "terms": "".join(
            suffix
            for suffix, pattern in term_patterns.items()
            if re.search(pattern, terms)
        ),
    }
