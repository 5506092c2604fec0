"""Secret detection using a keyword prefilter, anchored regex matching and checksum validation.

A single Aho-Corasick pass finds the keywords of all rules, so adding rules does not add passes. Regexes
never search the full text; each is only tried at the offsets where one of its keywords starts.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from carestrata.llm import checksums
from carestrata.llm.blocks import map_texts

_MIN_HEX_LENGTH = 24
_HEX_TO_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
# Sentinel keyword that matches the start of any long run of lowercase hex digits.
HEX_RUN = ""


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ASCII ``keywords`` (case-insensitive). The secret is the
    ``value`` group if present, otherwise the full match. It needs at least ``shortest`` characters and must pass ``check``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    shortest: int = 1
    check: Callable[[str], bool] | None = None


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        shortest=6,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", shortest=20),
    Rule("hex", (HEX_RUN,), r"[0-9a-f]+", shortest=_MIN_HEX_LENGTH),
)
# Published token formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,251}\b",
        check=checksums.has_crc32_suffix,
    ),
    Rule(
        "npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", check=checksums.has_crc32_suffix
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        r"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}\b",
        check=checksums.is_bech32,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        r"\b[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}\b",
        check=checksums.is_base58check,
    ),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}\.[\w-]+\.[\w-]{16,}",
        check=checksums.has_signing_header,
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{64,}-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each row's ``secrets``, sorted by start offset and then by rule order.

    Each secret has a ``kind``, the match's ``start`` and exclusive ``end``, and the credential's ``value_start``.
    Offsets are in code points, and ``verified`` is true if the secret passed its rule's check.
    Matches of one kind are leftmost and non-overlapping, counting matches that later fail validation; different
    kinds may overlap. Null and empty texts have no secrets, and long texts are not truncated. Duplicate rows
    and rows with null ids are scanned normally, and empty input returns no rows.
    """

    def scan(texts: pa.Array) -> list[list]:
        scanner = _Scanner(rules)
        return [[scanner.secrets(text) for text in texts.to_pylist()]]

    schema = "secrets array<struct<kind string, start long, end long, value_start long, verified boolean>>"
    return map_texts(docs, scan, schema, keep)


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword: dict[str, list[int]] = {}
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword.setdefault(keyword.lower(), []).append(rule_index)
        self.hex_rules = rules_by_keyword.pop(HEX_RUN, [])
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_indices))
        self.automaton.make_automaton()

    def secrets(self, text: str) -> list[tuple]:
        findings = []
        resume_at = [0] * len(self.rules)
        for start, rule_index in sorted(self._hits(text)):
            if start < resume_at[rule_index] or not (
                match := self.patterns[rule_index].match(text, start)
            ):
                continue
            resume_at[rule_index] = match.end()
            rule = self.rules[rule_index]
            group = match.re.groupindex.get("value", 0)
            if len(match[group]) >= rule.shortest and (
                rule.check is None or rule.check(match[group])
            ):
                findings.append(
                    (
                        rule.kind,
                        start,
                        match.end(),
                        match.start(group),
                        rule.check is not None,
                    )
                )
        return findings

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        # Encode one byte per code point so that byte offsets equal text offsets.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self.automaton):
            for last_index, (length, rule_indices) in self.automaton.iter(
                ascii_bytes.lower().decode()
            ):
                yield from (
                    (last_index + 1 - length, rule_index) for rule_index in rule_indices
                )
        # Hex runs have no fixed keyword, so map every hex digit to "0" and search for a run of zeros.
        normalized = ascii_bytes.translate(_HEX_TO_ZERO)
        zero_run = b"0" * _MIN_HEX_LENGTH
        start = normalized.find(zero_run)
        while start >= 0:
            yield from ((start, rule_index) for rule_index in self.hex_rules)
            start = normalized.find(zero_run, start + len(zero_run))
