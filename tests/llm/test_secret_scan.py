"""Secret detection tests. All credentials are fake and grant no access."""

import base64
import hashlib
import random
import re
import string
import zlib

from carestrata.llm import checksums
from carestrata.llm.queries import secret_findings
from carestrata.llm.secret_scan import GENERIC_RULES, Rule, find_secrets
from carestrata.llm.tables import read_table
from tests.llm.corpora import collect_in_id_order, numbered
from tests.support import to_multiset, to_tuples

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def spans(secrets):
    return [(secret["kind"], secret["start"], secret["end"]) for secret in secrets]


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(length))
    )


def test_anchored_matching_equals_full_regex_scan(spark):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "ſecret",
        "toKen",
        "İ",
        "𝔓",
        "=",
        ":",
        '"',
    ]
    parts += [
        " ",
        "\n",
        "AKIA",
        "akia",
        "ABCDEFGH",
        "0123456789ab",
        "abc",
        "x",
        "=",
        " = '",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]
    actual = collect_in_id_order(
        find_secrets(numbered(spark, texts), GENERIC_RULES), "secrets"
    )
    assert [spans(secrets) for secrets in actual] == [
        plain_spans(text) for text in texts
    ]
    assert {
        kind for text in texts for kind, *_ in plain_spans(text)
    } == REFERENCE_PATTERNS.keys()


def test_token_detection_requires_valid_checksum(spark):
    body = "madeUpForTheTest" + "Z" * 14
    checksum = encode_base_n(
        zlib.crc32(body.encode()),
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        6,
    )
    payload = bytes.fromhex("0488ade4") + bytes(42) + b"made up for the test".ljust(32)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    base58 = re.sub(
        "[0OIl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
    )
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    tokens = {
        "github": f"ghp_{body}{checksum}",
        "npm": f"npm_{body}{checksum}",
        "wallet": encode_base_n(
            int.from_bytes(payload_with_checksum, "big"), base58, 111
        ),
        "jwt": f"{header}.e30.{body}",
    }
    corrupted_tokens = [token[:8] + "Q" + token[9:] for token in tokens.values()]
    actual = collect_in_id_order(
        find_secrets(
            numbered(spark, [f"é {t} ." for t in [*tokens.values(), *corrupted_tokens]])
        ),
        "secrets",
    )
    assert [spans(secrets) for secrets in actual] == [
        [(kind, 2, 2 + len(t))] for kind, t in tokens.items()
    ] + [[]] * 4
    assert all(secrets[0]["verified"] for secrets in actual[:4])


def test_bech32_accepts_spec_vectors_and_rejects_bad_checksum():
    assert checksums.is_bech32("A12UEL5L") and checksums.is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not checksums.is_bech32("A12UEL5M")


def test_private_key_and_custom_rule_match_at_end_of_long_text(spark):
    label = "RSA PRIVATE KEY"
    pem_block = f"-----BEGIN {label}-----\n{'MADEUP' * 20}\n-----END {label}-----"
    filler = "token " * 200_000
    docs = numbered(spark, [f"{filler}{pem_block} PIN 1234"])
    assert spans(collect_in_id_order(find_secrets(docs), "secrets")[0]) == [
        ("private_key", len(filler), len(filler + pem_block))
    ]
    (pin,) = collect_in_id_order(
        find_secrets(docs, [Rule("pin", ("PIN",), r"PIN (?P<value>\d+)", 4)]), "secrets"
    )[0]
    assert pin["end"] - pin["value_start"] == 4


def test_returns_one_row_per_edge_case_row(odd_docs, odd_rows):
    rows = to_tuples(find_secrets(odd_docs, keep=["doc_id", "secrets", "odd.name"]))
    assert to_multiset(
        (doc_id, extra, len(secrets)) for doc_id, extra, secrets in rows
    ) == to_multiset((row[0], "extra", 0) for row in odd_rows)


def test_sample_document_findings_match_reference(spark, medium_dir):
    def build_expected_row(doc_id, text):
        expected_spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        counts = [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    expected = [
        build_expected_row(*row[:2])
        for row in to_tuples(read_table(spark, medium_dir, "documents"))
    ]
    assert to_multiset(secret_findings(spark, medium_dir)) == to_multiset(
        expected
    ) and any(row[1] for row in expected)
