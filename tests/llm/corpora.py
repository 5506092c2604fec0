"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import math
import random
import re
import string
import struct
from collections.abc import Iterable, Sequence
from itertools import combinations, count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from carestrata.llm.piece_encoding import PieceModel
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names of the operators' output and intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *"score digest key row kept keep_id group_size count ids size node tokens token block epoch weight".split(),
    *"length prefix claim origin draw quota stop vector cell rank n_tokens n_words n_shingles component_id".split(),
    *"held_out toxic is_toxic secrets licenses sentences passages concerned text_sha256 column_0 _word _salt".split(),
    *"position odd.name".split(),
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = (rng.choice("bdklmnrst") + rng.choice("aeioué") for _ in count())
    return " ".join(
        "".join(islice(syllables, rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty, blank and long texts, ties, and duplicate rows and ids."""
    long_text = prose("long", 60_000)
    duplicate_text = prose("copied", 40)
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "One",
        "oNE",
        "É é 𝔓\0 ▁x  y ",
        "z" * 20_000,
        duplicate_text,
        duplicate_text,
    ]
    texts += [long_text, long_text + " end", apply_random_edits(duplicate_text, 0, 1)]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts, -2)
    ]
    return [
        *rows,
        *[(50, "a row that is there twice", "en", "s0", 25)] * 2,
        (51, "one id", "en", None, None),
        (51, "with two texts", None, None, -1),
        (None, duplicate_text, "en", "s1", 0),
        (None, "a text that has no id", "en", "s1", 0),
        (None, None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3, "doc_id")


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def collect_in_id_order(df: DataFrame, column: str) -> list:
    return df.toArrow().sort_by("doc_id")[column].to_pylist()


def make_unigram_model(piece_probs: dict[str, float]) -> PieceModel:
    """Build a SentencePiece unigram model by serializing the given pieces as a protobuf message."""

    def encode_first_field(payload: bytes) -> bytes:
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_piece(text: str, prob: float, piece_type: int) -> bytes:
        return encode_first_field(
            encode_first_field(text.encode())
            + struct.pack("<BfBB", 0x15, math.log(prob), 0x18, piece_type)
        )

    normal_type, unknown_type = 1, 2
    return PieceModel(
        encode_piece("<unk>", 1, unknown_type)
        + b"".join(encode_piece(*item, normal_type) for item in piece_probs.items())
    )


def reference_split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = reference_split_words(text)
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def plain_links(
    texts: Sequence[str | None], threshold_pct: int = 75, width: int = 5
) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text, width) for text in texts]
    pair_sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a]) + len(shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return {
        (a, b): overlap / (total - overlap)
        for a, b, overlap, total in pair_sizes
        if overlap and 100 * overlap >= threshold_pct * (total - overlap)
    }


def plain_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
