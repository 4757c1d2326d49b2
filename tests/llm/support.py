"""Synthetic documents and plain Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tallymill.llm.tokens import tokenizer_file
from tests import brute_force

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "1234 !!! ...",
    "one",
    "Two WORDS",
    "nul\x00inside and\u00a0no-break\u2028spaces",
    "\ufeffmark first, 😀 emoji, cafe\u0301 and café, İstanbul. 中文没有空格",
    "x" * 50_000,
    "long text " * 60_000,
]
SECRET_ASSIGNMENT_RE = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_keyed_documents(spark, list(enumerate(texts)))


def make_keyed_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' output and temporary columns."""
    temp_columns = (
        "_record",
        "_place",
        "_outside",
        "_pattern",
        "_ends",
        "_host",
        "row",
        "count",
        "key",
    )
    return df.withColumns({name: lit("theirs") for name in (*temp_columns, *names)})


def generate_vocabulary(
    rng: random.Random, size: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(size)]


def generate_text(rng: random.Random, vocabulary: list[str], n_words: int) -> str:
    """Generate text with a Zipf-like word frequency distribution, as in natural language."""
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Randomly replace, delete or insert single words."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def links(sets: list[frozenset], threshold: float) -> set[tuple[int, int]]:
    min_jaccard = Fraction(str(threshold))
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= min_jaccard * (len(left) + len(right) - overlap)
    }


def expected_component_labels(
    sets: list[frozenset], threshold: float
) -> dict[int, int]:
    components = brute_force.components(set(range(len(sets))), links(sets, threshold))
    return {member: min(component) for component in components for member in component}


def token_ids(
    texts: list[str | None], tokenizer_name: str, eos_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def pattern_spans(text):
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in SECRET_ASSIGNMENT_RE.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_recall(results, vectors, query_stride, k):
    """Return recall@k, after asserting that the scores are the exact cosine similarities."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    np.fill_diagonal(cosines, -np.inf)
    assert [row.score for row in results] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in results], abs=1e-12
    )
    queries = range(0, len(vectors), query_stride)
    ground_truth = {
        (query, vec_id)
        for query in queries
        for vec_id in np.argsort(-cosines[query])[:k]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def assert_gapless(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(total <= capacity for total in sequence_lengths.values())
    return sequence_lengths
