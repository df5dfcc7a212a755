"""Synthetic test documents, and reference implementations of tokenization and case folding."""

import random
import re
import string

DOCUMENT_SCHEMA = "doc_id long, text string"

# All synthetic: none of this is real user text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Ünï çödé 字 😀 \x00 \u00a0 \u2028 ▁ ǅ İ",
    "...!!! ### |",
    "x" * 30_000,
    "again and " * 3_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(rng, n_words):
    """Generate sentences of synthetic words, in which shorter words recur more often."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in tokens)


def apply_random_edits(rng, text, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens) or 1)
        tokens[index : index + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(tokens)


def make_edge_case_documents():
    """Return rows with edge-case texts, null ids, a duplicate row, one id with two texts, and min/max ids."""
    rng = random.Random(0)
    duplicate_text = generate_prose(rng, 60)
    other_text = generate_prose(rng, 60)
    return [
        *enumerate(EDGE_CASE_TEXTS, 9_000),
        *enumerate(EDGE_CASE_TEXTS, 9_100),
        (9_200, duplicate_text),
        (9_200, duplicate_text),
        (9_200, other_text),
        (None, duplicate_text),
        (None, None),
        (-(2**63), other_text),
        (2**63 - 1, other_text),
    ]
