"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "po", "li"],
    "bb": ["zö", "brü", "ax", "gé", "vyn", "qç", "dje", "wo"],
    "cc": ["да", "ло", "ми", "щу", "жен", "ся", "бы", "ке"],
}

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "text_id",
    "found",
    "cell",
    "draw",
    "copies",
    "lane",
    "label",
    "a.b",
)


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def brute_force_jaccard_pairs(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[list[set], list[tuple[int, int]]]:
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold, comparing all pairs."""
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    pairs = [
        (a, b)
        for b in range(len(rows))
        for a in range(b)
        if shingle_sets[a] and shingle_sets[b]
    ]
    return shingle_sets, [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        if (old_label := labels[b]) != (new_label := labels[a]):
            labels = [new_label if label == old_label else label for label in labels]
    return labels
