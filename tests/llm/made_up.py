"""Synthetic data generators and reference implementations for the corpus operator tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pytest

DOCS_SCHEMA = "doc_id bigint, text string"
# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu na".split(),
    "bb": "sch ber ung ein ach zu ver lich ö ß".split(),
    "cc": "ción os ado que lla rra ñe bo do ía".split(),
}


def prose(rng: random.Random, words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def junk(rng: random.Random, words: int, lang: str = "aa") -> str:
    """Generate low-quality text: all caps with exclamation marks, a navigation menu, or one repeated word."""
    clean_words = prose(rng, words, lang).split()
    return rng.choice(
        [
            "!! ".join(clean_words).upper(),
            " | ".join(clean_words),
            " ".join(clean_words[:1] * words),
        ]
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_tokenizer_path(filename: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"]) / filename
