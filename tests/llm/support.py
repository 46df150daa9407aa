"""Synthetic test data and reference implementations of the operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable

import sentencepiece

from cohortwise.llm.piece_model import DEFAULT_MODEL
from cohortwise.operators.frames import create_local_table

# Synthetic test data: blank strings, multi-byte and control characters, and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  Two  spaces\tand\r\nbreaks ",
    "ÉCOLE École école",
    "no break em\x1cseparator\x85next",
    "日本語のテキスト 🙂🙂 𝔘𝔫𝔦",
    "nul\x00inside �",
    "<s> </s> <unk> <0x41>",
    "▁marked ▁▁ text▁",
    "1234567890 !!! ...",
]


def table(spark, rows, schema="doc_id bigint, text string", partitions=3):
    return create_local_table(spark, rows, schema).repartition(partitions)


def make_random_words(n: int, seed: int, vocabulary: int = 10**9) -> list[str]:
    randrange = random.Random(seed).randrange
    return [f"w{randrange(vocabulary)}" for _ in range(n)]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def load_reference_tokenizer() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_adversarial_texts(pieces: list[str], n: int) -> list[str]:
    """Generate texts that break greedy matching: concatenated pieces, small alphabets, repeats and long words."""
    rng = random.Random(7)
    concatenated = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(n)]
    alphabets = ["ab ", "ein", " \n", "=-_", "aeiou", "th e", ".*/\r"]
    low_entropy = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60)))
        for _ in range(n)
    ]
    runs = [
        unit * length + suffix
        for unit in (" ", "a", "-", "ab")
        for length in range(1, 70)
        for suffix in ("", "x")
    ]
    long_texts = [
        " " * 20_001 + "x",
        "a" * 30_000,
        "abc" * 5000,
        "=" * 3001,
        "".join(rng.choices("etaoinshr", k=20_000)),
    ]
    return [*concatenated, *low_entropy, *runs, *long_texts]


def reference_periodic_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run, trying every period in ascending order."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "=" if word == shifted else " "
            for word, shifted in zip(words, words[period:])
        )
        for match in re.finditer("=+", match_mask):
            if (length := len(match[0]) + period) >= max(
                min_words, min_repeats * period
            ):
                periods.setdefault((match.start(), length), period)
    return sorted(
        ((start, length, period) for (start, length), period in periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapse_runs(
    words: list[str], runs: Iterable[tuple[int, int, int]]
) -> str:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return each node's conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens and terminal IDs."""
    ids_by_prefix: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    rows = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        n_leaves = sum(not n_children[prefix] for prefix in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(words_of(prefix[-1][1]))
            for prefix in subtree
            if prefix
        )
        terminal_ids = [
            conv_id for conv_id in conv_ids if len(conversations[conv_id]) == len(node)
        ]
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                n_children[node],
                n_leaves,
                saved_tokens,
                terminal_ids,
            )
        )
    return sorted(rows)
