"""Prose that is made up for the tests, and brute-force components."""

import random

SYLLABLES = "ba be ko lu mi nä or pe qui ra sé ta un vo wi xe yo zu".split()


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with tokens unique to the seed and position."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def reference_connected_components(node_ids, edges) -> dict:
    """Map each node ID to the smallest ID in its connected component."""
    roots = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
