"""Synthetic test data and pure-Python reference implementations of the operators."""

import hashlib
import random
import re
from fractions import Fraction
from itertools import batched, combinations
from string import ascii_lowercase

from hypothesis import strategies as st

# Text fragments most likely to expose bugs in pre-tokenization, token merging and decoding.
TRICKY_PIECES = [
    *"a aa s e l d ' 's 're 'll the ing A 0 00 1 ² . ... = - _ <| <s> <|endoftext|>".split(),
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\u2581",
        "\ufffd",
    ],
    *["é", "e\u0301", "飞机", "😀", "\U0001fae0"],
]
tricky_texts = (
    st.lists(st.sampled_from(TRICKY_PIECES), max_size=16).map("".join) | st.text()
)
LONG_TEXTS = [
    "a" * 5001,
    " " * 3000 + "x",
    "=" * 2000,
    "".join(random.Random(0).choices("abcdehinort", k=20_000)),
    "many short words, " * 20_000,
]


def generate_random_words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(5, 9))) for _ in range(count)
    ]


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(ids, edges) -> dict:
    """Map each node ID to the smallest ID in its component and the node's degree."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return {node: (roots[node], len(adjacent)) for node, adjacent in neighbours.items()}


def jaccard_by_brute_force(texts: dict, width: int, threshold: float) -> list[tuple]:
    shingles = {key: shingle_set(t, width) for key, t in texts.items()}
    cutoff = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= cutoff * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (key, len(shingles[key]), *group)
        for key, group in find_connected_components(shingles, edges).items()
    ]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the Merkle root and each leaf's proof as bottom-up (left, right) sibling hashes."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf in range(len(proofs)):
            parent, pos = divmod(leaf // leaves_per_node, arity)
            proofs[leaf].append(
                ("".join(groups[parent][:pos]), "".join(groups[parent][pos + 1 :]))
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def build_expected_manifest(rows: list[tuple], arity: int) -> dict:
    """Map each ID to its leaf hash, subtree root, root and proof, given (id, source, ...) rows."""
    sources = sorted(
        {row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    groups = [sorted(row for row in rows if row[1] == source) for source in sources]
    trees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return {
        row[0]: (leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    }
