"""Naive row-by-row reference implementations of periodic run detection and Merkle trees."""

from collections import defaultdict
from hashlib import sha256
from itertools import groupby


def digest(text):
    return sha256(text.encode()).hexdigest()


def reference_find_runs(words, min_words=24, min_repeats=3):
    """Return (start, length, period) for every periodic run, using brute force over all periods and positions."""
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(lambda a, b: a == b, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                min_period_by_span.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words, runs):
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def plain_leaf(row):
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def _build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each input node's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest("".join(siblings)) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_manifest(rows, fan_out=8):
    """Return (doc_id, leaf, subroot, root, proof) for every row."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"] or 0,
            plain_leaf(row),
        ),
    ):
        rows_by_lang[row["lang"] is not None, (row["lang"] or "").encode()].append(row)
    sorted_groups = [members for _, members in sorted(rows_by_lang.items())]
    subtrees = [
        _build_merkle_tree(list(map(plain_leaf, members)), fan_out)
        for members in sorted_groups
    ]
    root, subroot_proofs = _build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row["doc_id"], plain_leaf(row), subroot, root, leaf_proof + subroot_proof)
        for members, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs, strict=True
        )
        for row, leaf_proof in zip(members, leaf_proofs, strict=True)
    ]


def reference_proof_path(leaf, proof):
    """Return the digests on the path from a leaf to the root, computed from its inclusion proof."""
    path = [leaf]
    for left, right in proof:
        path.append(digest(left + path[-1] + right))
    return path
