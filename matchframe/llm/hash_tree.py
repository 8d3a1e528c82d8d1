"""A task-local block of a persistent Merkle tree. Nodes are immutable, so versions can share them."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

# One Merkle proof step: the concatenated digests of a node's left siblings, and those of its right siblings.
Step = tuple[str, str]


class Node(NamedTuple):
    """A lowercase hexadecimal SHA-256 ``digest`` and, if available, the ``children`` it was computed from."""

    digest: str
    children: tuple["Node", ...] = ()


def parent_of(children: tuple[Node, ...]) -> Node:
    """Create a parent node by hashing the concatenated digests of ``children``."""
    return Node(
        sha256("".join([child.digest for child in children]).encode()).hexdigest(),
        children,
    )


def build(digests: Sequence[str], fan_out: int, height: int) -> Node:
    """Build ``height`` levels over ``digests`` and return the root. A single trailing node still gets a parent."""
    nodes = list(map(Node, digests))
    for _ in range(height):
        nodes = list(map(parent_of, batched(nodes, fan_out)))
    (root,) = nodes
    return root


def graft_subtree(subtree: Node, proof: Sequence[Step]) -> Node:
    """Rebuild the full tree's root from a subtree and its proof, with sibling subtrees pruned to their digests."""
    for left, right in proof:
        subtree = parent_of((Node(left), subtree, Node(right)))
    return subtree


def iter_leaf_paths(
    node: Node, path: tuple[int, ...], proof: tuple[Step, ...]
) -> Iterator[tuple[tuple[int, ...], tuple[Step, ...]]]:
    """Yield the root-to-leaf child indices and the leaf-to-root proof for each leaf under ``node``."""
    if not node.children:
        yield path, proof
    digests = [child.digest for child in node.children]
    for index, child in enumerate(node.children):
        step = "".join(digests[:index]), "".join(digests[index + 1 :])
        yield from iter_leaf_paths(child, (*path, index), (step, *proof))


def grafted_route(proof: Sequence[Step]) -> tuple[int, ...]:
    """Return the path from the :func:`graft_subtree` root to the subtree, which always follows the middle child."""
    return (1,) * len(proof)


def replace_leaf(node: Node, path: Sequence[int], digest: str) -> list[Node]:
    """Replace the leaf at ``path`` by path copying, and return the new nodes from leaf to root.

    All other nodes are shared with the previous version, which is left unchanged.
    """
    if not path:
        return [Node(digest)]
    index = path[0]
    new_nodes = replace_leaf(node.children[index], path[1:], digest)
    new_nodes.append(
        parent_of((*node.children[:index], new_nodes[-1], *node.children[index + 1 :]))
    )
    return new_nodes
