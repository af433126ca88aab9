"""Deep-shallow ordering of byte strings with long common beginnings."""

from __future__ import annotations

import numpy as np

CHARACTER = 8  # bytes that one sorting step compares
SHALLOW = 2  # steps before the rest is left to tries


def order_suffixes(groups: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The order of ``suffixes`` (one row of bytes each, padded alike) within their groups.

    Multikey sorting takes the strings apart by their first characters, of
    eight bytes each, and only ties go on to the next. What still ties at the
    shallow depth has long common beginnings and is ordered by a blind trie.
    """
    order = np.argsort(groups, kind="stable")
    ties = np.concatenate(([0], np.cumsum(groups[order][1:] != groups[order][:-1]))) if len(order) else order
    characters = np.ascontiguousarray(suffixes[:, :CHARACTER * SHALLOW]).view(">u8").astype(np.uint64)
    for step in range(SHALLOW):
        open_ = np.flatnonzero(_tied(ties))
        if not len(open_):
            return order
        keys = characters[order[open_], step]
        within = np.lexsort((keys, ties[open_]))
        order[open_] = order[open_][within]
        differs = np.zeros(len(order), bool)
        differs[1:] = ties[1:] != ties[:-1]
        keys = keys[within]
        differs[open_[1:]] |= keys[1:] != keys[:-1]
        ties = np.cumsum(differs)
    open_ = np.flatnonzero(_tied(ties))
    starts = open_[np.flatnonzero(np.diff(ties[open_], prepend=-1))].tolist()
    ends = (open_[np.flatnonzero(np.diff(ties[open_], append=-1))] + 1).tolist()
    for a, b in zip(starts, ends):
        order[a:b] = order[a:b][blind_trie_order([s.tobytes() for s in suffixes[order[a:b]]])]
    return order


def _tied(ties: np.ndarray) -> np.ndarray:
    """Whether a position shares its tie number with a neighbour."""
    same = ties[1:] == ties[:-1]
    tied = np.zeros(len(ties), bool)
    tied[1:] |= same
    tied[:-1] |= same
    return tied


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Indexes of equally long strings in byte order.

    The trie knows only the depths at which strings branch and the bytes there.
    A new string runs down to any leaf it can't be told from, is compared with that one
    leaf, and branches off at the depth where the two first differ.
    """
    length = len(strings[0])
    numbers = [int.from_bytes(s, "big") for s in strings]
    root: object = [0]  # a leaf lists the indexes of equal strings; a branch is (depth, children by byte)
    for i in range(1, len(strings)):
        string, node = strings[i], root
        while type(node) is tuple:
            depth, children = node
            node = children.get(string[depth]) or next(iter(children.values()))
        differing = numbers[i] ^ numbers[node[0]]
        if not differing:
            node.append(i)
            continue
        depth = length - (differing.bit_length() + 7) // 8
        above, other, node = None, strings[node[0]], root
        while type(node) is tuple and node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        if type(node) is tuple and node[0] == depth:
            node[1][string[depth]] = [i]
            continue
        branch = (depth, {other[depth]: node, string[depth]: [i]})
        if above is None:
            root = branch
        else:
            above[1][string[above[0]]] = branch
    out, open_ = [], [root]
    while open_:
        node = open_.pop()
        if type(node) is tuple:
            open_ += [node[1][c] for c in sorted(node[1], reverse=True)]
        else:
            out += node
    return out


def common_lengths(groups: np.ndarray, suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the one before; -1 where a group begins."""
    shared = np.full(len(order), -1, np.int64)
    for at in range(1, len(order), 65_536):
        a, b = order[at - 1:at + 65_535], order[at:at + 65_536]
        a = a[:len(b)]
        differ = suffixes[a] != suffixes[b]
        lengths = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
        shared[at:at + len(b)] = np.where(groups[a] == groups[b], lengths, -1)
    return shared
