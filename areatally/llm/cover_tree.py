"""A cover tree over the rows of a matrix, with nested levels of halving radii."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_ROWS = 128
FAN_OUT = 32


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``; a node without children is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def _node(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    return Node(rows, centre, float(np.linalg.norm(points[rows] - centre, axis=1).max()))


def build(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """The cover tree of ``points``, which must not be empty.

    A node's children cover its rows within half its radius, each around one
    of its rows that the earlier children leave uncovered. What ``FAN_OUT``
    children leave uncovered lies far apart; it goes into leaves that know
    their true radius, so bounds hold everywhere.
    """
    rows = np.arange(len(points)) if rows is None else rows
    node = _node(points, rows, points[rows[0]])
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    rest, half = rows, node.radius / 2
    for _ in range(FAN_OUT):
        if not len(rest):
            break
        near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= half
        # Rows that cover nobody else are gathered below.
        node.children.append(build(points, rest[near]))
        rest = rest[~near]
    lone = [c for c in node.children if len(c.rows) == 1]
    node.children = [c for c in node.children if len(c.rows) > 1]
    rest = np.concatenate([*(c.rows for c in lone), rest]).astype(rows.dtype)
    for k in range(0, len(rest), LEAF_ROWS):
        part = rest[k:k + LEAF_ROWS]
        node.children.append(_node(points, part, points[part].mean(axis=0)))
    return node


def leaves(node: Node) -> list[Node]:
    return [leaf for c in node.children for leaf in leaves(c)] if node.children else [node]
