"""Cheapest edits of a stream of turns, found by a Viterbi search that forgets what
is settled.

The search keeps the cheapest way to each state (the *survivors*) as leaves of a
tree of edits.  A stretch of edits that only one survivor still uses, or none, is
merged or freed at once, so the tree never has more nodes than twice the number of
states.  When all survivors share an ancestor, the edits up to it can't change any
more: they are handed out and forgotten.  Memory therefore follows the unsettled
stretch, not the conversation.

Ways of equal cost are compared by the letters of all their unsettled edits.  Two
ways part at a node with different letters, because a state and a letter leave one
legal role only, so the letters at the parting decide.
"""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
COMPLETE = (START, ASSISTANT)

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn is free, a truncated turn that stays costs extra

# OVERTAKE[x][y]: most that any continuation from state x can cost more from state y
OVERTAKE = {START: {ASSISTANT: 2, USER: 7}, SYSTEM: {START: 0, ASSISTANT: 0, USER: 5},
            USER: {START: 5, ASSISTANT: 5}, ASSISTANT: {START: 0, USER: 5}}


class Edit(NamedTuple):
    letter: str         # Keep, Rerole, Delete or Insert
    role: str | None    # role and text after the edit; None where the turn is deleted
    text: str | None
    cost: int
    source: object = None  # what the caller knows about the turn; None for an inserted one


class _Node:
    __slots__ = ("parent", "edits", "branches", "held")

    def __init__(self, parent: _Node | None, edits):
        self.parent, self.edits, self.branches, self.held = parent, deque(edits), [], False


def _parting(a: tuple[_Node, str], b: tuple[_Node, str]) -> tuple[str, str]:
    """The letters with which two ways, each a node and one letter more, part."""
    nexts, (node, letter) = {}, a
    while node is not None:
        nexts[node], letter, node = letter, node.edits[0].letter if node.edits else "", node.parent
    node, letter = b
    while node not in nexts:
        letter, node = node.edits[0].letter, node.parent
    return nexts[node], letter


class TurnRepair:
    """Edits that turn rows into an optional system turn followed by pairs of user
    and assistant turns."""

    def __init__(self):
        self._root = _Node(None, ())
        self._root.held = True
        self._ways: dict[int, tuple[int, _Node]] = {START: (0, self._root)}

    def _choose(self, found: dict, state: int, cost: int, node: _Node, edit: Edit) -> None:
        """Notes a way to ``state`` if it is the cheapest, or the least of the cheapest."""
        old = found.get(state)
        if old is None or cost < old[0]:
            found[state] = (cost, node, edit)
        elif cost == old[0]:
            new, known = _parting((node, edit.letter), (old[1], old[2].letter if old[2] else ""))
            if new < known:
                found[state] = (cost, node, edit)

    def _insertions(self) -> None:
        """Ways that put an empty turn after what they have so far."""
        for _ in range(2):  # a third insertion never helps
            found = {s: (c, n, None) for s, (c, n) in self._ways.items()}
            for state, (cost, node) in self._ways.items():
                role = NEXT_ROLE[state]
                self._choose(found, STEPS[state][role[0]], cost + INSERT, node, Edit("I", role, "", INSERT))
            if all(f[2] is None for f in found.values()):
                return
            self._advance(found)

    def _advance(self, found: dict) -> None:
        """Makes the chosen ways the survivors, without those that others are sure to beat."""
        kept = {s: f for s, f in found.items()
                if not any(f[0] > found[o][0] + extra for o, extra in OVERTAKE[s].items() if o in found)}
        former = [n for _, n in self._ways.values()]
        for node in former:
            node.held = False
        self._ways = {}
        for state, (cost, node, edit) in kept.items():
            if edit:
                leaf = _Node(node, (edit,))
                node.branches.append(leaf)
                node = leaf
            node.held = True
            self._ways[state] = (cost, node)
        for node in former:
            self._tidy(node)

    def _tidy(self, node: _Node) -> None:
        while not node.held and node is not self._root and node.parent is not None:
            parent = node.parent
            if len(node.branches) > 1:
                return
            parent.branches.remove(node)
            if node.branches:  # only one way goes on from here: join both stretches
                child = node.branches[0]
                if len(node.edits) > len(child.edits):
                    node.edits.extend(child.edits)
                    child.edits = node.edits
                else:
                    child.edits.extendleft(reversed(node.edits))
                child.parent = parent
                parent.branches.append(child)
            node.parent = None
            node = parent

    def _settled(self):
        """Edits that all survivors share."""
        while not self._root.held and len(self._root.branches) == 1:
            self._root = self._root.branches[0]
            self._root.parent = None
            yield from self._root.edits
            self._root.edits.clear()

    def add(self, role: str, text: str, removed: bool, truncated: bool, source: object = None):
        """Takes the next turn, which must go if ``removed``; yields edits that are
        settled by it."""
        self._insertions()
        found: dict = {}
        extra = TRUNCATED if truncated else 0
        for state, (cost, node) in self._ways.items():
            self._choose(found, state, cost + DELETE, node, Edit("D", None, None, DELETE, source))
            if removed:
                continue
            kept = STEPS[state].get(role[:1])
            if kept is not None:
                self._choose(found, kept, cost + extra, node, Edit("K", role, text, extra, source))
            new = NEXT_ROLE[state]
            self._choose(found, STEPS[state][new[0]], cost + REROLE + extra, node, Edit("R", new, text, REROLE + extra, source))
        self._advance(found)
        yield from self._settled()

    def finish(self):
        """Yields the edits that were left open at the end of the conversation."""
        self._insertions()
        ends = [self._ways[s] for s in COMPLETE if s in self._ways]
        best = ends[0]
        for way in ends[1:]:
            new, known = _parting((way[1], ""), (best[1], ""))
            if way[0] < best[0] or way[0] == best[0] and new < known:
                best = way
        stretches, node = [], best[1]
        while node is not None:
            stretches.append(node.edits)
            node = node.parent
        for edits in reversed(stretches):
            yield from edits
