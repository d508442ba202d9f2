"""Repairing the structure of conversations at the least cost.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn. Each turn is kept, given another role or deleted, and turns
without text are inserted, so that the roles fit. A Viterbi search over four
states (nothing yet, after a system, a user's or an assistant's turn) finds the
cheapest edits; among equally cheap ones it takes those whose initials come first.

Only the best way into each state survives a turn. Survivors are the leaves of a
tree of edits; a branch that no survivor needs any longer is dropped. As soon as all
of them share an ancestor, the edits up to there are final and leave memory. Long
conversations therefore stream through, with only the undecided turns held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: A state that costs more than the cheapest by this much is never worth it: from any state the
#: edits that another one goes on with can be followed for one insertion and one deletion more.
MOST_APART = INSERT_COST + DELETE_COST

START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that comes next in each state, and the state after each role.
NEXT = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}

FOUND = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
EDITS = f"conv_id long, edit string, times long, role string, text string, found struct<{','.join(f'{c}:long' for c in FOUND)}>"
ROWS = 2000


def steps(state: int, initial: str, truncated: bool) -> list[tuple[int, int, str]]:
    """The ways on from a state over a turn that may stay: (cost, next state, edits).

    An insertion comes right before a turn that stays: after a deletion instead of before it
    gives the same turns and earlier initials, and two in a row cost more than a deletion.
    """
    late = TRUNCATED_COST * truncated
    ways = [(DELETE_COST, state, DELETE)]
    if state == START and initial == "s":
        ways.append((late, SYSTEM, KEEP))
    for cost, before, edits in ((late, state, ""), (late + INSERT_COST, AFTER[NEXT[state]], INSERT)):
        role = NEXT[before]
        ways.append((cost + REROLE_COST, AFTER[role], edits + REROLE))
        if initial == role:
            ways.append((cost, AFTER[role], edits + KEEP))
    return ways


class Turn:
    """A turn that may stay, and the deletions that follow it before the next such turn."""

    __slots__ = ("role", "text", "deleted")

    def __init__(self, role, text):
        self.role, self.text, self.deleted = role, text, 0


class Node:
    """The edits for one turn, below those for the turns before it; `children` counts what still refers to it."""

    __slots__ = ("parent", "children", "edits", "before", "turn")

    def __init__(self, parent, edits, before, turn):
        self.parent, self.edits, self.before, self.turn, self.children = parent, edits, before, turn, []


class Search:
    """The edits of one conversation; rows (edit, times, role, text) leave it as soon as they are final."""

    def __init__(self):
        self.root = Node(None, "", START, None)
        # in the order of their undecided edits
        self.survivors = [(0, START, self.root)]
        self.forced = 0

    def delete(self) -> Iterator[tuple]:
        """Take a turn that has to go. It is the same for all survivors, so the tree needs no node for it."""
        self.forced += 1
        if self.root.children:
            self.survivors[0][2].turn.deleted += 1
        else:
            yield DELETE, 1, None, None

    def read(self, role: str, text: str, truncated: bool, known: dict) -> Iterator[tuple]:
        """Take a turn that may stay."""
        best = {}
        for rank, (cost, state, leaf) in enumerate(self.survivors):
            key = state, role[:1], truncated
            ways = known.get(key)
            if ways is None:
                ways = known[key] = steps(*key)
            for more, after, edits in ways:
                # Survivors' edits differ before they end, so their order stands for comparing all undecided edits.
                way = cost + more, rank, edits, state, leaf
                if after not in best or way[:3] < best[after][:3]:
                    best[after] = way
        cheapest = min(best.values())[0]
        turn = Turn(role, text)
        old, self.survivors = self.survivors, []
        for after, (cost, _, edits, state, leaf) in sorted(best.items(), key=lambda x: x[1][1:3]):
            if cost <= cheapest + MOST_APART:
                leaf.children.append(Node(leaf, edits, state, turn))
                self.survivors.append((cost, after, leaf.children[-1]))
        for _, _, node in old:
            while not node.children and node is not self.root:
                node.parent.children.remove(node)
                node = node.parent
        yield from self.final()

    def final(self) -> Iterator[tuple]:
        """Move the root to the last edits that all survivors share, and give them out."""
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            state, turn = self.root.before, self.root.turn
            for edit in self.root.edits:
                role = NEXT[state]
                if edit == DELETE:
                    yield DELETE, 1, None, None
                    continue
                if edit == INSERT:
                    yield INSERT, 1, ROLES[role], ""
                else:
                    yield edit, 1, turn.role if edit == KEEP else ROLES[role], turn.text
                state = AFTER[role]
            if turn.deleted:
                yield DELETE, turn.deleted, None, None

    def end(self) -> Iterator[tuple]:
        """The rest of the edits, when no turn follows; a user's turn at the end gets an answer."""
        ends = [(cost + INSERT_COST * (state == USER), rank, leaf, state) for rank, (cost, state, leaf) in enumerate(self.survivors) if state != SYSTEM]
        self.cost, _, leaf, state = min(ends)
        while leaf is not self.root:
            leaf.parent.children = [leaf]
            leaf = leaf.parent
        yield from self.final()
        if state == USER:
            yield INSERT, 1, ROLES["a"], ""
        self.cost += DELETE_COST * self.forced


class Found:
    """What is wrong in a conversation, counted turn by turn."""

    def __init__(self):
        self.first = self.last = self.previous = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def read(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if fault:
            setattr(self, fault, getattr(self, fault) + 1)
        self.illegal += self.previous is not None and self.previous + initial not in ("su", "ua", "au")
        self.previous = initial

    def counts(self, cost: int) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost


def _edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of the conversations in the frames, whose turns come in order; one row more ends each."""
    columns = ["conv_id", "edit", "times", "role", "text", "found"]
    known, rows, conv, search, found = {}, [], None, None, None

    def close():
        rows.extend((conv, *edit, None) for edit in search.end())
        rows.append((conv, None, None, None, None, dict(zip(FOUND, found.counts(search.cost), strict=True))))

    for frame in frames:
        turns = [None if missing else int(t) for t, missing in zip(frame["turn"], frame["turn"].isna(), strict=True)]
        for conv_id, turn, role, text, fault in zip(frame["conv_id"], turns, frame["role"], frame["text"], frame["fault"], strict=True):
            if search is None or conv_id != conv:
                if search is not None:
                    close()
                conv, search, found = conv_id, Search(), Found()
            found.read(turn, role[:1], fault)
            edits = search.delete() if fault in ("blank", "duplicate") else search.read(role, text, fault == "truncated", known)
            rows.extend((conv, *edit, None) for edit in edits)
            if len(rows) >= ROWS:
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
    if search is not None:
        close()
    yield pd.DataFrame(rows, columns=columns)


def with_faults(turns: DataFrame) -> DataFrame:
    """Adds each turn's first fault: blank, duplicate (role and text came earlier) or truncated (no full stop at the end)."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return turns.withColumn("fault", fault)


def repairs(conversations: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order, each conversation in one partition.

    Takes rows with conv_id, turn, role and text; other columns are ignored. Turns are taken
    by turn (nulls first), then role and text. A row holds an edit (K keep, R other role,
    D delete, I insert), how many times it applies, and the role and text that the repaired
    conversation has there (null where deleted). The last row of a conversation has no edit but
    `found`: the faults counted, and what the edits cost. Blank and repeated turns are deleted.

    A null role or text counts as empty. A turn whose role starts with none of s, u and a is
    never kept as it is. Rows without conv_id form one conversation. An empty table gives no
    rows. A conversation of any length passes through one task in order; that task holds
    only turns whose edits depend on what follows.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # the window below needs no shuffle of its own
    turns = with_faults(turns.repartition("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")
    return turns.mapInPandas(_edits, EDITS)


def _summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    audit, digest, first = [], hashlib.sha256(), True
    for frame in frames:
        rows = []
        for conv_id, edit, times, role, text, found in frame.itertuples(index=False):
            if found is None:
                audit.append(edit * int(times))
                if edit != DELETE:
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
            else:
                rows.append((conv_id, *(found[c] for c in FOUND), "".join(audit), digest.hexdigest()))
                audit, digest, first = [], hashlib.sha256(), True
        yield pd.DataFrame(rows, columns=["conv_id", *FOUND, "audit", "repaired_sha256"])


def summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation: what was found, the edits' initials, and the SHA-256 of the repaired `role:text` lines.

    Takes the rows of `repairs` as they come, without a shuffle in between.
    """
    return edits.mapInPandas(_summed, f"conv_id long, {', '.join(f'{c} long' for c in FOUND)}, audit string, repaired_sha256 string")
