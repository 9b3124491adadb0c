"""Repair the turn structure of conversations with the cheapest edits."""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
BLOCK = 16  # turns aligned at a time
HELD_BYTES = 32 << 20  # texts of one conversation kept in memory; more go to a temporary file of the task
ROWS = 4096
VISIBLE = r"[^\x20\x09-\x0D]"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# What the roles so far allow. A conversation may be empty; otherwise it is a system turn, if any, and pairs of a
# user's and an assistant's turn. It can end where nothing is open.
NOTHING, SYSTEM, PAIRS, USER = range(4)
COMPLETE = (NOTHING, PAIRS)


def targets(state: int, length: int) -> list[tuple[str, int]]:
    """The role strings of ``length`` that can follow ``state``, each with the state that it leads to."""
    found = []
    for system in ("", "s") if state == NOTHING else ("",):
        pairs = length - len(system)
        if pairs < 0:
            continue
        first = state == USER
        roles = system + "".join("ua"[(first + n) % 2] for n in range(pairs))
        end = {"": state, "s": SYSTEM, "u": USER, "a": PAIRS}[roles[-1:]]
        found.append((roles, end))
    return found


def aligned(turns: str, roles: str, limit: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``roles``, as cost and audit; None above ``limit``.

    A turn is the initial of its role (``o`` for others), in upper case if its
    text is cut short, or ``-`` if it must go. Wagner-Fischer, only in the band of cells through
    which a path within ``limit`` can lead. Each cell keeps its cheapest audit,
    the least one in case of ties: no audit of a cell begins another one, so
    what follows cannot change their order. Inserts after the final turn are
    left to the next block unless this is the ``last`` one.
    """
    rows, columns = len(turns), len(roles)

    def least(more: int) -> int:
        return more * INSERT if more > 0 else -more * DELETE

    if least(columns - rows) > limit:
        return None
    above: dict[int, tuple[int, str]] = {}
    for i in range(rows + 1):
        now: dict[int, tuple[int, str]] = {}
        turn = turns[i - 1] if i else ""
        broken = CUT_SHORT if turn.isupper() else 0
        low, high = max(0, i - limit // DELETE), min(columns, i + limit // INSERT)
        for j in range(low, high + 1):
            if least(j - i) + least(columns - j - rows + i) > limit:
                continue
            ways = [] if i or j else [(0, "")]
            if i and j in above:
                cost, audit = above[j]
                ways.append((cost + DELETE, audit + "D"))
            if j and j - 1 in now and roles[j - 1] != "s" and (i < rows or last):
                cost, audit = now[j - 1]
                ways.append((cost + INSERT, audit + "I"))
            if i and j and j - 1 in above and turn != "-":
                cost, audit = above[j - 1]
                if turn.lower() == roles[j - 1]:
                    ways.append((cost + broken, audit + "K"))
                elif roles[j - 1] != "s":
                    ways.append((cost + broken + REROLE, audit + "R"))
            if ways and (best := min(ways))[0] <= limit:
                now[j] = best
        above = now
    return above.get(columns)


@lru_cache(1 << 16)
def alignments(turns: str, state: int, last: bool) -> dict[int, tuple[int, str]]:
    """For each state that can follow ``turns`` after ``state``, the cheapest edits (cost, audit).

    Tries the target strings of every feasible length, those nearest to the
    number of turns first. What was found so far limits the others.
    """
    best: dict[int, tuple[int, str]] = {}
    most = DELETE * len(turns) + INSERT * 3
    for length in sorted(range(2 * len(turns) + 4), key=lambda n: abs(n - len(turns))):
        for roles, end in targets(state, length):
            if last and end not in COMPLETE:
                continue
            found = aligned(turns, roles, best.get(end, (most,))[0], last)
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation, the least audit in case of ties.

    Conversations of up to ``BLOCK`` turns are aligned in one piece. Longer ones
    are cut into blocks, which are aligned for each state that they can begin
    and end in, and chained where the costs are least, so time and memory grow
    with the number of turns and not with its square.
    """
    blocks = [turns[at : at + BLOCK] for at in range(0, len(turns), BLOCK)]
    rest = {state: 0 for state in COMPLETE}
    ahead = []
    for n in range(len(blocks) - 1, -1, -1):
        ahead.append(rest)
        costs = {}
        for state in range(4) if n else (NOTHING,):
            ways = [cost + rest[end] for end, (cost, _) in alignments(blocks[n], state, n == len(blocks) - 1).items() if end in rest]
            if ways:
                costs[state] = min(ways)
        rest = costs
    state, audit = NOTHING, []
    total = rest[state]
    for n, block in enumerate(blocks):
        rest = ahead.pop()
        found = alignments(block, state, n == len(blocks) - 1)
        _, part, state = min((cost + rest[end], part, end) for end, (cost, part) in found.items() if end in rest)
        audit.append(part)
    return total, "".join(audit)


def fault(text: Column) -> Column:
    """Whether a text is blank or ends without a full stop, question or exclamation mark; else null."""
    seen = F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", "")
    return F.when(seen == "", BLANK).when(~F.substring(seen, -1, 1).isin(".", "!", "?"), TRUNCATED)


class Conversation:
    """The turns of one conversation as they come in: one letter each, and the texts, which may go to disk."""

    def __init__(self) -> None:
        self.turns: list[str] = []
        self.faults: list[str | None] = []
        self.roles: list[str] = []
        self.numbers: list[int | None] = []
        self.sizes: list[int] = []
        self.seen: set[bytes] = set()
        self.texts = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, number: int | None, role: str, text: str, flaw: str | None) -> None:
        data = text.encode()
        key = hashlib.blake2b(f"{len(role)} {role}".encode() + data, digest_size=16).digest()
        if flaw != BLANK and key in self.seen:
            flaw = DUPLICATE
        self.seen.add(key)
        letter = role[:1] if role[:1] in ROLES else "o"
        self.turns.append("-" if flaw in (BLANK, DUPLICATE) else letter.upper() if flaw else letter)
        self.faults.append(flaw)
        self.roles.append(role)
        self.numbers.append(number)
        self.sizes.append(len(data))
        self.texts.write(data)

    def edits(self) -> Iterator[tuple]:
        """One tuple per edit: turn, old role, new role, text, fault and the edit's letter."""
        _, audit = cheapest("".join(self.turns))
        self.texts.seek(0)
        before, at = "", 0
        for edit in audit:
            if edit == "I":
                number = role = flaw = None
                text = ""
            else:
                number, role, flaw, text = self.numbers[at], self.roles[at], self.faults[at], self.texts.read(self.sizes[at]).decode()
                at += 1
            new = None if edit == "D" else role if edit == "K" else ROLES["a" if before == "u" else "u"]
            before = new[:1] if new else before
            yield number, role, new, text, flaw, edit
        self.texts.close()


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that give every conversation a sound structure; one row per edit.

    Sound roles are none at all, or pairs of a user's and an assistant's turn
    after at most one system turn, told apart by their initials. Blank turns and
    repetitions of an earlier role and text must be deleted. Edits: K keeps a
    turn (free), R gives it the role user or assistant (3), D deletes it (4), I
    inserts an empty turn (3). A turn that is cut short costs 3 unless deleted.
    Of equally cheap repairs, the one whose letters come first in ASCII is taken.

    Turns are ordered by number (null first), role and text. A null role or text
    counts as a space; turns with a null ID form a conversation of their own.
    Columns: the ID, ``turn``, ``role_before``, ``role`` (null if deleted),
    ``text``, ``fault`` and ``edit``. The rows with a role are the repaired
    conversation. Each conversation's rows lie together and in order; a table
    without rows gives none. Other columns are not read.

    One task reads a conversation from first to last, whatever its length, but
    holds only a few bytes per turn; long texts go to a temporary file.
    """
    words = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), words(role).alias("role"), words(text).alias("text"))
    schema = rows.select(
        "conv_id", "turn", *(F.lit(None).cast("string").alias(name) for name in ("role_before", "role", "text", "fault", "edit"))
    ).schema

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(in_rows(batches), key=itemgetter(0)):
            conversation = Conversation()
            for _, *one in group:
                conversation.add(*one)
            for edit in conversation.edits():
                yield key, *edit

    ordered = rows.withColumn("fault", fault(F.col("text"))).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: in_batches(edits(batches), schema), schema).withColumnRenamed("conv_id", conv_id)


def in_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(rows: Iterator[tuple], schema: StructType) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded number and text length."""
    fields = to_arrow_schema(schema)
    texts = [n for n, field in enumerate(schema) if field.name == "text"]
    ready, held = [], 0
    for row in rows:
        ready.append(row)
        held += sum(len(row[n] or "") for n in texts)
        if len(ready) == ROWS or held > HELD_BYTES // 4:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), fields)], schema=fields)
            ready, held = [], 0
    if ready:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), fields)], schema=fields)


def reports(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation from the rows of ``repair``, which must still be in their order.

    Columns: ``gaps`` (turn numbers missing between the least and the greatest),
    the turns that are ``blank``, ``duplicate`` and ``truncated``, ``illegal``
    (neighbours whose roles may not follow each other), ``cost``, ``audit`` (the
    letters of the edits) and ``repaired_sha256`` over the lines ``role:text``
    of the repaired conversation.
    """
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = edits.select(
        F.col(conv_id).alias("conv_id"), *(F.lit(0).cast("long").alias(name) for name in counts), F.lit("").alias("audit"), F.lit("").alias("repaired_sha256")
    ).schema

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, group in groupby(in_rows(batches), key=itemgetter(0)):
            found, audit, digest = dict.fromkeys(counts, 0), [], hashlib.sha256()
            before = first = latest = None
            distinct = kept = 0
            for _, number, old, new, text, flaw, edit in group:
                audit.append(edit)
                found["cost"] += COSTS[edit] + (CUT_SHORT if flaw == TRUNCATED and edit != "D" else 0)
                if flaw:
                    found[flaw] += 1
                if number is not None and number != latest:
                    first, latest, distinct = number if first is None else first, number, distinct + 1
                if old is not None:
                    found["illegal"] += before is not None and before + old[:1] not in ("su", "ua", "au")
                    before = old[:1]
                if new is not None:
                    digest.update(b"\n" * (kept > 0) + f"{new}:{text}".encode())
                    kept += 1
            found["gaps"] = latest - first + 1 - distinct if distinct else 0
            yield key, *found.values(), "".join(audit), digest.hexdigest()

    return edits.mapInArrow(lambda batches: in_batches(summed(batches), schema), schema).withColumnRenamed("conv_id", conv_id)


def repaired(turns: DataFrame, conversations: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``reports`` for every ID in ``conversations``; one without turns has zeros, an empty audit and the digest of nothing."""
    ids = conversations.select(F.col(conv_id).alias("conv_id")).distinct()
    found = reports(repair(turns, conv_id), conv_id).withColumnRenamed(conv_id, "found_id").withColumn("known", F.lit(True))
    joined = ids.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    names = [name for name in found.columns if name not in ("found_id", "known")]
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.select(F.col("conv_id").alias(conv_id), *(F.when(F.col("known"), F.col(n)).otherwise(F.lit(nothing.get(n, 0))).alias(n) for n in names))
