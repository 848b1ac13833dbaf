"""Cheapest repair of conversations to the form that chat training needs.

A conversation should be empty, or an optional system turn followed by pairs of
a user and an assistant turn. Rows may be missing, repeated, blank, cut off, or
have the wrong role. Each row is reduced to one letter for its role and fault,
so that all conversations become short signatures, most of which recur. The
distinct signatures are put into an automaton that shares their endings: built
from the end, it has one node for each ending, which holds the cheapest way to
complete a conversation from there, for each state of the grammar. Every ending
is so worked out once, however many conversations have it.

Rows are numbered in order and dealt out by their number. So a conversation of
any length is spread over many tasks; only its signature is ever in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ids import assign_ids
from ordermart.sources.storage import work_path

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")

# What the rows before have led to, and the roles that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FITS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The user or assistant turn that fits next.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, CHANGE = 4, 3
PIECE = 4096
NODES = 500_000


class Endings:
    """An automaton of signatures that shares their endings.

    A signature has one letter for each row: s, u, a or x (any other role) in
    upper case if the text is cut off, and - for a row that must go.
    """

    def __init__(self):
        self.nodes: dict[tuple[str, int], int] = {}
        # For each node, its letter and the node after it; and by grammar state,
        # the least cost from here on and the edit that it begins with.
        self.path: list[tuple[str, int]] = [("", -1)]
        self.costs: list[tuple[int, ...]] = [(0, 2 * CHANGE, CHANGE, 0)]
        self.edits: list[str] = [" II "]

    def node(self, letter: str, after: int) -> int:
        found = self.nodes.get((letter, after))
        if found is None:
            found = self.nodes[letter, after] = len(self.path)
            self.path.append((letter, after))
            costs, edits = self._cheapest(letter, self.costs[after])
            self.costs.append(costs)
            self.edits.append(edits)
        return found

    @staticmethod
    def _cheapest(letter: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
        """Keep, Rerole, Delete or Insert before the row: by cost, then by initial."""
        ways = []
        for state in range(4):
            way = {"D": DELETE + after[state]}
            if letter != "-":
                cut_off = CHANGE * letter.isupper()
                way["R"] = CHANGE + cut_off + after[NEXT[state]]
                if (state, letter.lower()) in FITS:
                    way["K"] = cut_off + after[FITS[state, letter.lower()]]
            ways.append(way)
        costs = [min(way.values()) for way in ways]
        for _ in range(3):
            costs = [min(cost, CHANGE + costs[NEXT[state]]) for state, cost in enumerate(costs)]
        for state, way in enumerate(ways):
            way["I"] = CHANGE + costs[NEXT[state]]
        return tuple(costs), "".join(min(way, key=lambda edit: (way[edit], edit)) for way in ways)

    def repair(self, signature: str) -> tuple[int, str]:
        """The least cost, and the edits in order.

        K keeps a row and D deletes it; U and A turn it into a user or an
        assistant row; u and a insert an empty one.
        """
        if len(self.path) > NODES:
            self.__init__()
        node, state = 0, START
        for letter in reversed(signature):
            node = self.node(letter, node)
        cost, found = self.costs[node][START], []
        while (edit := self.edits[node][state]) != " ":
            letter, after = self.path[node]
            if edit == "K":
                state = FITS[state, letter.lower()]
            elif edit in "IR":
                state = NEXT[state]
                role = "u" if state == USER else "a"
                edit, insert = (role, True) if edit == "I" else (role.upper(), False)
                after = node if insert else after
            found.append(edit)
            node = after
        return cost, "".join(found)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = Endings()
    for batch in batches:
        signatures = batch.column(0)
        costs, edits = zip(*map(endings.repair, signatures.to_pylist())) if len(signatures) else ((), ())
        yield pa.record_batch([signatures, pa.array(costs, pa.int64()), pa.array(edits, pa.string())], ["signature", "cost", "edits"])


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finds the faults of conversations and repairs them at the least cost.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as one
    space. Rows are taken by turn (nulls first), then by role and text; other
    columns are ignored. A row is blank, or a duplicate of an earlier row with
    its role and text, or truncated if it doesn't end with a full stop, question
    or exclamation mark; the first that holds counts. Keeping a row costs 0,
    changing its role 3, deleting it 4 and inserting an empty one 3; blank rows
    and duplicates must go, and a truncated row that stays costs 3 more. Of
    equally cheap repairs, that with the first initials in the alphabet is taken.

    Returns one row per conversation (conv_id, gaps in its turns, blank,
    duplicate, truncated, illegal: neighbours whose roles may not follow each
    other, cost, edits: see Endings.repair, audit: the edits' initials) and the
    repaired turns (conv_id, place: rising within a conversation, role, text).
    """
    spark = turns.sparkSession
    run = work_path(spark, "turn_repair")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = assign_ids(rows, ["conv_id", "turn", "role", "text"], "nth")
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    same = F.unhex(F.md5(F.concat_ws(":", F.char_length("role"), "role", "text").cast("binary")))
    brief = written(
        rows.select("nth", "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"), same.alias("same")), "brief"
    )

    first = brief.groupBy("conv_id", "same").agg(F.min("nth").alias("first"), F.count("*").alias("times")).where("times > 1")
    first = written(first.select(F.col("conv_id").alias("of"), F.col("same").alias("like"), "first"), "repeated")
    before = brief.select(
        (F.col("nth") + 1).alias("nth"), F.struct("conv_id", "turn", "initial").alias("before")
    )
    follows = F.col("before.conv_id").eqNullSafe(F.col("conv_id")) & F.col("before").isNotNull()
    pair = F.concat("before.initial", "initial")
    fault = (
        F.when(F.col("end") == "", "blank")
        .when(F.coalesce(F.col("nth") > F.col("first"), F.lit(False)), "duplicate")
        .when(~F.col("end").isin(*SENTENCE_ENDS), "truncated")
        .otherwise("")
    )
    judged = (
        brief.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("like")), "left")
        .join(before, "nth", "left")
        .select(
            "conv_id",
            "nth",
            "turn",
            (~follows | ~F.col("before.turn").eqNullSafe(F.col("turn"))).alias("new_turn"),
            (follows & ~pair.isin("su", "ua", "au")).alias("illegal"),
            F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x").alias("letter"),
            fault.alias("fault"),
        )
    )
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter"))
    in_order = lambda column, value: F.array_join(F.array_sort(F.collect_list(F.struct(column, value)))[value], "")
    kinds = ["blank", "duplicate", "truncated"]
    pieces = judged.withColumn("letter", letter).groupBy("conv_id", F.floor(F.col("nth") / PIECE).alias("piece")).agg(
        in_order("nth", "letter").alias("signature"),
        F.min("nth").alias("first"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("turns"),
        F.count_if("illegal").alias("illegal"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in kinds],
    )
    described = written(
        pieces.groupBy("conv_id").agg(
            in_order("piece", "signature").alias("signature"),
            F.min("first").alias("first"),
            F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
            *[F.sum(kind).alias(kind) for kind in [*kinds, "illegal"]],
        ),
        "described",
    )

    # Signatures with the same ending come to the same task, one after the other.
    ending = F.reverse("signature")
    distinct = described.select("signature").distinct().repartitionByRange(ending).sortWithinPartitions(ending)
    solved = written(distinct.mapInArrow(_repaired, "signature string, cost long, edits string"), "solved")
    found = written(described.join(solved, "signature"), "found")

    # What happens to each row, with the turns inserted before it (and after the last).
    steps = found.select("first", F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[KDUA](?:[ua]*$)?"), F.lit(0))).alias("row", "edits"))
    steps = steps.select((F.col("first") + F.col("row")).alias("nth"), "edits")
    made = lambda edit: F.struct(
        F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(edit.isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )
    kept = F.filter(F.split("edits", ""), lambda edit: ~edit.isin("D", ""))
    repaired = rows.join(steps, "nth").select("conv_id", "nth", F.posexplode(F.transform(kept, made)).alias("part", "made"))
    return (
        found.select("conv_id", "gaps", *kinds, "illegal", "cost", "edits", F.translate("edits", "uaUA", "IIRR").alias("audit")),
        repaired.select("conv_id", F.struct("nth", "part").alias("place"), "made.*"),
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for found, lines in groupby(zip(*(column.to_pylist() for column in batch.columns)), key=lambda row: row[0]):
            if digest is None or found != conversation:
                if digest is not None:
                    ids.append(conversation)
                    digests.append(digest.hexdigest())
                conversation, digest = found, hashlib.sha256(next(lines)[1].encode())
            for _, line in lines:
                digest.update(b"\n" + line.encode())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.record_batch([pa.array([conversation], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over each conversation's turns as lines ``role:text``.

    A digest needs its text in order, so each conversation runs through one
    task, line by line; the task holds one batch of lines at a time.
    """
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return lines.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(_digests, "conv_id long, sha256 string")
