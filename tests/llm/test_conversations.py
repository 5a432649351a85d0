import hashlib
import itertools
import random
import re

from stockwise.llm import conversations
from stockwise.llm.conversations import cheapest_edits

SOUND = re.compile(r"(s?(ua)+)?\Z")


def tried_out(turns):
    """The cheapest repair by trying every list of edits with up to two insertions."""
    best = None
    price = {"D": 2, "K": 0, "R": 1}
    slots = len(turns) + 1
    for edits in itertools.product("DKR", repeat=len(turns)):
        if any(t == "x" and e != "D" for t, e in zip(turns, edits)):
            continue
        base = sum(price[e] + 5 * (e != "D" and t.isupper()) for t, e in zip(turns, edits))
        for inserted in itertools.chain([()], *(itertools.combinations_with_replacement(range(slots), n) for n in (1, 2))):
            cost = base + 5 * len(inserted)
            if best and cost > best[0]:
                continue
            marks = "".join("I" * inserted.count(i) + (edits[i] if i < len(turns) else "") for i in range(slots))
            kept = iter(t for t, e in zip(turns, edits) if e == "K")
            free = [next(kept).lower() if m == "K" else "?" for m in marks if m != "D"]
            for roles in itertools.product(*("ua" if r == "?" else r for r in free)):
                if SOUND.match("".join(roles)):
                    best = min(best, (cost, marks)) if best else (cost, marks)
                    break
    return best


def test_search_finds_the_cheapest_edits():
    draw = random.Random(3)
    for _ in range(250):
        turns = "".join(draw.choice("ssuuuaaaoSUAx") for _ in range(draw.randint(0, 5)))
        assert cheapest_edits(turns)[:2] == tried_out(turns), turns


#: Made-up turns with every fault, repeated and missing numbers and missing values.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", "And then"), (1, 6, "assistant", " \t\n"),
    (2, 0, "assistant", "I start."), (2, None, "user", "No number."), (2, 3, None, "Who says this?"), (2, 4, "tool", None),
    (None, 1, "user", "Lost."), (None, 2, "assistant", "Found."),
]


def test_faults_and_repair_of_each_conversation(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost")
    diagnosed = conversations.diagnose_conversations(turns)
    found = {r.conv_id: r for r in diagnosed.collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 1)
    assert (one.cost, one.edits) == (6, "KKKDDD")
    assert (found[2].gaps, found[2].blank, found[2].illegal) == (2, 1, 2)
    assert found[None].edits == "KK" and found[None].cost == 0
    repaired = conversations.repair_conversations(turns, diagnosed).orderBy("conv_id", "place").collect()
    for conv_id, report in found.items():
        lines = [f"{r.role}:{r.text}" for r in repaired if r.conv_id == conv_id]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == report.repaired_sha256
        assert SOUND.match("".join(line[0] for line in lines))


def test_long_conversations_cost_the_same_in_any_stretches(spark, monkeypatch):
    draw = random.Random(5)
    turns = [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice([None, None, "blank", "truncated"]))
             for _ in range(300)]

    def repaired(stretch):
        monkeypatch.setattr(conversations, "STRETCH", stretch)
        repair = conversations._Repair()
        for i, (role, fault) in enumerate(turns):
            repair.add(i, role, b"%d" % i, fault)
        return repair.result()

    assert repaired(1000) == repaired(64) == repaired(7) == repaired(1)


def test_no_turns_no_reports(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.diagnose_conversations(empty).count() == 0
