import random
from collections import defaultdict

from ergflow.operators.log_templates import message_templates

NAMES = ["".join(random.Random(k).choices("abcdefghij", k=6)) for k in range(400)]
# Made-up statements: {few}, {many} and {id} are letters only, {n} holds digits.
STATEMENTS = [
    ("INFO", "Session: user {many} opened channel {few}", 900),
    ("INFO", "Session: user {many} closed after {n} ms", 700),
    ("INFO", "Cache: block {n} stored", 800),
    ("INFO", "Cache: block {n} dropped", 40),
    ("INFO", "Copy: {many} moved from {many} to {many} without errors today", 600),
    ("WARN", "Cache: block {n} stored", 30),
    ("WARN", "Disk: volume {few} nearly full", 200),
    ("INFO", "Writer: commit {id} finished", 500),
    ("INFO", "Started", 25), ("INFO", "Stopped", 20), ("ERROR", "Config: no settings found, using defaults", 9),
]


def made_up_messages(seed=1):
    rng = random.Random(seed)
    for level, statement, lines in STATEMENTS:
        for _ in range(lines):
            words = [
                {"{many}": rng.choice(NAMES), "{few}": rng.choice(NAMES[:8]), "{n}": str(rng.randrange(9999)),
                 "{id}": rng.choice(["commitid", f"id{rng.randrange(99)}"])}.get(word, word)
                for word in statement.split(" ")
            ]
            yield level, statement, words


def test_made_up_logs_give_back_their_statements(spark):
    messages = list(made_up_messages())
    table = spark.createDataFrame([(level, words) for level, _, words in messages], "level string, words array<string>")
    found = {(r.level, r.template): r.lines for r in message_templates(table).collect()}
    expected = defaultdict(int)
    for level, statement, lines in STATEMENTS:
        expected[level, " ".join("<*>" if word[0] == "{" else word for word in statement.split(" "))] += lines
    assert found == expected


def test_every_message_has_one_template(spark):
    rows = [("INFO", []), ("INFO", [""]), ("INFO", ["a", "", "b"]), ("INFO", ["a", "", "b"]), ("WARN", ["x٣"])]
    found = message_templates(spark.createDataFrame(rows, "level string, words array<string>")).collect()
    assert sorted(map(tuple, found)) == [("INFO", "", 2), ("INFO", "a  b", 2), ("WARN", "<*>", 1)]
    assert message_templates(spark.createDataFrame([], "level string, words array<string>")).count() == 0
