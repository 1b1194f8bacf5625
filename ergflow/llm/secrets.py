"""Secrets in documents, found through a trigram inverted index.

Each rule's regular expression gives a Boolean query over trigrams that every match must hold,
for example (pas and ass and ssw ...) or (tok and oke and ken). The index lists, for each such
trigram, the documents that have it. Intersecting those postings by document leaves few
candidates per rule, and only they are searched with the expression itself. A rule without a
mandatory trigram, such as a run of hexadecimal digits, searches every document.

Everything runs in Spark's own functions. Postings are never gathered per trigram, so a
trigram that a third of all documents share does no harm.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ergflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``group`` of a match must have ``least`` characters, else the match is dropped without a retry."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of keys that services issue.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _literals(parsed) -> list[str]:
    """Every way to read the expression as literal text, with ``\\0`` where anything may stand."""
    texts = [""]
    for op, value in parsed:
        if op is ops.LITERAL:
            parts = [chr(value).lower()]
        elif op is ops.SUBPATTERN:
            parts = _literals(value[-1])
        elif op is ops.BRANCH:
            parts = [text for branch in value[1] for text in _literals(branch)]
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            parts = ["", *_literals(value[2])]
        elif op is ops.MAX_REPEAT and value[0] > 0:
            parts = [text * min(value[0], 3) + "\0" for text in _literals(value[2])]
        else:
            parts = ["\0"]
        texts = [text + part for text in texts for part in parts]
    return list(dict.fromkeys(texts))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a match holds all trigrams of one of them.

    An empty list means that some match needs no trigram, so that every text must be searched.
    """
    runs = [text.split("\0") for text in _literals(_parser.parse(pattern))]
    sets = {frozenset(run[k : k + 3] for run in text for k in range(len(run) - 2)) for text in runs}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index ``(trigram, doc_id)`` for the trigrams that the rules ask for."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, kinds)``: the rules whose trigram query each document meets."""
    rows = [
        (rule.kind, number, len(wanted), trigram)
        for rule in rules
        for number, wanted in enumerate(trigram_query(rule.pattern))
        for trigram in sorted(wanted)
    ]
    asked = index.sparkSession.createDataFrame(rows, "kind string, alternative int, needed int, trigram string")
    return (
        index.distinct()
        .join(F.broadcast(asked), "trigram")  # the rules' own trigrams: a few dozen rows
        .groupBy("doc_id", "kind", "alternative", "needed")
        .count()
        .where("count = needed")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


SPAN = "struct<start:int,rank:int,kind:string,end:int>"
STATE = f"struct<at:int,spans:array<{SPAN}>>"
CHUNK = 256


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, in code points: text between matches gives each match its place.

    Matches are added up in chunks, since adding one to an array copies it.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        kept = F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False))
        spans = F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(f"array<{SPAN}>").alias("spans"))

    def in_chunks(parts: Column) -> Column:
        def add(states: Column, first: Column) -> Column:
            start = F.struct(F.element_at(states, -1)["at"].alias("at"), none.alias("spans")).cast(STATE)
            return F.concat(states, F.array(F.aggregate(F.slice(parts, first, CHUNK), start, step))).cast(f"array<{STATE}>")

        start = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans"))).cast(f"array<{STATE}>")
        states = F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(CHUNK)), start, add)
        return F.flatten(F.transform(states, lambda state: state["spans"]))

    return F.transform(F.array(parts), in_chunks)[0]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Secrets in ``docs(doc_id, text)``; other columns are ignored.

    One row per input row: ``doc_id`` and ``secrets``, an array of ``(start, rank, kind, end)`` in
    code points, end exclusive, by start and then by the order of the rules. Null and empty
    texts have none. Rows that repeat an id are searched each on its own.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    trigrams = sorted({t for rule in indexed for wanted in trigram_query(rule.pattern) for t in wanted})
    found = candidates(postings(docs, trigrams), indexed).withColumnRenamed("doc_id", "_doc_id")
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def search(rank: int, rule: Rule) -> Column:
        due = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        return F.when(due, _spans(F.col("text"), rule, rank)).otherwise(none)

    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").select(
        "doc_id", F.sort_array(F.concat(*[search(*pair) for pair in enumerate(rules)])).alias("secrets")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials left in every document, to remove them before training."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["rank"] < len(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
