"""Order MinHash fingerprints: likeness of texts that also sees the order of their parts.

A text's k-mers are its pairs of neighbouring words, each numbered by occurrence, so that
repeats count. A random hash deals the numbered k-mers to 64 buckets; in each bucket the two
with the smallest hashes are selected and hashed together in the order in which they stand in
the text. Two texts agree on a bucket only if they share both k-mers in the same order, which
makes the share of agreeing buckets follow the edit distance.

Everything is an expression over one row, made of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ergflow.sources.tables import read_table

BUCKET_BITS = 6
PLACE_BITS = 26  # words of a text: up to 67 million
# Scripts written without spaces: each character is a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"
NEIGHBOURS_PER_CHUNK = 20_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(spaced, r"\s+"), lambda word: word != "")


def _placed_kmers(words: Column) -> Column:
    """Sorted integers: k-mer hash in the upper bits, place in the lower, so that repeats are neighbours."""
    last = F.greatest(F.size(words) - 1, F.lit(1))
    kmers = F.transform(
        F.slice(words, F.lit(1), last),
        lambda word, i: F.shiftleft(F.shiftright(F.xxhash64(word, F.get(words, i + 1)), PLACE_BITS), PLACE_BITS)
        .bitwiseOR(i.cast("long")),
    )
    return F.sort_array(kmers)


def _occurrence(kmers: Column, kmer: Column, i: Column) -> Column:
    """How many equal k-mers stand before the i-th in sorted order, found by halving steps."""

    def same(back: Column) -> Column:
        return F.coalesce(F.shiftright(F.get(kmers, i - back), PLACE_BITS) == F.shiftright(kmer, PLACE_BITS), F.lit(False))

    steps = F.array(*[F.lit(1 << b) for b in range(PLACE_BITS - 1, -1, -1)])
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when((i >= n + step) & same(n + step), n + step).otherwise(n))
    return F.when((i > 0) & same(F.lit(1)), count).otherwise(F.lit(0))


def _bucket(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BUCKET_BITS)


def fingerprint(text: Column) -> Column:
    """Array of one six-digit hexadecimal code per filled bucket: two digits of bucket, four of hash."""
    place_mask = (1 << PLACE_BITS) - 1

    def dealt(kmers: Column) -> Column:
        return F.sort_array(
            F.transform(
                kmers,
                lambda kmer, i: F.shiftleft(
                    F.shiftright(F.xxhash64(F.shiftright(kmer, PLACE_BITS), _occurrence(kmers, kmer, i)), PLACE_BITS), PLACE_BITS
                ).bitwiseOR(kmer.bitwiseAND(F.lit(place_mask))),
            )
        )

    def smallest_two(x: Column) -> Column:
        return F.filter(x, lambda v, i: (i < 2) | (_bucket(F.get(x, i - 2)) != _bucket(v)))

    def codes(chosen: Column) -> Column:
        def code(v: Column, i: Column) -> Column:
            follower = F.get(chosen, i + 1)
            paired = F.coalesce(_bucket(follower) == _bucket(v), F.lit(False))
            in_order = v.bitwiseAND(F.lit(place_mask)) < follower.bitwiseAND(F.lit(place_mask))
            one, two = F.shiftright(v, PLACE_BITS), F.shiftright(follower, PLACE_BITS)
            both = F.when(~paired, F.xxhash64(one)).when(in_order, F.xxhash64(one, two)).otherwise(F.xxhash64(two, one))
            starts = (i == 0) | (_bucket(F.get(chosen, i - 1)) != _bucket(v))
            return F.when(starts, F.lower(F.lpad(F.hex(F.shiftleft(_bucket(v), 16) + both.bitwiseAND(F.lit(0xFFFF))), 6, "0")))

        return F.array_compact(F.transform(chosen, code))

    filled = let(let(let(let(_words(text), _placed_kmers), dealt), smallest_two), codes)
    return F.when(F.trim(text) == "", F.expr("cast(array() as array<string>)")).otherwise(filled)


def likeness(a: Column, b: Column) -> Column:
    """Share of the buckets filled in either fingerprint on which both agree; 1 if both are empty."""
    buckets = F.size(F.array_union(F.transform(a, lambda c: F.left(c, F.lit(2))), F.transform(b, lambda c: F.left(c, F.lit(2)))))
    return F.when(buckets == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / buckets)


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next ``doc_id``; the last row gets the first's.

    Rows are dealt to chunks of neighbouring ids. Each chunk also receives the first row of the
    following one, so no chunk needs another and none holds more than a small part of the rows.
    """
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).first()
    chunks = max(1, min(10_000, facts["n"] // NEIGHBOURS_PER_CHUNK), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("doc_id", [k / chunks for k in range(1, chunks)] or [0.0], 100 * chunks)).first()[0]
    firsts = sorted({facts["first"], *(cuts or [])} - {None}) or [0]
    bounds = F.array(*[F.lit(x).cast("long") for x in firsts])
    own = F.greatest(F.size(F.filter(bounds, lambda x: x <= F.coalesce("doc_id", F.lit(firsts[0])))) - 1, F.lit(0))
    before = F.pmod(own - 1, F.lit(len(firsts)))
    leads = F.array_contains(bounds, F.col("doc_id"))
    dealt = rows.withColumn(
        "_to",
        F.explode(
            F.when(leads, F.array(F.struct(F.lit(0).alias("guest"), own.alias("chunk")), F.struct(F.lit(1).alias("guest"), before.alias("chunk"))))
            .otherwise(F.array(F.struct(F.lit(0).alias("guest"), own.alias("chunk"))))
        ),
    )
    order = Window.partitionBy("_to.chunk").orderBy("_to.guest", "doc_id", "_tie")
    return (
        dealt.withColumn("_tie", F.xxhash64(*columns))
        .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
        .where("_to.guest = 0")
        .drop("_to", "_tie")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited text, with their likeness.

    The edited text has the document's second half replaced by the start of the next document,
    which shows how the fingerprint follows a known amount of change. Null texts count as empty.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next(docs.withColumn("marks", fingerprint(F.col("text"))), ["text", "marks"])
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = (
        marked.withColumn("edited", F.concat(F.left("text", n - half), F.left("next_text", half)))
        .select("doc_id", n.cast("long").alias("n_chars"), "marks", "next_marks", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_marks"))
    )
    return edited.select(
        "doc_id", "n_chars", "edited_sha256",
        F.array_join("marks", "").alias("fingerprint"), F.array_join("edited_marks", "").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
