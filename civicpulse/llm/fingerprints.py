"""Document fingerprints: hash trees over paragraphs and sections, in Spark's own functions.

Leaves are paragraphs (lines; longer ones are cut after every 64 characters), sections are groups of 16
leaves, and the root covers the sections. Equal roots mean equal texts; where roots differ, the sections
and leaves that differ show where. A fingerprint is one string: the root, the sections and the leaves,
separated by colons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEAF = r"[^\n]{0,63}\n|[^\n]{1,64}"
_PER_SECTION = 16
#: Documents that are put in order by one task.
_PER_BUCKET = 2000
_LARGEST = 2**63 - 1


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of the empty one."""
    leaves = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_LEAF), F.lit(0)), lambda leaf: F.md5(leaf))
    return F.transform(F.array(leaves), _join_tree)[0]


def _join_tree(leaves: Column) -> Column:
    groups = F.sequence(F.lit(0), F.floor((F.size(leaves) + _PER_SECTION - 1) / _PER_SECTION).cast("int"))
    sections = F.transform(F.slice(groups, 1, F.size(groups) - 1), lambda i: F.md5(F.array_join(F.slice(leaves, i * _PER_SECTION + 1, _PER_SECTION), "")))
    return F.transform(
        F.array(sections),
        lambda s: F.concat_ws(
            ":",
            F.md5(F.array_join(s, "")),
            F.array_join(F.transform(s, lambda x: F.substring(x, 1, 8)), "."),
            F.array_join(F.transform(leaves, lambda x: F.substring(x, 1, 6)), "."),
        ),
    )[0]


def _part(found: Column, number: int) -> Column:
    return F.array_remove(F.split(F.split(found, ":")[number], r"\."), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of the leaves that two fingerprints have in common, from 0 to 1; 1 for equal texts."""
    a, b = F.array_distinct(_part(one, 2)), F.array_distinct(_part(other, 2))
    return F.when(F.substring(one, 1, 32) == F.substring(other, 1, 32), F.lit(1.0)).otherwise(
        F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b), F.lit(1))
    )


def changed_sections(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the sections in which two fingerprints differ."""
    pairs = F.zip_with(_part(one, 1), _part(other, 1), lambda a, b: a.eqNullSafe(b))
    numbered = F.transform(pairs, lambda same, i: F.when(~same, i))
    return F.filter(numbered, lambda i: i.isNotNull())


def with_next(docs: DataFrame) -> DataFrame:
    """Add to (id, text, print) the text and fingerprint that come next in descending order of the id.

    The last document is followed by the first. Ids are put in order within ranges of equal width, as wide as suits
    the most crowded tenth of the ids; each range's last document is handed to the range above it. Equal ids are
    ordered by fingerprint, and documents without an id come last.
    """
    tenths = docs.approxQuantile("id", [i / 10 for i in range(11)], 0.01) or [0, 0]
    steps = [int(high - low) for low, high in zip(tenths, tenths[1:]) if high > low]
    width = max(1, min(steps, default=0) * 10 * _PER_BUCKET // max(docs.count(), 1))
    docs = docs.withColumn("bucket", F.coalesce(F.expr(f"id div {min(width, _LARGEST)}L"), F.lit(-_LARGEST - 1)))
    own = F.struct("text", "print")
    lasts = docs.groupBy("bucket").agg(F.max_by(own, F.struct("id", "print")).alias("last"))
    every = Window.orderBy("bucket")
    numbers = docs.groupBy("bucket").agg(F.count("*").alias("n"))
    below = numbers.select(
        F.col("bucket").alias("to"), F.coalesce(F.lag("bucket").over(every), F.max("bucket").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("bucket")
    )
    handed = below.join(lasts, "bucket").select(F.col("to").alias("bucket"), "last")
    inside = Window.partitionBy("bucket").orderBy("id", "print")
    linked = docs.withColumns({"before": F.lag(own).over(inside), "place": F.row_number().over(inside)})
    first = linked.where("place = 1").drop("before").join(handed, "bucket").withColumnRenamed("last", "before")
    return linked.where("place > 1").unionByName(first).select("id", "text", "print", F.col("before.text").alias("next_text"), F.col("before.print").alias("next_print"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each document and of an edited text, and how alike they are.

    The edited text keeps the first half of the characters and takes the rest from the start of the next
    document in descending order of ids. Returns one row per input row: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next and changed (the sections that the edit has
    changed). A null text counts as empty. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    linked = with_next(docs.withColumn("print", fingerprint(F.col("text"))))
    edited = (
        linked.withColumn("n_chars", F.length("text").cast("long"))
        .withColumn("edited", F.expr("concat(left(text, int(n_chars - n_chars div 2)), left(next_text, int(n_chars div 2)))"))
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    )
    return edited.select(
        F.col("id").alias("doc_id"),
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("print").alias("fingerprint"),
        "edited_fingerprint",
        likeness(F.col("print"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
        changed_sections(F.col("print"), F.col("edited_fingerprint")).alias("changed"),
    )
