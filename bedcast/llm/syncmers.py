"""Document fingerprints from closed syncmers.

A run of four words is an anchor when its smallest pair of neighbouring words stands at an edge of the run. That
depends on the run alone, so an edit only touches the anchors around it. The fingerprint keeps every anchor with
its place in the text, and two fingerprints are compared by the anchors that follow each other in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcast.llm.documents import read_corpus, saved

RUN_WORDS = 4
#: An anchor is a long: its hash in the upper half, the number of its first word below.
_PLACE = 2**31 - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _packed(upper: Column, lower: Column) -> Column:
    return F.shiftleft(upper.cast("long"), 32).bitwiseOR(lower.cast("long"))


def _place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(_PLACE))


def _present(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def _told_apart(found: Column) -> Column:
    """Gives each repeat of an anchor a hash of its own, so that first meets first and second meets second."""
    def renamed(starts: Column) -> Column:
        groups = F.transform(starts, lambda s, j: F.transform(
            F.slice(found, s + 1, F.coalesce(F.get(starts, j + 1), F.size(found)) - s),
            lambda x, k: F.when(k == 0, x).otherwise(_packed(F.hash(F.shiftright(x, 32), k), _place(x)))))
        return F.when(F.size(starts) == F.size(found), found).otherwise(F.sort_array(F.flatten(groups)))

    return _bound(_present(F.transform(found, lambda x, i: F.when(
        ~F.shiftright(x, 32).eqNullSafe(F.shiftright(F.get(found, i - 1), 32)), i))), renamed)


def anchors(text: Column) -> Column:
    """Sorted array of all anchors with their places; a text without a run that qualifies has one anchor, an empty or null text none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = _bound(words, lambda w: F.transform(w, lambda x: F.xxhash64(x)))

    def pick(pairs: Column) -> Column:
        return F.sort_array(_present(F.transform(F.sequence(F.lit(0), F.size(pairs) - RUN_WORDS + 1), lambda i: F.when(
            pairs[i + 1] >= F.least(pairs[i], pairs[i + 2]), _packed(F.hash(pairs[i], pairs[i + 2]), i)))))

    def of(h: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.size(h) - 2), lambda i: F.xxhash64(h[i], h[i + 1]))
        whole = F.array(_packed(F.hash(h), F.lit(0)))
        return F.when(F.size(h) == 0, F.array().cast("array<long>")).when(F.size(h) < RUN_WORDS, whole).otherwise(
            _bound(_bound(pairs, pick), lambda found: F.when(F.size(found) == 0, whole).otherwise(_told_apart(found))))

    return _bound(hashes, of)


def _common(a: Column, b: Column) -> Column:
    """The anchors of both texts in the order of the first, each as its rank in the order of the second."""
    def met(all_: Column) -> Column:
        return _present(F.transform(all_, lambda x, i: _bound(F.get(all_, i + 1), lambda y: F.when(
            F.shiftrightunsigned(x.bitwiseXOR(y), 31) == 1, _packed(_place(y), _place(x))))))

    both = _bound(F.sort_array(F.concat(a, F.transform(b, lambda x: x.bitwiseOR(F.lit(_PLACE + 1))))), met)
    ranked = F.transform(F.sort_array(both), lambda x, rank: _packed(_place(x), rank))
    return F.transform(F.sort_array(ranked), _place)


def _longest_chain(ranks: Column) -> Column:
    """Length of the longest rising subsequence of a permutation.

    Ranks that follow each other without a gap are taken as one block, so only moved passages take more steps.
    """
    def chain(starts: Column) -> Column:
        def longer(ends: Column, block: Column) -> Column:  # ends: length and last block of the chains worth extending
            rank = _place(block)
            before = F.array_max(F.filter(ends, lambda e: _place(e) < rank))
            length = F.coalesce(F.shiftright(before, 32), F.lit(0)) + F.shiftright(block, 32)
            return _bound(length, lambda n: F.concat(
                F.filter(ends, lambda e: (_place(e) < rank) | (F.shiftright(e, 32) > n)), F.array(_packed(n, rank))))

        sized = F.transform(starts, lambda s, j: _packed(F.coalesce(F.get(starts, j + 1), F.size(ranks)) - s, ranks[s]))
        return F.aggregate(sized, F.array().cast("array<long>"), longer, lambda ends: F.coalesce(F.shiftright(F.array_max(ends), 32), F.lit(0)))

    return _bound(_present(F.transform(ranks, lambda x, i: F.when(~x.eqNullSafe(F.get(ranks, i - 1) + 1), i))), chain)


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchors that both texts have in the same order, from 0 to 1; two empty fingerprints are alike."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, F.lit(1.0)).otherwise(_bound(_bound(_common(a, b), _longest_chain), lambda n: n / (total - n)))


def fingerprint_text(found: Column) -> Column:
    """The anchors as 16 hex digits each, eight for the hash and eight for the place."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.lpad(F.hex(a), 16, "0"))), "")


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next smaller id; after the last row comes the first.

    Rows are sorted in ranges, so no task sees more than one range. Rows with equal or null ids follow each other
    in a fixed order, nulls last.
    """
    ranged = docs.withColumn("__row", F.monotonically_increasing_id()).repartitionByRange(F.desc_nulls_last(id_col), F.desc("__row"))
    ranged = saved(ranged.withColumn("__range", F.spark_partition_id()), "id-ranges")
    order = [F.desc_nulls_last(id_col), F.desc("__row")]
    here = Window.partitionBy("__range").orderBy(*order)
    inside = ranged.withColumn("next", F.lead(F.struct(*columns)).over(here))
    edges = ranged.select("__range", id_col, "__row").withColumn("__at", F.row_number().over(here)).where("__at = 1").select("__range", F.col("__row").alias("__first"))
    every = Window.orderBy("__range")  # one row for each range
    edges = edges.withColumn("__after", F.coalesce(F.lead("__first").over(every), F.first("__first").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, 0))))
    heads = ranged.join(F.broadcast(edges.select(F.col("__after").alias("__row"), F.col("__range").alias("__to"))), "__row").select(
        F.col("__to").alias("__range"), F.struct(*columns).alias("__head"))
    # Only the last row of each range looks beyond it.
    last = inside.where("next is null").drop("next").join(heads.withColumnRenamed("__head", "next"), "__range", "left")
    return inside.where("next is not null").unionByName(last).drop("__range", "__row")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, tables_dir).select("doc_id", text.alias("text"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next.text"), F.lit(1), third))
    # Anchors take more room than their text, so those of the next text are computed again instead of stored.
    found = with_next(docs, "doc_id", ["text"]).select("doc_id", size.cast("long").alias("n_chars"), "text", F.col("next.text").alias("next"), edited.alias("edited"))
    marks = F.transform(F.array("text", "edited", "next"), anchors)

    def compared(m: Column) -> Column:
        return F.struct(
            fingerprint_text(m[0]).alias("fingerprint"), fingerprint_text(m[1]).alias("edited_fingerprint"),
            likeness(m[0], m[1]).alias("near_edited"), likeness(m[0], m[2]).alias("near_next"))

    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), _bound(marks, compared).alias("found")
    ).select("doc_id", "n_chars", "edited_sha256", "found.*")
