"""Document fingerprints from terms that are neither common nor rare (I-Match).

The lexicon holds the terms within a band of inverse document frequency. Many
random subsets of it are drawn, some dense, some sparse; a document's terms in
one subset give one hash. Texts that share most terms agree on many subsets,
so a fingerprint survives edits that a single hash would not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmatch.llm.vocabulary import terms_between, terms_of
from seriesmatch.llm.workspace import saved

# Shares of all documents that a lexicon term is in.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
# Subset k holds one term in 2, 4, 8, ... of the lexicon: PER_LEVEL subsets of each density.
LEVELS, PER_LEVEL = 8, 8
SUBSETS = LEVELS * PER_LEVEL
# Documents placed next to each other in one task, and the most slices: their bounds are part of the query.
SLICE_ROWS, MOST_SLICES = 2_000, 10_000


def _lexicon(docs: DataFrame) -> DataFrame:
    """The lexicon with a bit for each subset that has the term."""
    bits = [F.when(F.pmod(F.xxhash64("term", F.lit(k)), F.lit(2 << k // PER_LEVEL)) == 0, F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0))
            for k in range(SUBSETS)]
    members = bits[0]
    for bit in bits[1:]:
        members = members.bitwiseOR(bit)
    return terms_between(docs, LEAST_SHARE, MOST_SHARE).select("term", members.alias("members"), F.hash("term").alias("code"))


def fingerprints(texts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``terms`` (how many lexicon terms a text has) and ``codes`` (a hash for each subset) of every text.

    Distinct hashes are combined by exclusive or, which gives the same for any
    order, so no term list is sorted or gathered. A text without lexicon terms
    has the hash of the whole text in every place. If ``texts`` is partitioned by some
    of ``keys``, no row moves.
    """
    terms = texts.select(*keys, F.hash("text").alias("whole"), F.posexplode_outer(terms_of(F.col("text"))).alias("place", "term"))
    # Terms outside the lexicon change no hash; each text's first row keeps it in the result.
    found = terms.join(F.broadcast(lexicon), "term", "left").where("code IS NOT NULL OR coalesce(place, 0) = 0")
    codes = [F.bit_xor(F.when(F.getbit("members", F.lit(k)) == 1, F.col("code")).otherwise(F.lit(0))).alias(f"c{k}") for k in range(SUBSETS)]
    return found.groupBy(*keys, "whole").agg(F.count("code").alias("terms"), *codes).select(
        *keys, "terms", F.when(F.col("terms") > 0, F.array(*[f"c{k}" for k in range(SUBSETS)]))
        .otherwise(F.array_repeat("whole", SUBSETS)).alias("codes"))


def likeness(codes: Column, terms: Column, other_codes: Column, other_terms: Column) -> Column:
    """Share of equal hashes (0 to 1) among the subsets in which either text has terms.

    Only subsets so sparse that the longer text has about four terms or fewer in them
    count: there, agreement is as likely as a term is shared.
    """
    dense = F.greatest(F.lit(0), F.least(F.lit(LEVELS - 2), F.ceil(F.log2(F.greatest(terms, other_terms, F.lit(1)) / 2.0)) - 2)) * PER_LEVEL
    pairs = F.filter(F.slice(F.arrays_zip(codes.alias("a"), other_codes.alias("b")), dense.cast("int") + 1, F.lit(SUBSETS)),
                     lambda pair: (pair["a"] != 0) | (pair["b"] != 0))
    same = F.size(F.filter(pairs, lambda pair: pair["a"] == pair["b"]))
    return F.when(codes == other_codes, 1.0).otherwise(F.coalesce(F.try_divide(same.cast("double"), F.size(pairs)), F.lit(0.0)))


def _slice(bounds: list[int]) -> tuple[Column, Column]:
    """The slice of a ``doc_id`` (how many of the ascending ``bounds`` are below it), and whether it is a bound."""
    # Two short searches instead of one over all bounds.
    step = int(len(bounds) ** 0.5) + 1
    groups = [bounds[k:k + step] for k in range(0, len(bounds), step)] or [[]]
    longs = "array<long>"
    group = F.size(F.filter(F.array(*[F.lit(one[-1]) for one in groups[:-1]]).cast(longs), lambda bound: bound < F.col("doc_id")))
    inner = F.element_at(F.array(*[F.array(*map(F.lit, one)).cast(longs) for one in groups]), group + 1)
    return group * step + F.size(F.filter(inner, lambda bound: bound < F.col("doc_id"))), F.array_contains(inner, F.col("doc_id"))


def with_next(docs: DataFrame) -> DataFrame:
    """``slice``, ``row`` (a number of its own for every row), ``doc_id``, ``text``, and ``next_row`` and ``next_text`` of the document before it.

    The order is that of ``doc_id``, then ``text``, with null ids first; the
    first document's next is the last one. Documents are dealt to slices of
    neighbouring ids, whose bounds are ids of documents; the document at a
    bound is also put in front of the following slice. So texts move once, and
    no task sees more than a slice. Rows that share an id, or have none, are in
    one slice. Null texts are empty.
    """
    count, last = docs.agg(F.count("*"), F.max("doc_id")).first()
    slices, known = min(count // SLICE_ROWS + 1, MOST_SLICES), docs.where("doc_id IS NOT NULL")
    cuts = known.approxQuantile("doc_id", [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    # Quantiles are doubles and miss most ids above 2^53, so the largest id up to each of them is the bound.
    near, _ = _slice(sorted({min(int(cut), 2 ** 63 - 1) for cut in cuts}))
    bounds = sorted({row[0] for row in known.groupBy(near.alias("near")).agg(F.max("doc_id").alias("bound")).select("bound").collect()} - {last}) if cuts else []
    own, at_bound = _slice(bounds)

    def place(number: Column, order: int) -> Column:
        return F.struct(number.cast("int").alias("slice"), F.lit(order).alias("order"))

    places = F.when(at_bound, F.array(place(own, 1), place(own + 1, 0))) \
        .when(F.col("doc_id").eqNullSafe(F.lit(last)), F.array(place(own, 1), place(F.lit(0), 0))) \
        .otherwise(F.array(place(own, 1)))
    # Rows count from the end of their slice: the one in front of a slice is number 1 of the slice before.
    backwards = Window.partitionBy("slice").orderBy(F.desc("order"), F.desc("doc_id"), F.desc("text"))
    row = F.shiftleft(F.col("slice").cast("long"), 32) + F.row_number().over(backwards)
    before = F.shiftleft(F.pmod(F.col("slice").cast("long") - 1, F.lit(len(bounds) + 1)), 32) + 1
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places).alias("place")).select("doc_id", "text", "place.*") \
        .repartitionById(len(bounds) + 1, "slice").select("slice", "doc_id", "text", "order", row.alias("row"), F.when(F.lead("order").over(backwards) == 0, before).otherwise(row + 1).alias("next_row"),
                F.lead("text").over(backwards).alias("next_text")) \
        .where("order = 1").drop("order")


def edit_resistance(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy of it whose last third is replaced by the start of the next document.

    The next document is the one before it in ``doc_id`` order. Returns for every row
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints as text, and the
    likeness of the document's fingerprint to that of its edited copy
    (``near_edited``) and of the next document (``near_next``).
    """
    third = F.floor(F.char_length("text") / 3).cast("int")
    both = with_next(docs).select(
        "slice", "row", "next_row", "doc_id", "text", F.concat(F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 3) as int))"),
                                              F.substring("next_text", F.lit(1), third)).alias("edited")) \
        .select("slice", "row", "next_row", "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                                  F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("one")) \
        .select("slice", "row", "next_row", "doc_id", "n_chars", "edited_sha256", "one.*")
    found = saved(fingerprints(both, _lexicon(docs), ["slice", "row", "next_row", "doc_id", "n_chars", "edited_sha256", "is_edited"]).drop("slice"), "fingerprints")
    whole = found.where("NOT is_edited")
    edited = found.where("is_edited").select("row", F.col("codes").alias("edited_codes"), F.col("terms").alias("edited_terms"))
    following = whole.select(F.col("row").alias("next_row"), F.col("codes").alias("next_codes"), F.col("terms").alias("next_terms"))

    def shown(codes: str) -> Column:
        return F.array_join(F.transform(codes, lambda code: F.hex(code.bitwiseAND(F.lit(0xFFFFFFFF)))), ".")

    return whole.join(edited, "row").join(following, "next_row").select(
        "doc_id", "n_chars", "edited_sha256", shown("codes").alias("fingerprint"), shown("edited_codes").alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("terms"), F.col("edited_codes"), F.col("edited_terms")).alias("near_edited"),
        likeness(F.col("codes"), F.col("terms"), F.col("next_codes"), F.col("next_terms")).alias("near_next"))
