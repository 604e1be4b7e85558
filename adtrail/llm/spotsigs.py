"""Document fingerprints from chains of content words behind common words.

Common words occur everywhere in running text but rarely in menus and other
boilerplate.  Each one anchors a signature: itself and the next content words.
Tables, lists and other languages have long stretches without a common word.  There
words picked by their hash end a signature each, which holds all words since the last
one, so that every word of a text counts.  Edits change only the signatures they touch, so the
share of common signatures (Jaccard) tells how alike two texts are.  Everything runs
as Spark expressions.

Sets of signatures that are much alike are found without comparing all: such sets
have similar sizes, and share one of their rarest signatures.  So sets are
partitioned by size and rare signature, and only those that meet are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.components import connected_components
from adtrail.llm.expressions import let
from adtrail.sources.scratch import Scratch

#: Frequent function words of English, French, German and Spanish.
ANCHORS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "au", "aux", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "ou", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "es", "für", "ist", "mit", "nicht", "sie", "und", "von", "zu",
    "como", "con", "del", "el", "los", "las", "no", "para", "por", "se", "su", "y",
)
#: Content words in a signature.
CHAIN = 2
#: One in so many words ends a signature where no common word is near.
PICKED = 8
#: Share of common signatures that makes two texts near copies.
MIN_LIKENESS = 0.8
#: Classes of signatures that are counted together to tell rare ones from common ones.
COUNTED_CLASSES = 1 << 14
#: Members of its leader's class that a set tries before it meets all others.
TRIED_MEMBERS = 16


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of signatures of a text, as array<int> hashes.

    The start of a text counts as an anchor too.  Words that lie more than ``chain``
    words behind the last anchor are cut behind one in PICKED of them, by its hash, and
    before the next anchor; each stretch makes a signature.
    So every word is in a signature; a text without words but not empty has its own
    hash.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")

    def of_words(w: Column) -> Column:
        places = F.filter(
            F.transform(w, lambda x, i: F.when(x.isin(*ANCHORS), i).otherwise(-1)), lambda i: i >= 0
        )
        content = F.filter(w, lambda x: ~x.isin(*ANCHORS))

        def chains(v: Column) -> Column:
            # Before the j-th anchor, at word i, stand i - j content words.
            following = lambda at: [F.get(v["content"], at + k) for k in range(chain)]
            # Words out of reach of the anchor at word i, up to the next anchor.
            first = lambda i: i + chain + 1
            end = lambda j: F.coalesce(F.get(v["places"], j), F.size(w))
            none = F.expr("cast(array() as array<bigint>)")
            picked = lambda i, j: F.filter(
                F.sequence(first(i), end(j) - 1), lambda k: (F.xxhash64(F.get(w, k)) % PICKED == 0) | (k == end(j) - 1)
            )
            stretches = lambda i, j: let(
                picked(i, j),
                lambda ends: F.transform(
                    ends,
                    lambda last, n: let(
                        F.when(n > 0, F.get(ends, n - 1) + 1).otherwise(first(i)),
                        lambda start: F.xxhash64(F.slice(w, start + 1, last - start + 1)),
                    ),
                ),
            )
            unreached = lambda i, j: F.when(first(i) < end(j), stretches(i, j)).otherwise(none)
            return F.concat(
                F.flatten(F.transform(F.concat(F.array(F.lit(-1)), v["places"]), unreached)),
                F.array(F.xxhash64(F.lit(""), *following(F.lit(0)))),
                F.transform(v["places"], lambda i, j: F.xxhash64(F.get(w, i), *following(i - j))),
            )

        return let(F.struct(places.alias("places"), content.alias("content")), chains)

    hashes = let(
        words,
        lambda w: F.when(F.size(w) > 0, of_words(w))
        .when(text != "", F.array(F.xxhash64(text)))
        .otherwise(F.expr("cast(array() as array<bigint>)")),
    )
    return F.array_sort(F.array_distinct(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))))


def fingerprint(signed: Column) -> Column:
    """A set of signatures as text: eight hex digits for each."""
    return F.array_join(F.transform(signed, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        let(common, lambda c: c / (F.size(a) + F.size(b) - c))
    )


def _rarest(sets: DataFrame, least: float) -> Column:
    """The rarest signatures of a set, of which two sets share one if their likeness is ``least`` or more.

    Any fixed order of signatures would do; with common ones last, few sets meet.
    """
    classes = sets.sparkSession.range(COUNTED_CLASSES).select(F.col("id").cast("int").alias("class"))
    found = sets.select(F.explode("signatures").alias("signature"))
    counts = found.groupBy((F.col("signature") % COUNTED_CLASSES).alias("class")).count()
    ordered = F.array_sort(F.collect_list(F.struct("class", F.coalesce("count", F.lit(0)).alias("count"))))
    # A constant in the plan: its size is that of the classes, whatever the input.
    row = classes.join(counts, "class", "left").agg(F.array_join(F.transform(ordered, lambda c: c["count"].cast("string")), ","))
    counted = F.split(F.lit(row.first()[0]), ",").cast("array<bigint>")
    ranked = F.transform("signatures", lambda s: F.struct(F.get(counted, s % COUNTED_CLASSES).alias("count"), s.alias("signature")))
    # All but the signatures that a like set must share, and one more.
    taken = F.size("signatures") - F.ceil(F.size("signatures") * least - 1e-9) + 1
    return F.slice(F.array_sort(ranked), 1, taken.cast("int"))["signature"]


def _alike(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``, and the size of b's set) whose sets are alike enough."""
    first = sets.select(F.col("node").alias("a"), F.col("signatures").alias("of_a"))
    second = sets.select(F.col("node").alias("b"), F.col("signatures").alias("of_b"))
    size = F.size("of_a")
    possible = F.least(size, "size") >= F.greatest(size, "size") * least - 1e-9
    near = likeness(F.col("of_a"), F.col("of_b")) >= least - 1e-9
    return pairs.distinct().join(first, "a").where(possible).join(second, "b").where(near).select("a", "b")


def with_classes(signed: DataFrame, least: float = MIN_LIKENESS) -> DataFrame:
    """Add ``class_id``, the smallest doc_id reachable over texts with a likeness of ``least`` or more.

    Takes ``doc_id`` and ``signatures``; other columns but ``set_key`` stay as they are.  Texts without
    signatures form one class.  A null doc_id keeps its row; it names no class and
    links no others, but joins the class of rows with equal signatures.

    Sets that meet in a partition are first compared with one of them, its leader.
    Those left outside the leader's class try a few more members of it, and only the
    ones still outside are compared with all others.  So most of a large group of near
    copies takes few comparisons each, and no link between classes is missed.
    """
    scratch = Scratch(signed.sparkSession, "signatures")
    signed = scratch.keep(signed.drop("class_id").withColumn("set_key", F.xxhash64("signatures")), "signed")
    sets = scratch.keep(
        signed.groupBy("set_key").agg(F.min("doc_id").cast("long").alias("node"), F.any_value("signatures").alias("signatures")),
        "sets",
    )
    named = sets.where("node IS NOT NULL AND size(signatures) > 0")
    # Sizes of like sets lie in the same band or in neighbouring ones.
    band = F.floor(F.log(F.size("signatures")) / -math.log(least * 0.99))
    cells = named.select(
        "node", F.size("signatures").alias("size"), band.alias("band"), F.posexplode(_rarest(named, least)).alias("at", "signature")
    )
    above = F.explode(F.array(F.lit(0), F.lit(1))).alias("above")
    cells = cells.select("*", above).select(
        # Signatures from this one on: two sets that share no rarer one have no more in common.
        "node", "size", (F.col("size") - F.col("at")).alias("rest"), "above", F.xxhash64("signature", F.col("band") + F.col("above")).alias("cell")
    )
    first = [F.min("node").alias("a_node"), *[F.min_by(c, "node").alias(f"a_{c}") for c in ("size", "rest")]]
    # Two like sets can have enough in common from their rarest common signature on.
    enough = F.least("a_rest", "rest") >= (F.col("a_size") + F.col("size")) * (least / (1 + least)) - 1e-9
    leaders = scratch.keep(cells.groupBy("cell").agg(*first, F.max("node").alias("last")).where("a_node < last").drop("last"), "leaders")
    met = cells.join(leaders, "cell").where("node != a_node").withColumn("compared", enough)
    met = scratch.keep(met.withColumnRenamed("a_node", "leader").drop("a_size", "a_rest"), "met")
    scratch.drop("leaders")
    led = met.where("compared").select(F.col("leader").alias("a"), F.col("node").alias("b"), "size")
    links = scratch.keep(_alike(led, named, least), "links")

    def placed(links: DataFrame) -> DataFrame:
        """The sets that met, with their own class and that of their leader."""
        found = connected_components(links)
        classes = lambda node, name: found.select(F.col("node").alias(node), F.col("component").alias(name))
        known = met.join(classes("node", "own"), "node", "left").join(classes("leader", "led"), "leader", "left")
        return known.select("cell", "node", "size", "rest", "above", F.coalesce("own", "node").alias("own"), F.coalesce("led", "leader").alias("led"))

    # Most sets outside their leader's class are near another member of it: try a few.
    known = placed(links)
    some = known.where("own = led").groupBy("cell", F.pmod(F.xxhash64("node"), F.lit(TRIED_MEMBERS))).agg(*first)
    tried = known.where("own != led").join(some, "cell").where(enough).select(F.col("a_node").alias("a"), F.col("node").alias("b"), "size")
    links = links.unionByName(scratch.keep(_alike(tried, named, least), "tried"))

    known = placed(links)
    outside = known.where("own != led").select("cell", *[F.col(c).alias(f"a_{c}") for c in ("node", "own", "size", "rest", "above")])
    # Two outsiders meet once, an outsider and a member of the leader's class too; sets of one band meet in that band.
    once = ((F.col("own") == F.col("led")) | (F.col("a_node") < F.col("node"))) & (F.col("a_above") + F.col("above") < 2)
    others = outside.join(known, "cell").where((F.col("a_own") != F.col("own")) & enough & once)
    more = _alike(others.select(F.col("a_node").alias("a"), F.col("node").alias("b"), "size"), named, least)
    final = connected_components(links.unionByName(scratch.keep(more, "more")))
    for name in ("met", "links", "tried", "more"):
        scratch.drop(name)
    labels = sets.join(final, "node", "left").select("set_key", F.coalesce("component", "node").alias("class_id"))
    return signed.join(labels, "set_key").drop("set_key")
