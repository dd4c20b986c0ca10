"""Document fingerprints: a Merkle tree over sections, paragraphs and pieces of a text.

Sections are separated by an empty line, paragraphs by a line feed. A paragraph is cut into pieces after
every word whose hash is divisible by PIECE_WORDS, so that a word put in or taken out changes the pieces around it
and no others. A piece's node is its 64-bit hash, a paragraph's the SHA-256 of its pieces' nodes, a section's
that of its paragraphs' and the root that of its sections'. Equal roots mean equal texts, up to
colliding pieces; where roots differ, differing nodes lead to the edit.

A fingerprint is one string: the root, ":", and the sections between "/". A section is 16 digits of its node
and then its paragraphs, each "." with 8 digits of its node and 8 of every piece. Everything is
built from column functions.

Defined cases: a null text counts as empty and has one piece; words of over 64 characters are cut, so
texts without spaces have several pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.llm.tables import stored

WORD = r"[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]{1,64}+|$)"  # with the space before it; the last one may be space alone
PIECE_WORDS = 8


def leaves(text: Column) -> Column:
    """Nodes of the pieces of each paragraph of each section of a text. No paragraph has a line feed, so these mark the cuts."""

    def pieces(paragraph: Column) -> Column:
        words = F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0))
        ends = F.transform(words, lambda w: F.when(F.hash(F.trim(w)) % PIECE_WORDS == 0, F.concat(w, F.lit("\n"))).otherwise(w))
        return F.transform(F.split(F.array_join(ends, ""), "\n"), lambda piece: F.xxhash64(piece))

    return F.transform(F.split(text, "\n\n"), lambda section: F.transform(F.split(section, "\n"), pieces))


def branches(tree: Column) -> Column:
    """Sections of a tree of leaves, each an array of paragraphs with their node and the digits of their pieces."""

    def paragraph(nodes: Column) -> Column:
        digits = F.transform(nodes, lambda n: F.lpad(F.hex(n.bitwiseAND(0xFFFFFFFF)), 8, "0"))
        return F.struct(F.sha2(F.array_join(nodes.cast("array<string>"), ","), 256).alias("node"), F.array_join(digits, "").alias("pieces"))

    return F.transform(tree, lambda section: F.transform(section, paragraph))


def fingerprint(sections: Column) -> Column:
    """The string of a text's branches."""

    def written(section: Column) -> Column:
        paragraphs = F.transform(section, lambda p: F.concat(F.lit("."), F.left(p["node"], F.lit(8)), p["pieces"]))
        return F.concat(F.left(_node(section), F.lit(16)), F.array_join(paragraphs, ""))

    return F.concat_ws(":", F.sha2(F.array_join(F.transform(sections, _node), ""), 256), F.array_join(F.transform(sections, written), "/"))


def _node(section: Column) -> Column:
    return F.sha2(F.array_join(section["node"], ""), 256)


def changed_pieces(pairs: DataFrame, key: str, one: str, other: str) -> DataFrame:
    """Pieces of fingerprint one that fingerprint other lacks: key, section, paragraph and piece, counted from 0.

    Only branches whose nodes the other text lacks are followed down from the sections.
    """

    def sections(prints: str) -> DataFrame:
        parts = F.split(F.split_part(prints, F.lit(":"), F.lit(2)), "/")
        return pairs.select(key, F.posexplode(parts).alias("section", "branch"))

    def paragraphs(found: DataFrame) -> DataFrame:
        parts = F.split("branch", r"\.")
        return found.select(key, "section", F.posexplode(F.slice(parts, 2, F.size(parts))).alias("paragraph", "branch"))

    def pieces(found: DataFrame) -> DataFrame:
        digits = F.regexp_extract_all(F.expr("substr(branch, 9)"), F.lit("[0-9A-F]{8}"), F.lit(0))
        return found.select(key, "section", "paragraph", F.posexplode(digits).alias("piece", "branch"))

    def lacking(found: DataFrame, there: DataFrame) -> DataFrame:
        return found.join(there.select(key, "branch"), [key, "branch"], "left_anti")

    own, others = sections(one), sections(other)
    for deeper in (paragraphs, pieces):
        own, others = deeper(lacking(own, others)), deeper(lacking(others, own))
    return lacking(own, others).select(key, "section", "paragraph", "piece")


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct pieces of the richer text that the other text has too."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def next_ids(docs: DataFrame) -> DataFrame:
    """Per distinct doc_id: the next larger one (after the largest: the smallest) and max_chars.

    Ids are ranged over the tasks; one row per range links each range to the next.
    """
    lengths = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.length("text")).alias("max_chars"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(lengths.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()), "ids")
    starts = ranged.groupBy("part").agg(F.min("doc_id").alias("start"))
    every = Window.partitionBy()
    after = F.coalesce(F.lead("start").over(Window.orderBy("part")), F.min("start").over(every))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.join(starts.select("part", after.alias("after")), "part").select(
        "doc_id", F.coalesce(following, "after").alias("next_id"), "max_chars"
    )


def edited_fingerprints(docs: DataFrame, share: int = 4) -> DataFrame:
    """Fingerprint every text and an edit of it, and compare it with the edit and with the next text.

    The edit replaces the last 1/share of the characters by the beginning of the next document in
    ascending doc_id. Rows that share an id have the same next document; where the next id has
    several rows, the smallest text counts. A row without a doc_id has no next document: its edit is
    the text without its end, and near_next is null.
    """
    links = next_ids(docs).select(
        F.col("doc_id").cast("string").alias("of_key"),
        F.col("next_id").cast("string").alias("next_key"),
        F.floor(F.col("max_chars") / share).cast("int").alias("need"),
    )
    # both joins read the same two columns, so the texts are shuffled once
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    following = (
        texts.join(links, F.col("key") == F.col("next_key"))
        .select("of_key", F.left("text", "need").alias("begins"), F.flatten(F.flatten(leaves(F.col("text")))).alias("next_pieces"))
        .groupBy("of_key")
        .agg(F.min(F.struct("begins", "next_pieces")).alias("next"))
    )
    n, cut = F.length("text"), F.floor(F.length("text") / share).cast("int")
    edited = F.concat(F.left("text", n - cut), F.coalesce(F.left("next.begins", cut), F.lit("")))
    return (
        texts.join(following, F.col("key") == F.col("of_key"), "left")
        .select(F.when(F.col("key") != "", F.col("key").cast("long")).alias("doc_id"), "text", edited.alias("edited"), "next.next_pieces")
        .withColumns({"own": leaves(F.col("text")), "changed": leaves(F.col("edited"))})
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            branches(F.col("own")).alias("own_branches"),
            branches(F.col("changed")).alias("changed_branches"),
            F.flatten(F.flatten("own")).alias("own"),
            F.flatten(F.flatten("changed")).alias("changed"),
            "next_pieces",
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint(F.col("own_branches")).alias("fingerprint"),
            fingerprint(F.col("changed_branches")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("next_pieces")).alias("near_next"),
        )
    )
