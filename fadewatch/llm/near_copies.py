"""Near-duplicate documents by Order MinHash.

A text is the sequence of its five-word shingles, each labelled with how often it occurred before. For
each of ``sketches`` hash functions the two labelled shingles with the smallest hashes are kept in the
order in which they stand in the text. Equal sketches are likely between texts that agree in content
and order, and unlikely between texts that only share a passage.

Equal texts are one node. In every group of texts with an equal sketch, each is first compared with the
group's smallest node; groups of two and three consecutive sketches add pairs that share more than a
common passage. Candidates are verified by banded alignment: similarity is the number of shingles in the
longest common subsequence, divided by the number of shingles in either text. Verified links make classes
by connected components.

Members of a group may be similar to each other but not to that node. While a group spans several classes,
another member is compared with those of the other classes, as long as that at least halves the pairs that
are left. Then texts with too many shingles that no other text has are left out, and the pairs of the others
across classes are compared, the likeliest first, except those whose shingle counts rule out the threshold and, where a group has many, those whose classes were linked meanwhile. So two texts
with an equal sketch and a similarity of at least the threshold share a class.

At a similarity of 0.8 a pair misses all 16 sketches with a probability below 1e-6.

Words are compared in lower case (A-Z) and without ASCII punctuation. Texts are told apart by 64-bit
hashes, not by doc_id. Defined cases: null and empty texts are copies of each other; texts under five words
have no near copies, only equal ones; different texts with one doc_id are judged apart; a row without a
doc_id represents its class only if no other row can, and class_id is then null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fadewatch.llm.graph import components
from fadewatch.llm.tables import join_groups, map_batches, stored
from fadewatch.llm.words import mix, split_words, text_of_windows, text_slices, window_hashes

SHINGLE, THRESHOLD, SKETCHES, DEPTH = 5, 0.8, 16, 3
BINS, BLOCK, TASK_ROWS = 256, 512, 5_000
BLOCK_SHINGLES, FEW = 1 << 22, 100  # shingles of a part of a group; pairs that are compared even if their classes are linked
NO_ID = -(2**63)  # stands for a missing doc_id in joins


def _labelled(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hash of each shingle with its occurrence number in its text."""
    owned = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(owned, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = owned[order[1:]] != owned[order[:-1]]
    starts = np.flatnonzero(new)
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return mix(hashes + occurrence * np.uint64(0xA0761D6478BD642F))


def _sketches(labelled: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """(text, hash function): the two smallest shingles in text order, as one hash. first: where texts start."""
    lengths, out = np.diff(np.append(first, len(labelled))), np.empty((len(first), count), np.uint64)
    for k in range(count):
        keys = mix(labelled ^ np.uint64((k + 1) * 0x2545F4914F6CDD1D % 2**64))
        least = np.minimum.reduceat(keys, first)
        at_least = np.flatnonzero(keys == np.repeat(least, lengths))
        keys[at_least] = np.iinfo(np.uint64).max
        second = np.minimum.reduceat(keys, first)
        at_second = np.flatnonzero(keys == np.repeat(second, lengths))
        owner = np.searchsorted(first, at_second, "right") - 1
        place = np.zeros(len(first), np.int64)
        place[owner] = at_second
        swapped = place < at_least[np.searchsorted(at_least, first)]
        out[:, k] = mix(np.where(swapped, second, least) * np.uint64(31) + np.where(swapped, least, second))
    return out


def _sketch_rows(size: int, count: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: list = [None] * batch.num_rows
        for row, data, offsets in text_slices(batch["text"]):
            words = split_words(data, offsets, lower=True, letters_only=True)
            text, whole = text_of_windows(words.first, size)
            text, hashes = text[whole], window_hashes(words.hashes, size)[whole]
            if len(text):
                first = np.flatnonzero(np.diff(text, prepend=-1))
                for t, sketch in zip(text[first], _sketches(_labelled(hashes, text), first, count), strict=True):
                    found[row + t] = sketch.view(np.int64)
        sketches = pa.array(found, pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["node"], sketches], ["doc_id", "node", "sketches"])

    return change


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Common subsequence of a and b over their union; 0 if that is below the threshold.

    The table of alignment lengths is kept as one bit per place of a, and only the band around the
    diagonal that a similar pair can reach is filled.
    """
    if min(len(a), len(b)) < threshold * max(len(a), len(b)) or not len(a):
        return 0.0
    ahead = 0
    while ahead < min(len(a), len(b)) and a[ahead] == b[ahead]:
        ahead += 1
    rest_a, rest_b = a[ahead:], b[ahead:]
    behind = 0
    while behind < min(len(rest_a), len(rest_b)) and rest_a[-1 - behind] == rest_b[-1 - behind]:
        behind += 1
    rest_a, rest_b = rest_a[: len(rest_a) - behind].tolist(), rest_b[: len(rest_b) - behind].tolist()
    band = int((1 - threshold) * max(len(a), len(b))) + 1
    places: dict[int, int] = {}
    for i, shingle in enumerate(rest_a):
        places[shingle] = places.get(shingle, 0) | 1 << i
    full = (1 << len(rest_a)) - 1
    row, window = full, (1 << (2 * band + 1)) - 1
    for j, shingle in enumerate(rest_b):
        if match := places.get(shingle, 0):
            match &= window << (j - band) if j >= band else window >> (band - j)
            row = (row + (row & match) | row & ~match) & full
    common = ahead + behind + len(rest_a) - row.bit_count()
    similarity = common / (len(a) + len(b) - common)
    return similarity if similarity >= threshold - 1e-9 else 0.0


def _shingles(column: pa.Array, size: int) -> list[np.ndarray]:
    found = []
    for _, data, offsets in text_slices(column):
        words = split_words(data, offsets, lower=True, letters_only=True)
        found += [window_hashes(words.hashes[a:b], size) for a, b in zip(words.first, words.first[1:])]
    return found


def _verify(size: int, threshold: float):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        pairs = zip(_shingles(batch["text_a"], size), _shingles(batch["text_b"], size), strict=True)
        similarity = pa.array([aligned_similarity(a, b, threshold) for a, b in pairs], pa.float64())
        return pa.RecordBatch.from_arrays([batch["a"], batch["b"], similarity], ["a", "b", "similarity"])

    return change


def _group_keys(count: int, depth: int) -> Column:
    """The keys of all groups of up to depth consecutive sketches that a node is in."""
    return F.array(*(
        F.xxhash64(F.lit(k), *(F.col("sketches")[(k + d) % count] for d in range(run + 1))) for k in range(count) for run in range(depth)
    ))


def _in_groups(nodes: DataFrame, count: int, depth: int) -> DataFrame:
    """(key, node) for every group that a node is in."""
    return nodes.where("sketches is not null").select(F.explode(_group_keys(count, depth)).alias("key"), "node")


def _with_smallest(keys: DataFrame) -> DataFrame:
    """(key, node, b) for the other members of each group; b is its smallest node."""
    groups = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").drop("last")
    return join_groups(keys, groups, "key").where("node > b")


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and the text's number, node."""
    return docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))


def _texts_of(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, text) of the wanted nodes, read from the row with the smallest doc_id that has the text."""
    rows = nodes.join(wanted.distinct(), "node").select("node", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"))
    texts = _keyed(docs).select("node", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    return texts.join(rows, ["node", "id"]).select("node", "text").dropDuplicates(["node"])


def _verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Those of the pairs (a, b) that are similar, with their similarity."""
    pairs = stored(pairs.distinct(), "candidates")
    ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select(F.col("b").alias("node")))
    texts = stored(_texts_of(docs, nodes, ends), "candidate-texts")
    left = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = left.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    similar = map_batches(both, _verify(size, threshold), "a long, b long, similarity double").where("similarity > 0")
    return stored(similar, "verified")


def _profile_rows(size: int):
    """Per text its labelled shingles, their number, and how many fall into each of BINS bins, 255 at most."""

    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, profiles, labelled = [], [], []
        for shingles in _shingles(batch["text"], size):
            bins = np.bincount((mix(shingles) % np.uint64(BINS)).astype(np.int64), minlength=BINS)
            lengths.append(len(shingles))
            profiles.append(np.minimum(bins, 255).astype(np.uint8).tobytes())
            labelled.append(_labelled(shingles, np.zeros(len(shingles), np.int64)).view(np.int64))
        columns = [batch["node"], pa.array(lengths, pa.int64()), pa.array(profiles, pa.binary()), pa.array(labelled, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["node", "length", "profile", "labelled"])

    return change


def _shingle_rows(size: int):
    def change(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = pa.array([s.view(np.int64) for s in _shingles(batch["text"], size)], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([batch["node"], shingles], ["node", "shingles"])

    return change


def _likeness(first: np.ndarray, second: np.ndarray, lengths: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """The highest similarity that pairs can have: no more shingles are common than their bins have in common."""
    found = np.zeros(len(first))
    above = lengths - profiles.sum(1, dtype=np.int64)  # shingles that full bins do not show
    for at in range(0, len(first), 1 << 15):
        a, b = first[at : at + (1 << 15)], second[at : at + (1 << 15)]
        common = np.minimum(profiles[a], profiles[b]).sum(1, dtype=np.int64) + np.minimum(above[a], above[b])
        found[at : at + (1 << 15)] = common / np.maximum(lengths[a] + lengths[b] - common, 1)
    return found


MEMBER = "key long, i int, j int, own int, node long, class long, length long, profile binary, groups array<long>"


def _pairs_across(rows: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block (key, i, j) the places of pairs of different classes that can reach the threshold, the likeliest first.

    Two texts that share several groups are a pair only in the one with the smallest key.
    """
    key, i, j, own, node, group, lengths = (rows[c].to_numpy() for c in ("key", "i", "j", "own", "node", "class", "length"))
    profiles = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.uint8).reshape(-1, BINS)
    groups = pc.list_flatten(rows["groups"]).to_numpy().reshape(len(rows), -1)
    order = np.lexsort((node, j, i, key))
    changes = np.any([np.diff(c[order]) != 0 for c in (key, i, j)], axis=0)
    for at in np.split(order, np.flatnonzero(changes) + 1):
        fits = np.minimum.outer(lengths[at], lengths[at]) >= (threshold - 1e-9) * np.maximum.outer(lengths[at], lengths[at])
        fits &= (group[at][:, None] != group[at]) & (node[at][:, None] > node[at])
        if i[at[0]] != j[at[0]]:
            fits &= own[at][:, None] != own[at]
        for column in groups[at].T:
            fits &= (column[:, None] != column) | (column >= key[at[0]])
        a, b = (at[side] for side in np.nonzero(fits))
        likeness = _likeness(a, b, lengths, profiles)
        likeliest = np.argsort(-likeness, kind="stable")[: np.count_nonzero(likeness >= threshold - 1e-9)]
        yield a[likeliest], b[likeliest]


def _with_candidates(threshold: float):
    """The members of blocks that are in a pair worth comparing."""

    def run(rows: pa.Table) -> pa.Table:
        wanted = [np.unique(np.append(a, b)) for a, b in _pairs_across(rows, threshold)]
        return rows.select([c.split()[0] for c in MEMBER.split(", ")]).take(np.concatenate(wanted))

    return run


def _joining_links(threshold: float):
    """Verified links (a, b, similarity) that join the classes of blocks; members come with their shingles."""

    def run(rows: pa.Table) -> pa.Table:
        node, group = rows["node"].to_pylist(), rows["class"].to_pylist()
        ends = np.cumsum(pc.list_value_length(rows["shingles"]).to_numpy(), dtype=np.int64)
        shingles = np.split(pc.list_flatten(rows["shingles"]).to_numpy(), ends[:-1])
        joined: dict[int, int] = {}  # class: a smaller one that it is linked to

        def smallest(name: int) -> int:
            while (smaller := joined.get(name, name)) != name:
                joined[name] = joined.get(smaller, smaller)
                name = smaller
            return name

        found = []
        for firsts, seconds in _pairs_across(rows, threshold):
            for a, b in zip(firsts.tolist(), seconds.tolist(), strict=True):
                low, high = sorted((smallest(group[a]), smallest(group[b])))
                if low == high and len(firsts) > FEW:
                    continue
                if similarity := aligned_similarity(shingles[a], shingles[b], threshold):
                    found.append((node[a], node[b], similarity))
                    joined[high] = low
        columns = zip(*found, strict=True) if found else ((), (), ())
        types = {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
        return pa.table({name: pa.array(c, t) for (name, t), c in zip(types.items(), columns, strict=True)})

    return run


def _with_shared_shingles(profiles: DataFrame, threshold: float) -> DataFrame:
    """Those of the texts of which so many shingles occur in other texts too that one of these can reach the threshold."""
    shingles = profiles.select("node", F.explode("labelled").alias("shingle")).groupBy("shingle")
    alone = shingles.agg(F.count("*").alias("texts"), F.min("node").alias("node")).where("texts = 1").groupBy("node").agg(F.count("*").alias("alone"))
    shared = F.col("length") - F.coalesce("alone", F.lit(0))
    return profiles.join(alone, "node", "left").where(shared >= (threshold - 1e-9) * F.col("length")).drop("alone", "labelled")


def _linked_across(docs: DataFrame, nodes: DataFrame, members: DataFrame, size: int, threshold: float, count: int) -> DataFrame:
    """Verified links that join the classes within each group; members has key, node and class.

    Texts with too many shingles of their own are left out first. A large group is dealt to parts of about BLOCK
    members, fewer if they are long, and each block compares two parts. Only texts that shingle counts leave a
    possible pair are read for it.
    """
    schema = "node long, length long, profile binary, labelled array<long>"
    profiles = stored(map_batches(_texts_of(docs, nodes, members.select("node")), _profile_rows(size), schema), "profiles")
    able = _with_shared_shingles(profiles, threshold).join(nodes.select("node", _group_keys(count, 1).alias("groups")), "node")
    members = stored(members.join(able, "node"), "able-members")
    share = F.greatest(F.count("*") / BLOCK, F.sum("length") / BLOCK_SHINGLES)
    parts = members.groupBy("key").agg(F.ceil(share).cast("int").alias("parts"), F.count("*").alias("n"), F.min("class") < F.max("class"))
    parts = stored(parts.toDF("key", "parts", "n", "split").where("split").drop("split"), "parts")
    dealt = join_groups(members, parts.drop("n"), "key").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    dealt = dealt.select([c.split()[0] for c in MEMBER.split(", ")])

    def in_tasks(rows: DataFrame, tasks: int) -> GroupedData:
        return rows.withColumn("task", F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks))).groupBy("task")

    total = parts.agg(F.sum(F.col("n") * F.col("parts"))).first()[0] or 0
    near = in_tasks(dealt, total // TASK_ROWS + 1).applyInArrow(_with_candidates(threshold), MEMBER)
    near = stored(near, "candidates")
    rows, shingles = near.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    texts = map_batches(_texts_of(docs, nodes, near.select("node")), _shingle_rows(size), "node long, shingles array<long>")
    placed = in_tasks(near.join(texts, "node"), max(rows // BLOCK, shingles // BLOCK_SHINGLES) + 1)
    return stored(placed.applyInArrow(_joining_links(threshold), "a long, b long, similarity double"), "verified")


def near_copy_links(
    docs: DataFrame, members: DataFrame, size: int, threshold: float, count: int, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Verified links (a, b, similarity) between nodes, and the class (node, component) of each linked node.

    members has node, sketches, doc_id and first_id, the smallest doc_id of the node.
    """
    nodes = members.where("doc_id <=> first_id").dropDuplicates(["node"])
    links = _verified(docs, nodes, _with_smallest(_in_groups(nodes, count, depth)).select(F.col("node").alias("a"), "b"), size, threshold)
    waiting = _with_smallest(_in_groups(nodes, count, 1)).select("key", "node")
    before, joining = None, links.select("a", "b")
    while True:
        classes = components(joining)
        known = classes.toDF("a", "b")
        placed = waiting.join(classes, "node", "left").select("key", "node", F.coalesce("component", "node").alias("class"))
        pivot = F.min_by(F.struct("node", "class"), F.xxhash64("node", "key")).alias("pivot")
        groups = placed.groupBy("key").agg(pivot, F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
        split = stored(join_groups(placed, groups.select("key", "pivot"), "key"), "split-groups")
        shares = split.groupBy("key", "class").agg(F.count("*").cast("double").alias("n"))
        sizes = shares.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
        rows, across = sizes.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
        if not rows:
            return links, classes
        if across <= 4 * rows or before and across > before / 2:
            last = _linked_across(docs, nodes, split.select("key", "node", "class"), size, threshold, count)
            if last.isEmpty():
                return links, classes
            return links.unionAll(last), components(known.unionAll(last.select("a", "b")))
        before = across
        others = split.where("class != pivot.class")
        pairs = others.select(F.greatest("node", "pivot.node").alias("a"), F.least("node", "pivot.node").alias("b"))
        found = _verified(docs, nodes, pairs, size, threshold)
        links, joining = links.unionAll(found), known.unionAll(found.select("a", "b"))
        waiting = split.where("node != pivot.node").select("key", "node")


def near_copies(
    docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE, sketches: int = SKETCHES, depth: int = DEPTH
) -> DataFrame:
    """Per row: doc_id, text_key, class_id (the smallest doc_id of its class), n_links and is_copy.

    text_key is the text's hash. n_links counts verified links to other texts. is_copy is false for one
    doc_id and text of each class; rows that repeat both are alike.
    """
    schema = "doc_id long, node long, sketches array<long>"
    sketched = stored(map_batches(_keyed(docs), _sketch_rows(size, sketches), schema), "sketches")
    smallest = sketched.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    members = stored(join_groups(sketched, smallest, "node"), "members")
    links, classes = near_copy_links(docs, members, size, threshold, sketches, depth)
    ends = links.select(F.col("a").alias("node")).unionAll(links.select(F.col("b").alias("node")))
    classes = classes.join(ends.groupBy("node").agg(F.count("*").alias("n_links")), "node")
    # the class of a text is named by its first document: by id, those without one last
    order = F.struct(F.col("first_id").isNull().alias("without"), F.col("first_id").alias("id"), F.col("node").alias("text"))
    own = stored(classes.join(smallest, "node").withColumn("first", order), "classes")
    first = own.groupBy("component").agg(F.min("first").alias("class_first"))
    named = join_groups(own, first, "component").select("node", "n_links", "class_first")
    found = F.coalesce("class_first", order)
    return (
        members.select("doc_id", "node", "first_id")
        .join(named, "node", "left")
        .select(
            "doc_id",
            F.col("node").alias("text_key"),
            found["id"].alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (~(F.col("doc_id").eqNullSafe(found["id"]) & (F.col("node") == found["text"]))).alias("is_copy"),
        )
    )
