"""Group near-duplicate documents: fast similarity sketches, banding, exact verification.

A document's distinct word shingles are thrown into the bins of a sketch,
round after round with a new hash function, until every bin is filled, so
short and long texts alike get full sketches whose agreement is concentrated
around the true similarity.  Bands of the sketch bring candidates together.
Every pair of a bucket that neither its sketches nor its sizes rule out is compared
there on full shingle sets, which only documents with such a partner bring along;
what leaves a bucket is how its components join, not its pairs.

Buckets too large for that are thinned out first: each document proposes only its
likeliest partners outside its own component, proposals are confirmed, components
are merged, and so on until a round finds hardly any more links.  Documents of one
component need not meet again.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormcell.llm.common import U64, hashed, mix, read_documents, texts_of, word_hashes
from stormcell.llm.graph import components
from stormcell.session import ship_package
from stormcell.sources.stored import stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
# 36 bands of 4 bins: a pair at the threshold shares no band with a probability of about one in a million.
BANDS, BAND_BINS = 36, 4
BINS = BANDS * BAND_BINS
# Sketches agree within four standard deviations of the similarity.
DEVIATION = (MIN_SIMILARITY * (1 - MIN_SIMILARITY) / BINS) ** 0.5
SLACK = 4 * DEVIATION
# Members of a bucket compared with each other at once; of a larger bucket each part meets every other.
DEAL = 1000
# A bucket of more parts is thinned out first, dealt anew in every round.
MOST_PARTS = 4
# Partners that a document proposes in such a bucket, round by round; the last number holds from then on.
PARTNERS = (1, 2, 4)


def shingle_set(text: bytes | None, memo, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; a shorter text is one shingle."""
    h = hashed((text or b"").lower().split(), memo)
    if not h.size:
        return h
    n = max(1, h.size - size + 1)
    total = np.full(n, min(h.size, size), U64)
    for i in range(min(size, h.size)):
        total = mix(total ^ h[i:i + n])
    return np.unique(total)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """A fast similarity sketch: the smallest hash in every bin, from the first round that fills it.

    In the first ``bins`` rounds a hash picks the bin; after them each round
    fills one bin with the smallest hash of all, so none stays empty.
    """
    out, empty = np.zeros(bins, U64), np.ones(bins, bool)
    top = U64(2**64 - 1)
    for r in range(2 * bins):
        h = mix(shingles, r + 1)
        if r < bins:
            new = np.full(bins, top, U64)
            np.minimum.at(new, (h % U64(bins)).astype(np.int64), h)
            fill = empty & (new != top)
            out[fill] = new[fill]
            empty &= ~fill
        elif empty[r - bins]:
            out[r - bins], empty[r - bins] = h.min(), False
        if not empty.any():
            break
    return out


def _sketched(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per document: set size, set digest, band keys, and one byte of every bin followed by two of every band key."""

    def run(batches):
        memo = word_hashes()
        for batch in batches:
            n, digest, keys, tails = [], [], [], []
            for t in texts_of(batch.column(1)):
                s = shingle_set(t, memo, size)
                n.append(s.size)
                digest.append(xxhash.xxh3_128_digest(s.tobytes()) if s.size else None)
                if s.size:
                    b = sketch(s, BINS)
                    key = np.arange(BANDS, dtype=U64)
                    for column in b.reshape(BANDS, BAND_BINS).T:
                        key = mix(key ^ column)
                    keys.append(key.view(np.int64))
                    tails.append((b >> U64(40)).astype(np.uint8).tobytes() + key.astype(np.uint16).tobytes())
                else:
                    keys.append(None)
                    tails.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(tails, pa.binary())],
                names=["doc", "n", "digest", "keys", "tails"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, "doc long, n long, digest binary, keys array<long>, tails binary")


def in_first_band(one: np.ndarray, others: np.ndarray, band: int) -> np.ndarray:
    """Whether ``band`` is the first band that a set shares with each of the others, all given by their tails."""
    same = (others[:, :BINS] == one[:BINS]).reshape(-1, BANDS, BAND_BINS).all(2)
    same &= np.ascontiguousarray(others[:, BINS:]).view(np.uint16) == one[BINS:].copy().view(np.uint16)
    return same.argmax(1) == band


def all_partners(groups: np.ndarray, tails: np.ndarray, sizes: np.ndarray, sides: np.ndarray, band: int, least: float):
    """Per set the places of its partners: all in other groups that neither sketch nor sizes rule out, in the first band shared.

    Where the sets have two sides, only pairs across them count.
    """
    across = bool(sides.any())
    right = np.flatnonzero(sides) if across else np.arange(len(groups))
    columns = np.ascontiguousarray(tails[right, :BINS].T)
    for at, i in enumerate(np.flatnonzero(sides == 0)):
        first = 0 if across else at + 1
        others = right[first:]
        alike = (columns[:, first:] == tails[i, :BINS, None]).sum(0, dtype=np.uint8)
        picks = others[(alike >= BINS * (least - SLACK)) & (groups[others] != groups[i])
                       & (np.minimum(sizes[others], sizes[i]) >= least * np.maximum(sizes[others], sizes[i]))]
        if picks.size:
            picks = picks[in_first_band(tails[i], tails[picks], band)]
        if picks.size:
            yield i, picks


def partners(nodes: np.ndarray, groups: np.ndarray, tails: np.ndarray, sizes: np.ndarray, band: int,
             least: float, most: int) -> list[tuple[int, int]]:
    """Pairs of nodes in different groups that each node proposes, by how many sketch bins agree.

    In the first round a node with similar partners names the smallest of
    them, so that all its buckets tend to agree; otherwise it names the best
    ``most`` that the sketch does not rule out.  A pair is proposed only in
    the first band that it shares.  Sets whose sizes alone rule out the
    similarity are never paired.
    """
    found = set()
    sure = BINS * min(0.99, least + DEVIATION)
    bins = tails[:, :BINS]
    first_here = lambda i, others: others[in_first_band(tails[i], tails[others], band)]

    for i in range(len(nodes)):
        alike = (bins == bins[i]).sum(1)
        alike[(groups == groups[i]) | (np.minimum(sizes, sizes[i]) < least * np.maximum(sizes, sizes[i]))] = 0
        picks = np.flatnonzero(alike >= BINS * (least - SLACK))
        if most > 1:
            picks = first_here(i, picks)
        clear = picks[alike[picks] >= sure]
        if clear.size and most == 1:
            picks = clear[np.argmin(nodes[clear])][None]
        else:
            picks = picks[np.lexsort((nodes[picks], -alike[picks]))][:most]
        if most == 1:
            picks = first_here(i, picks)
        found.update((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])) for j in picks)
    return list(found)


def _dealt(members: DataFrame) -> DataFrame:
    """``members`` with ``deal`` and ``side``, so that all of a bucket meet: those of one deal, or its two sides.

    Large buckets are cut into parts, and every two parts make a deal.  A
    component that fills whole parts has its own, which need not meet.
    """
    large = members.filter(F.col("members") > DEAL)
    held = large.groupBy("key", "component").agg(F.count("*").alias("own"))
    rest = held.groupBy("key").agg(F.sum(F.when(F.col("own") < DEAL, F.col("own")).otherwise(0)).alias("rest"))
    owners = held.filter(F.col("own") >= DEAL).withColumn("owner", F.col("component"))
    # Both have at most one row for every DEAL members.
    large = large.join(F.broadcast(rest), "key").join(F.broadcast(owners), ["key", "component"], "left")
    slots = F.greatest(F.ceil(F.coalesce("own", "rest") / DEAL), F.lit(1))
    large = large.withColumn("part", F.xxhash64("owner", F.pmod(F.xxhash64("node"), slots)))
    parts = large.select("key", "part", "owner").distinct()
    two = parts.join(parts.select("key", F.col("part").alias("other"), F.col("owner").alias("other_owner")), "key") \
        .filter("part <= other AND (owner IS NULL OR other_owner IS NULL OR owner <> other_owner)") \
        .withColumn("deal", F.xxhash64("part", "other"))
    sides = two.select("key", "part", "deal", F.lit(0).alias("side")) \
        .union(two.filter("part <> other").select("key", "other", "deal", F.lit(1)))
    return members.filter(F.col("members") <= DEAL).withColumns({"deal": F.lit(0).cast("long"), "side": F.lit(0)}) \
        .unionByName(large.drop("rest", "own", "owner").join(sides, ["key", "part"]).drop("part"))


def whole_buckets(batches):
    """The rows of ``key`` and ``deal``, sorted by them, in tables that each hold all rows of some buckets; and where these begin."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        table = pa.Table.from_batches(held) if held else None
        if not table:
            continue
        key, deal = table.column("key").to_numpy(), table.column("deal").to_numpy()
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(deal) != 0)) + 1
        # The last bucket may go on in the next batch.
        end = table.num_rows if batch is None else int(cuts[-1]) if cuts.size else 0
        if end:
            yield table.slice(0, end), [0, *(int(c) for c in cuts if c < end), end]
            held = table.slice(end).to_batches()


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("tails").to_pylist()), np.uint8).reshape(-1, BINS + 2 * BANDS)


def _pair_batch(pairs) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _by_bucket(members: DataFrame) -> DataFrame:
    return members.repartition("key", "deal").sortWithinPartitions("key", "deal", "node")


def _proposals(members: DataFrame, least: float, most: int) -> DataFrame:
    """Candidate pairs from ``members (key, deal, band, node, component, n, tails)``: each proposes its best ``most`` partners."""

    def run(batches):
        for table, cuts in whole_buckets(batches):
            node, group, band, size = (table.column(c).to_numpy() for c in ("node", "component", "band", "n"))
            tails, out = _sketches(table), set()
            for a, b in zip(cuts, cuts[1:]):
                for s in range(a, b, 2 * DEAL):
                    e = min(b, s + 2 * DEAL)
                    if e - s > 1:
                        out.update(partners(node[s:e], group[s:e], tails[s:e], size[s:e], band[s], least, most))
            yield _pair_batch(out)

    return _by_bucket(members).select("key", "deal", "band", "node", "component", "n", "tails").mapInArrow(run, "a long, b long")


def similar(x: np.ndarray, y: np.ndarray, least: float) -> bool:
    """Whether two sorted shingle sets reach the similarity."""
    if min(x.size, y.size) < least * max(x.size, y.size):
        return False
    both = x.size + y.size - np.union1d(x, y).size
    return 100 * both >= round(100 * least) * (x.size + y.size - both)


def _with_partners(members: DataFrame, least: float) -> DataFrame:
    """The rows of ``members`` with a partner in their deal that neither sketch nor sizes rule out."""
    members = _by_bucket(members).select("key", "deal", "side", "band", "node", "component", "n", "tails")

    def run(batches):
        for table, cuts in whole_buckets(batches):
            group, band, size, side = (table.column(c).to_numpy() for c in ("component", "band", "n", "side"))
            tails, found = _sketches(table), np.zeros(table.num_rows, bool)
            for a, b in zip(cuts, cuts[1:]):
                for i, picks in all_partners(group[a:b], tails[a:b], size[a:b], side[a:b], band[a], least):
                    found[a + i] = found[a + picks] = True
            yield from table.filter(pa.array(found)).to_batches()

    return members.mapInArrow(run, members.schema)


def _links_inside(members: DataFrame, least: float) -> DataFrame:
    """How links among all members of each deal join its components, from ``members`` with their ``shingles``.

    Every pair is compared on full sets unless earlier links of its deal
    already join it.  Each component is returned with the smallest one that
    it reaches, so at most one row a member comes out, however many pairs
    there are.
    """

    def run(batches):
        for table, cuts in whole_buckets(batches):
            group, band, size, side = (table.column(c).to_numpy() for c in ("component", "band", "n", "side"))
            tails, sets, out = _sketches(table), table.column("shingles").combine_chunks(), []
            for a, b in zip(cuts, cuts[1:]):
                joined = {g: g for g in group[a:b].tolist()}

                def top(g):
                    while joined[g] != g:
                        joined[g] = g = joined[joined[g]]
                    return g

                own = lambda i: np.frombuffer(sets[int(a + i)].as_buffer(), U64)
                for i, picks in all_partners(group[a:b], tails[a:b], size[a:b], side[a:b], band[a], least):
                    for j in picks:
                        one, other = top(int(group[a + i])), top(int(group[a + j]))
                        if one != other and similar(own(i), own(j), least):
                            joined[max(one, other)] = min(one, other)
                out += [(top(g), g) for g in joined if joined[g] != g]
            yield _pair_batch(out)

    return _by_bucket(members).select("key", "deal", "side", "band", "component", "n", "tails", "shingles").mapInArrow(run, "a long, b long")


def shingle_sets(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """``(doc, shingles)``: the full shingle set of each ``wanted (doc)``."""

    def sets(batches):
        memo = word_hashes()
        for batch in batches:
            rows = [shingle_set(t, memo, size).tobytes() for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["doc", "shingles"])

    # Stored on their own, the ids are seen to be few where they are, and picking the texts needs no shuffle.
    wanted = stored(wanted.distinct(), "wanted-sets")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("_text")).join(wanted, "doc", "left_semi")
    return texts.mapInArrow(sets, "doc long, shingles binary").dropDuplicates(["doc"])


def confirmed(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int, least: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(x, U64), np.frombuffer(y, U64), least) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())

    full = stored(shingle_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc")), doc_id, text, size), "shingle-sets")
    # Sets are large rows: both sides are sorted and merged, whatever the number of pairs.
    return pairs.join(full.select(F.col("doc").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b") \
        .join(full.select(F.col("doc").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a") \
        .filter(linked("x", "y")).select("a", "b")


def _still_open(buckets: DataFrame, label: DataFrame | None) -> DataFrame:
    """``buckets`` with each node's ``component``, without those that hold only one."""
    if label is None:
        return buckets.withColumn("component", F.col("node"))
    members = buckets.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stored(members.join(open_keys.select("key"), "key", "left_semi"), "open-buckets")


def _likely_links(buckets: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str, size: int,
                  least: float) -> tuple[DataFrame, DataFrame | None]:
    """Confirmed links between likely partners in ``buckets``, and the components they make (None without links)."""
    links = label = tested = None
    seen = 0
    for turn in itertools.count():
        deals = F.ceil(F.col("members") / DEAL)
        members = _still_open(buckets, label).withColumn("deal", F.pmod(F.xxhash64(F.lit(turn), "key", "node"), deals))
        pairs = _proposals(members.join(classes.select("node", "n", "tails"), "node"), least, PARTNERS[min(turn, len(PARTNERS) - 1)]).distinct()
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        tested = pairs if tested is None else tested.unionByName(pairs)
        new = stored(confirmed(pairs, docs, doc_id, text, size, least), "new-links")
        links = new if links is None else links.union(new)
        count = links.count()
        if count > seen:
            label = stored(components(links), "components")
        if count - seen <= count // 100:
            return links, label
        seen = count


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    least: float = MIN_SIMILARITY) -> DataFrame:
    """Per document ``doc``: its set size ``n`` and ``component``, the smallest id it reaches over links.

    Two documents are linked when their sets of distinct ``size``-word
    shingles (split at ASCII white space, A-Z in lower case) have a Jaccard
    similarity of at least ``least``.  A text with fewer words is one shingle;
    null, empty and blank texts have none and are linked with nothing.  Ids
    are integers; rows without one are left out.  Repeated ids must carry
    equal texts; each of their rows is returned.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.filter(F.col(doc_id).isNotNull())
    found = stored(_sketched(docs, doc_id, text, size), "sketches")
    # Copies share one set: only the smallest id of each set is compared.
    classes = found.filter("n > 0").groupBy("digest").agg(F.min("doc").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"),
                                                          F.first("tails").alias("tails"))
    classes = stored(classes, "distinct-sets")
    banded = classes.select("node", F.posexplode("keys").alias("band", "key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    buckets = stored(banded.join(shared, "key"), "buckets")
    large = buckets.filter(F.col("members") > MOST_PARTS * DEAL)
    links = label = None
    if not large.isEmpty():
        links, label = _likely_links(large, classes, docs, doc_id, text, size, least)
    members = _dealt(_still_open(buckets, label)).join(classes.select("node", "n", "tails"), "node")
    members = stored(_with_partners(members, least), "members-with-partners")
    full = shingle_sets(docs, members.select(F.col("node").alias("doc")), doc_id, text, size)
    new = _links_inside(members.join(full.withColumnRenamed("doc", "node").hint("merge"), "node"), least)
    label = stored(components(new if links is None else links.union(new)), "components")
    by_set = classes.select("digest", "node")
    out = found.select("doc", "n", "digest").join(by_set, "digest", "left").join(label, "node", "left")
    return out.select("doc", "n", F.coalesce("component", "node", "doc").alias("component"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the size of its shingle set, its near-duplicate group, and whether it is the one to keep."""
    found = near_duplicates(read_documents(spark, tables))
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("doc") == F.col("component")).alias("kept"))
