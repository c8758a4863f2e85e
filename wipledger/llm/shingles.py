"""N-gram Jaccard join: documents whose sets of 5-word shingles overlap by three quarters or more, and the groups they form.

Equal sets are one node. Two similar sets share several of their first shingles in any common order, so an inverted index over
these prefixes, rare shingles first, finds every candidate; entries that stand too late in a set for its partner's size are skipped.
Relations between sets save most comparisons: sets are first compared with a few leaders of their lists, and groups form from what
is found. Distance is a metric, so the distance of two groups' heads, less how far their members are from them, bounds that
of all members. Only where this leaves a link possible are members compared, and there each set's overlaps with a whole block of
sets follow from those of the similar set before it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.windows import Hashes, in_pieces, mixed, read_words
from wipledger.llm.words import documents, stored

SHINGLE = 5
PERCENT = 75
# The index knows which shingles are frequent, up to this many of them; the order only decides how fast the join is.
FREQUENT = 1 << 18
# A task remembers this many sets at most, to leave out their copies.
SEEN = 500_000
# How far similar sets are apart at most, with room for rounding.
LIMIT = 1 - PERCENT / 100 + 1e-9
# Shingles of the sets that meet as one block, on each side.
BLOCK = 500_000
# Each number puts sets in another order; the first set of a list in each order leads it. Loose groups need many leaders.
ORDERS = [int(x) for x in np.random.default_rng(5).integers(0, 1 << 63, 28)]
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shared_least(n):
    """How many shingles of their prefixes similar sets share at least, if the smaller one has ``n``.

    The prefixes are longer by as many. A tenth of the set tells similar documents from those with a common passage.
    """
    enough, tenth = -(-PERCENT * n // 100), 3 + n // 10
    return np.minimum(enough, tenth) if isinstance(n, np.ndarray) else min(enough, tenth)


def _shares_enough(lists: str, n: Column) -> Column:
    """The same test in SQL."""
    return F.col(lists) >= F.least(F.ceil(n * PERCENT / 100), 3 + F.floor(n / 10))


def _early(place: str, n: str, other: str, small: str | None = None) -> str:
    """Whether a shingle shared by sets of sizes ``n`` and ``other`` can be among the first ones they share, if they are similar.

    They then share PERCENT / (100 + PERCENT) of both sizes together, so few others stand before the first of them.
    ``small`` is the size of the smaller set at most.
    """
    small = small or f"least({n}, {other})"
    least = f"least(ceil({PERCENT} * {small} / 100), 3 + floor({small} / 10))"
    return f"{100 + PERCENT} * ({place} + 1 - {least}) <= 100 * {n} - {PERCENT} * {other}"


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For all texts, the sorted pairs of text and shingle hash; a text of fewer than five words is one shingle."""
    symbols, begins, _ = read_words([t.translate(LOWER) for t in texts])
    n, hashes = np.diff(begins), Hashes(symbols)
    count = np.where(n == 0, 0, np.maximum(n - SHINGLE + 1, 1))
    text = np.repeat(np.arange(len(texts)), count)
    start = begins[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    size = np.minimum(n[text], SHINGLE)
    code = hashes.of(start, start + size) + size.astype(np.uint64)
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return text[new], code[new]


def _nodes(text: np.ndarray, code: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set, and a hash of the whole set."""
    n = np.bincount(text, minlength=texts)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(code ^ np.uint64(0x5851F42D4C957F2D)))])
    ends = np.cumsum(n)
    return n, mixed(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64)


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are frequent in some part of the corpus, with their counts; the most frequent ones up to a fixed number."""
    def count(batches):
        for b, texts in in_pieces(batches, 1):
            code, n = np.unique(shingle_sets(texts)[1], return_counts=True)
            often = n >= 4
            yield pa.RecordBatch.from_arrays([pa.array(code[often].view(np.int64)), pa.array(n[often])], names=["code", "n"])

    rows = (docs.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).where("n >= 32")
            .orderBy(F.desc("n"), "code").limit(FREQUENT).toArrow())
    code, n = rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(code)
    return code[order], n[order]


def _index(docs: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Prefix lists with two sets or more: rows (code, place, node, n), the place being that of the shingle in the set's order."""
    known, counts = frequent

    def post(batches):
        seen: set[int] = set()  # copies in one part of the corpus are posted once
        for b, texts in in_pieces(batches, 1):
            text, code = shingle_sets(texts)
            n, node = _nodes(text, code, len(texts))
            often = np.zeros(len(code), dtype=np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, code), len(known) - 1)
                often = np.where(known[at] == code, counts[at], 0)
            order = np.lexsort((code, often, text))
            place = np.arange(len(code)) - np.repeat(np.cumsum(n) - n, n)
            fresh = np.array([x not in seen and not seen.add(x) for x in node.tolist()], dtype=bool)
            if len(seen) > SEEN:
                seen.clear()
            prefix = fresh[text] & (place < (n - -(-PERCENT * n // 100) + shared_least(n))[text])
            text, code = text[prefix], code[order][prefix]
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(place[prefix], pa.int32()), pa.array(node[text]),
                                              pa.array(n[text], pa.int32())], names=["code", "place", "node", "n"])

    def lists(batches):
        last = (None, None)  # shingle and node of the last row
        waiting = None  # a list's first row, until a second set turns up
        for b in batches:
            code, place, node, n = (b.column(i).to_numpy() for i in range(4))
            if not len(code):
                continue
            new = np.concatenate([[code[0] != last[0]], code[1:] != code[:-1]])
            again = ~new & np.concatenate([[node[0] == last[1]], node[1:] == node[:-1]])
            group = np.cumsum(new)
            heads = np.flatnonzero(new)
            keep = ~new & ~again
            # A list's first row counts once another set follows it.
            has = np.bincount(group[keep], minlength=len(heads) + 1) > 0
            keep[heads[has[1:]]] = True
            rows = [code[keep], place[keep], node[keep], n[keep]]
            if waiting and has[0]:
                rows = [np.concatenate([[w], r]) for w, r in zip(waiting, rows)]
            if not len(heads):
                waiting = None if has[0] else waiting
            else:
                h = heads[-1]
                waiting = None if has[-1] else (code[h], place[h], node[h], n[h])
            last = (code[-1], node[-1])
            yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.int64(), pa.int32(), pa.int64(), pa.int32()))],
                                             names=["code", "place", "node", "n"])

    posted = docs.mapInArrow(post, "code long, place int, node long, n int")
    return posted.repartition("code").sortWithinPartitions("code", "n", "node").mapInArrow(
        lists, "code long, place int, node long, n int")


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the sizes of the intersection and union of the sets a and b."""
    def compare(batches):
        for b in batches:
            both, either = [], []
            for x, y in zip(b.column("set_a"), b.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                small, large = (x, y) if len(x) < len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                both.append(int(np.count_nonzero(large[at] == small)))
                either.append(len(x) + len(y) - both[-1])
            yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b"), pa.array(both, pa.int64()), pa.array(either, pa.int64())],
                                             names=["a", "b", "both", "either"])

    joined = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
              .join(sets.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b"))
    return joined.mapInArrow(compare, "a long, b long, both long, either long")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return _distances(pairs, sets).where(100 * F.col("both") >= PERCENT * F.col("either")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """Rows (node, group): for each node of a link, the smallest node that it reaches.

    In each step every node takes the smallest group among its neighbours, then the group of that group.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    state = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("group")), "groups")
    while True:
        near = (both.join(state, both["b"] == state["node"]).groupBy("a").agg(F.min("group").alias("near")))
        nearer = (state.join(near, F.col("node") == F.col("a"), "left")
                  .select("node", F.col("group").alias("old"), F.least("group", "near").alias("group")))
        jump = nearer.select(F.col("node").alias("_at"), F.col("group").alias("_next"))
        state = stored(nearer.join(jump, F.col("group") == F.col("_at"), "left")
                       .select("node", "old", F.least("group", "_next").alias("group")), "groups")
        if state.where("group != old").isEmpty():
            return state.select("node", "group")
        state = state.select("node", "group")


def _grouped(index: DataFrame, groups: DataFrame) -> DataFrame:
    return index.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))


def _first(order: int) -> Column:
    """The first set of a list in one of many fixed orders, each the same for all lists."""
    return F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order))


def _lead(index: DataFrame, sets: DataFrame, groups: DataFrame | None, orders: list[int]) -> DataFrame:
    """Links to leaders: every set is compared with the leaders outside its group that it shares many lists with.

    A list has one leader in each order, mostly the same ones for the lists of similar sets. What they miss is found later.
    """
    grouped = index.withColumn("group", F.col("node")) if groups is None else _grouped(index, groups)
    leaders = (grouped.groupBy("code").agg(F.array_distinct(F.array(*[_first(i) for i in orders])).alias("leaders"),
                                           F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low != high").select("code", F.explode("leaders").alias("node")))
    leaders = leaders.withColumn("group", F.col("node")) if groups is None else _grouped(leaders, groups)
    pairs = (grouped.join(leaders.select("code", F.col("node").alias("a"), F.col("group").alias("led")), "code").where("group != led")
             .groupBy("a", F.col("node").alias("b")).agg(F.count("*").alias("lists"), F.min("n").alias("n"))
             .where(_shares_enough("lists", F.col("n") / 2)))
    return stored(_links(pairs, sets), "leader-links")


def _answers(guests: list[np.ndarray], hosts: list[np.ndarray]) -> np.ndarray:
    """For each guest set, the place of a host set similar to it, or -1.

    The hosts' shingles are an inverted index. A guest's overlaps with all hosts follow from those of the guest before it: only
    the shingles that one of the two lacks are looked up, unless these are more than its own.
    """
    sizes = np.array([len(h) for h in hosts])
    codes = np.concatenate(hosts)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], np.repeat(np.arange(len(hosts)), sizes)[order]

    def shared(looked_up: np.ndarray) -> np.ndarray:
        low, high = np.searchsorted(codes, looked_up), np.searchsorted(codes, looked_up, side="right")
        n = high - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(owner[at], minlength=len(hosts))

    found, before, both = np.full(len(guests), -1), np.zeros(0, dtype=np.uint64), np.zeros(len(hosts), dtype=np.int64)
    for i, guest in enumerate(guests):
        more, fewer = (np.setdiff1d(x, y, assume_unique=True) for x, y in ((guest, before), (before, guest)))
        both = both + shared(more) - shared(fewer) if len(more) + len(fewer) < len(guest) else shared(guest)
        similar = np.flatnonzero(100 * both >= PERCENT * (len(guest) + sizes - both))
        if len(similar):
            found[i] = similar[0]
        before = guest
    return found


def _touching(close: DataFrame, groups: DataFrame, far: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups that may touch, one for each set that is similar to any set of the other group.

    The larger group of two is the host, and the members of the other one are its guests. As a group is connected already, it is
    enough to know whether a guest is similar to any of its members. So no pairs are formed: hosts and guests meet as blocks
    of a bounded number of shingles, and a large group takes many blocks.
    """
    placed = (sets.select("node", F.expr("cast(length(set) / 8 as int)").alias("n")).join(groups, "node", "left").join(far, "node", "left")
              .select("node", "n", F.coalesce("group", "node").alias("group"), F.coalesce("far", F.lit(0.0)).alias("far")))
    placed = stored(placed, "placed-sets")
    size = placed.groupBy("group").agg(F.count("*").alias("size"), F.max("far").alias("most"))
    a, b = (size.select(F.col("group").alias(x), F.struct("size", "group", "most").alias(f"of_{x}")) for x in "ab")
    pairs = (close.join(a, "a").join(b, "b").select(F.greatest("of_a", "of_b").alias("host"), F.least("of_a", "of_b").alias("guest"), "apart"))
    pairs = pairs.select(F.col("host.group").alias("host"), F.col("guest.group").alias("group"), (F.col("apart") - F.col("host.most")).alias("apart"))
    guests = stored(pairs.join(placed, "group").where(F.col("apart") <= LIMIT + F.col("far"))
                    .select("host", "node", "n", "group").distinct(), "guest-sets")
    hosts = placed.join(guests.select(F.col("host").alias("group")).distinct(), "group").select(F.col("group").alias("host"), "node", "n")

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.groupBy("host").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))

    def dealt(rows: DataFrame, own: str, other: str, guest: bool) -> DataFrame:
        """Each row once for every block of the other side."""
        block = F.pmod(F.xxhash64("node"), F.col(own)).cast("int")
        each = rows.join(counts, "host").select("host", "node", "group", block.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        return each.select(F.xxhash64("host", "hosts", "guests").alias("block"), F.lit(guest).alias("guest"), "group", "node")

    counts = blocks(hosts).withColumnRenamed("blocks", "hosts").join(blocks(guests).withColumnRenamed("blocks", "guests"), "host")
    both = (dealt(hosts.withColumn("group", F.col("host")), "hosts", "guests", False)
            .union(dealt(guests, "guests", "hosts", True)).join(sets, "node"))

    def meet(batches):
        block, host, visitor = None, [], []

        def settled():
            if host and visitor:
                found = _answers([v[1] for v in visitor], [h[1] for h in host])
                hit = np.flatnonzero(found >= 0)
                yield pa.RecordBatch.from_arrays([pa.array([host[found[i]][0] for i in hit], pa.int64()),
                                                  pa.array([visitor[i][0] for i in hit], pa.int64())], names=["a", "b"])

        for b in batches:
            for at, guest, node, codes in zip(*(c.to_pylist() for c in b.columns)):
                if at != block:
                    yield from settled()
                    block, host, visitor = at, [], []
                (visitor if guest else host).append((node, np.frombuffer(codes, dtype=np.uint64)))
        yield from settled()

    return (both.repartition("block").sortWithinPartitions("block", "guest", "group", "node").select("block", "guest", "node", "set")
            .mapInArrow(meet, "a long, b long"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_shingles, component_id), the latter being the smallest key among all documents reachable by links.

    A to Z count as lower case. NULL, empty and blank texts have no shingles and link with nothing. Repeated rows are linked like other copies.
    Other columns are ignored.
    """
    narrow = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def sizes(batches):
        for b, texts in in_pieces(batches, 1):
            n, node = _nodes(*shingle_sets(texts), len(texts))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n), pa.array(node)], names=["key", "n_shingles", "node"])

    members = stored(narrow.mapInArrow(sizes, "key long, n_shingles long, node long"), "shingle-sets")
    index = stored(_index(narrow, _frequent(narrow)), "shingle-index")

    # The sets that share enough prefix shingles with any other set, as sorted hashes.
    shared = index.groupBy("node").agg(F.count("*").alias("lists"), F.min("n").alias("n")).where(
        _shares_enough("lists", F.floor(F.col("n") * PERCENT / 100)))
    owners = members.groupBy("node").agg(F.min("key").alias("owner")).join(shared, "node").select("node", "owner")

    def hashed(batches):
        for b, texts in in_pieces(batches, 1):
            at, code = shingle_sets(texts)
            parts = np.split(code, np.cumsum(np.bincount(at, minlength=len(texts)))[:-1])
            node = _nodes(at, code, len(texts))[1]
            right = np.flatnonzero(node == b.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(node[right]), pa.array([parts[i].tobytes() for i in right], pa.binary())],
                                             names=["node", "set"])

    sets = stored(narrow.join(owners, F.col("key") == F.col("owner")).select("node", "text")
                  .mapInArrow(hashed, "node long, set binary").dropDuplicates(["node"]), "hashed-sets")

    index = stored(index.join(sets.select("node"), "node", "left_semi").select("code", "place", "node", "n"), "shared-index")
    links = _lead(index, sets, None, ORDERS[:4])
    links = links.union(_lead(index, sets, components(links), ORDERS[4:]))
    groups = components(links)

    # Then bound the distance between groups that share lists by that of their heads.
    own = _distances(groups.where("group != node").select(F.col("group").alias("a"), F.col("node").alias("b")), sets)
    far = stored(own.select(F.col("b").alias("node"), (1 - F.col("both") / F.col("either")).alias("far")), "head-distances")
    grouped = stored(_grouped(index, groups).join(far, "node", "left").withColumn("far", F.coalesce("far", F.lit(0.0))), "grouped-index")
    lists = grouped.groupBy("code", "group").agg(F.min("n").alias("n"), F.max("n").alias("most"), F.max("far").alias("far"),
                                                 F.min("place").alias("place"))
    # For groups, the sizes that allow most.
    early = [_early(f"{x}.place", f"{x}.most", f"{y}.n", "least(x.most, y.most)") for x, y in ("xy", "yx")]
    alike = f"x.group < y.group and {' and '.join(early)} and 100 * x.most >= {PERCENT} * y.n and 100 * y.most >= {PERCENT} * x.n"
    met = lists.alias("x").join(lists.alias("y"), F.col("x.code") == F.col("y.code")).where(alike)
    pairs = (met.groupBy(F.col("x.group").alias("a"), F.col("y.group").alias("b"))
             .agg(F.count("*").alias("lists"), F.min(F.least("x.n", "y.n")).alias("n"), F.max(F.col("x.far") + F.col("y.far")).alias("far"))
             .where(_shares_enough("lists", F.col("n"))))
    apart = (1 - F.col("both") / F.col("either")).alias("apart")
    close = stored(pairs.join(_distances(pairs, sets).select("a", "b", apart), ["a", "b"])
                   .where(F.col("apart") <= LIMIT + F.col("far")).select("a", "b", "apart"), "close-groups")

    final = components(links.union(_touching(close, groups, far, sets)))
    smallest = (members.join(final, "node", "left").where("n_shingles > 0").withColumn("group", F.coalesce("group", "node"))
                .groupBy("group").agg(F.min("key").alias("component_id")))
    kind = docs.schema[key].dataType
    return (members.join(final, "node", "left").withColumn("group", F.coalesce("group", "node")).join(smallest, "group", "left")
            .select(F.col("key").cast(kind).alias(key), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).cast(kind).alias("component_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the shingle set and group of near duplicates of every document."""
    return similar_documents(documents(spark, data_dir))
