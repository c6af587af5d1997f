"""Near-duplicate documents: an exact Jaccard join on word shingles and its connected components.

Documents with equal shingle sets are one node.  Two sets that are similar enough must share a
signature from their prefixes in one global order, rare shingles first.  A rare shingle is a
signature by itself.  Frequent ones, such as those of widespread passages, count only in pairs
from the same hash group, for which the prefix is extended.  Candidates are verified on the whole
sets: a document first with the hub it shares most signatures with, then with the other hubs of
its signatures, then with the rest, each time only across the groups that were left apart.  So a
large group of near copies needs about one comparison per member, not all pairs.  Where many sets
share a signature and some stay apart, they get finer signatures from what tells them from most of
the others.  A bound from small parity vectors rules out most other candidates before their texts
are read.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.components import connected_components
from cadence.llm.encoding import release_kept
from cadence.llm.repeats import BASE, part_of, window_hashes
from cadence.sources.storage import new_work_dir

#: A shingle is frequent when the corpus has it this often; equal sets that one task reads count once.
FREQUENT = 16
#: Shingles or signatures that a task sends at once.
CHUNK = 1_000_000
#: The most frequent shingles kept in the table that every task gets (4 bytes each).  The table
#: steers which signatures are used; links do not depend on it.
TABLE = 1 << 19
#: Bits of the table that says which texts may be wanted (1 MB).
WANTED = 1 << 23
#: Set sizes are grouped in bands from SMALL * 4**k on; smaller sets use single shingles only.
SMALL = 32
#: Sets with a signature of more sets than this get finer signatures before they are paired.  A rare
#: shingle alone has fewer sets.
MANY = 2 * FREQUENT
#: A shingle is usual in a family of sets when more than one in so many has it.
USUAL = 16


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes; A-Z count as a-z.

    A text with fewer words than ``width`` is one shingle, one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    found = window_hashes(words, min(width, max(len(words), 1)))
    return np.unique(found if len(words) >= width else found * BASE + np.uint64(len(words)))


def parity_of(found: np.ndarray, bits: int = 1024) -> np.ndarray:
    """``bits`` bits, a power of two, each the parity of the number of shingles dealt to it.

    The bits in which two vectors differ are at most as many as the shingles that only one set has.
    The exclusive or of a vector's halves is the vector of half the length.
    """
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def parity_bits(size: int) -> int:
    """So many bits that differences of a fifth of ``size`` shingles rarely cancel out."""
    return max(1024, 1 << (2 * size - 1).bit_length())


def node_of(found: np.ndarray) -> int:
    """The id of a shingle set: equal sets are one node."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) - 2**63


def missing(size: int, percent: int) -> int:
    """How many shingles of a set of ``size`` a similar set can lack at most."""
    return size - -(-percent * size // 100)


def _grouped_pairs(often: np.ndarray, groups: int, needed: int) -> np.ndarray:
    """Hashes of the pairs within hash groups, over the shortest prefix that has ``needed`` repeats.

    A repeat is a shingle whose group occurred before.
    """
    group = (often >> np.uint64(7)) % np.uint64(groups)
    order = np.argsort(group, kind="stable")
    group = group[order]
    repeat = np.zeros(len(often), bool)
    repeat[order[1:]] = group[1:] == group[:-1]
    within = order < np.searchsorted(np.cumsum(repeat), needed) + 1
    order, group, pairs = order[within], group[within], []
    for apart in range(1, len(order)):
        same = group[apart:] == group[:-apart]
        if not same.any():
            break
        pairs.append(often[order[:-apart][same]] * BASE + often[order[apart:][same]])
    return np.concatenate(pairs)


def signatures(found: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which any two similar sets have one in common.

    Of two similar sets, take the one whose prefix ends first in the common order.  The other lacks
    at most ``missing`` of its shingles and has the rest of this prefix within its own prefix.  The
    prefix is so long that whatever is lacking, a rare shingle remains or two frequent ones of the
    same hash group.  Groups depend on the larger set's band, so a set near the next band serves both.
    """
    lacking, size = missing(len(found), percent), len(found)
    at = np.searchsorted(frequent, found)
    common = frequent[np.minimum(at, len(frequent) - 1)] == found if len(frequent) else np.zeros(size, bool)
    rare, often = found[~common], found[common]
    if len(rare) > lacking:
        return rare[: lacking + 1]
    out = [np.concatenate([rare, often])[: lacking + 1] if size < SMALL else rare]
    band = SMALL
    while band * percent <= size * 100:
        if size < 4 * band:
            groups = max(1, band * (100 - percent) // 50)
            out.append(_grouped_pairs(often, groups, lacking - len(rare) + 1) * BASE + np.uint64(band))
        band *= 4
    return np.concatenate(out)


def finer_signatures(found: np.ndarray, usual: np.ndarray, often: np.ndarray, members: int, percent: int) -> tuple[int, np.ndarray]:
    """How far a set is from the centre of its family, and hashes of which similar sets have one in common.

    The centre has the shingles of most ``members``; ``usual`` are the family's usual shingles and
    ``often`` says how many members have them.  Sets that differ from the centre in D and E differ from
    each other in all but the shingles common to D and E, so similar ones must share many of these.  The
    first result is |D| less what similar sets of this size may differ by, in units of which
    ``2 * (100 + percent)`` make a shingle to share: the sum for two sets says how many they must share.
    With a sum of 0 or less they are similar anyway, and these hashes say nothing about them.

    Hashes hold for one pair of levels of that figure and one band of sizes.  The rarest differences
    come first, so that only sets with the same unusual traits meet.
    """
    central = 2 * often > members
    differs = np.isin(usual, found, assume_unique=True) != central
    order = np.lexsort((usual[differs], np.where(central, members - often, often)[differs]))
    apart = np.concatenate([np.setdiff1d(found, usual, assume_unique=True), usual[differs][order]])
    size, unit = len(found), 100 + percent
    away = unit * len(apart) - (100 - percent) * size
    reach = 2 * (100 - percent) * size * 100 // percent + 1
    out, band = [apart[:0]], 1 << size.bit_length() - 1
    for start in (band, 2 * band):
        if start * percent > size * 100:  # no similar set is in the next band
            break
        step = max(1, (100 - percent) * start // 2)
        own = away // step
        for level in range((away - reach) // step, (away + reach) // step + 1):
            shared = max(1, -(-(away + level * step) // (2 * unit)))
            code = ((start << 20) + min(own, level) << 20) + max(own, level)
            out.append(apart[: max(0, len(apart) - shared + 1)] * BASE + np.uint64(code % 2**64))
    return away, np.concatenate(out)


def _parts(docs: DataFrame) -> int:
    return min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2**16)


def frequent_shingles(docs: DataFrame, width: int, text_col: str) -> np.ndarray:
    """The upper halves of the most frequent shingles' hashes, counted over all documents.

    Halves are dealt by their upper 16 bits.  A task sends them in order, so the upper bits go as
    counts and each shingle takes two bytes.
    """
    parts = _parts(docs)
    tops = np.arange(2**16, dtype=np.uint64)
    bounds = np.searchsorted(part_of(tops << np.uint64(48), parts), np.arange(parts + 1))

    def packed(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        found = np.concatenate([*sets.values(), np.zeros(0, np.uint64)])
        found = np.sort((found >> np.uint64(32)).astype(np.uint32))
        counts = np.bincount(found >> np.uint32(16), minlength=2**16).astype("<u4")
        ends = np.r_[0, np.cumsum(counts)]
        rows = [
            (p, counts[low:high].tobytes(), found[ends[low] : ends[high]].astype("<u2").tobytes())
            for p, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if ends[high] > ends[low]
        ]
        return pd.DataFrame(rows, columns=["part", "counts", "halves"])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_kept()
        sets, size = {}, 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found = shingles(text, width)
                size += len(found)
                sets[node_of(found)] = found
            if size > CHUNK:
                yield packed(sets)
                sets, size = {}, 0
        yield packed(sets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [np.zeros(0, np.uint32)]
        for batch in batches:
            for part, counts, halves in batch.itertuples(index=False):
                upper = np.repeat(np.arange(bounds[part], bounds[part + 1], dtype=np.uint32), np.frombuffer(counts, "<u4"))
                found.append(upper << np.uint32(16) | np.frombuffer(halves, "<u2"))
        ordered = np.sort(np.concatenate(found))
        often, more = np.unique(ordered[FREQUENT - 1 :][ordered[FREQUENT - 1 :] == ordered[: 1 - FREQUENT]], return_counts=True)
        yield pd.DataFrame({"half": often.astype(np.int64), "n": more + FREQUENT - 1})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"halves": [b"".join(batch.half.to_numpy("<u4").tobytes() for batch in batches)]})

    most = (
        docs.select(text_col).mapInPandas(send, "part int, counts binary, halves binary")
        .repartitionById(parts, F.col("part")).mapInPandas(count, "half long, n long")
        .orderBy(F.desc("n"), "half").limit(TABLE).select("half")
    )
    return np.sort(np.frombuffer(b"".join(r.halves for r in most.mapInPandas(join, "halves binary").collect()), "<u4"))


def _store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read from there."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _alike(size_a: str, size_b: str, percent: int):
    """Sizes that similar sets can have."""
    return F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent


def shared_signatures(docs: DataFrame, width: int, percent: int, text_col: str) -> DataFrame:
    """Rows (sig, node, size, hub, hub_size) of the signatures that several nodes have; the hub is the smallest.

    Signatures are shuffled by value, packed by sender.
    """
    frequent, parts = frequent_shingles(docs, width, text_col), _parts(docs)

    def packed(posts: dict[int, tuple[int, np.ndarray]]) -> pd.DataFrame:
        counts = [len(sigs) for _, sigs in posts.values()]
        sig = np.concatenate([sigs for _, sigs in posts.values()])
        owner = np.repeat(np.arange(len(posts)), counts)
        part = part_of(sig * BASE, parts)
        order = np.argsort(part, kind="stable")
        sig, owner, bounds = sig[order], owner[order], np.searchsorted(part[order], np.arange(parts + 1))
        nodes, sizes = np.array(list(posts), "<i8"), np.array([size for size, _ in posts.values()], "<i4")
        rows = []
        for p in np.flatnonzero(np.diff(bounds)):
            at = slice(bounds[p], bounds[p + 1])
            owners, many = np.unique(owner[at], return_counts=True)
            rows.append((p, nodes[owners].tobytes(), sizes[owners].tobytes(), many.astype("<u4").tobytes(), sig[at].astype("<u8").tobytes()))
        return pd.DataFrame(rows, columns=["part", "nodes", "sizes", "counts", "sigs"])

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_kept()
        sent, posts, n = set(), {}, 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                found = shingles(text, width)
                node = node_of(found)
                if len(found) and node not in sent:
                    sent.add(node)
                    half = (found >> np.uint64(32)).astype(np.uint32)
                    at = np.searchsorted(frequent, half).clip(max=max(len(frequent) - 1, 0))
                    common = found[frequent[at] == half] if len(frequent) else found[:0]
                    posts[node] = len(found), np.unique(signatures(found, common, percent))
                    n += len(posts[node][1])
            if n > CHUNK:
                yield packed(posts)
                posts, n = {}, 0
        if posts:
            yield packed(posts)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [[], [], []]
        for batch in batches:
            for _, nodes, sizes, counts, sigs in batch.itertuples(index=False):
                many = np.frombuffer(counts, "<u4")
                for column, values in zip(columns, (np.frombuffer(sigs, "<u8"), np.repeat(np.frombuffer(nodes, "<i8"), many), np.repeat(np.frombuffer(sizes, "<i4"), many)), strict=True):
                    column.append(values)
        if not columns[0]:
            return
        sig, node, size = map(np.concatenate, columns)
        order = np.lexsort((node, sig))
        sig, node, size = sig[order], node[order], size[order]
        new = np.r_[True, (sig[1:] != sig[:-1]) | (node[1:] != node[:-1])]  # several tasks may send one node
        sig, node, size = sig[new], node[new], size[new]
        starts = np.flatnonzero(np.r_[True, sig[1:] != sig[:-1]])
        members = np.diff(np.r_[starts, len(sig)])
        hub, shared = np.repeat(starts, members), np.repeat(members > 1, members)
        columns = {"sig": sig.view(np.int64), "node": node, "size": size, "hub": node[hub], "hub_size": size[hub]}
        yield pd.DataFrame({name: values[shared] for name, values in columns.items()})

    sent = docs.select(text_col).mapInPandas(post, "part int, nodes binary, sizes binary, counts binary, sigs binary")
    return sent.repartitionById(parts, F.col("part")).mapInPandas(match, "sig long, node long, size int, hub long, hub_size int")


def _wanted(digests: DataFrame) -> np.ndarray:
    """A table of ``WANTED`` bits, set for the values in the column ``digest`` by their low bits."""
    slot = F.col("digest").bitwiseAND(F.lit(WANTED - 1)) + 1
    maps = digests.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    table = np.zeros((WANTED // 2**15, 2**12), np.uint8)
    for row in maps.collect():
        table[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.reshape(-1)


def _texts(source: DataFrame, digests: DataFrame) -> DataFrame:
    """One text for each of ``digests``, and for a few others."""
    table = _wanted(digests)

    def may_be_wanted(digests: pd.Series) -> pd.Series:
        slot = digests.to_numpy() & (WANTED - 1)
        return pd.Series((table[slot >> 3] >> (slot & 7) & 1).astype(bool))

    return source.where(F.pandas_udf(may_be_wanted, "boolean")("digest")).groupBy("digest").agg(F.first("text").alias("text"))


def verified(pairs: DataFrame, sets: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar, written to storage.

    Only texts that the parity vectors leave in question are shuffled.
    """
    side = lambda k: sets.select(F.col("node").alias(k), F.struct("size", "parity", "digest").alias(f"set_{k}"))
    parity = [F.col("set_a.parity"), F.col("set_b.parity")]
    length = F.least(*map(F.size, parity))
    xor = lambda x, y: x.bitwiseXOR(y)
    left, right = (F.when(F.size(p) == length, p).otherwise(F.zip_with(F.slice(p, 1, length), F.slice(p, length + 1, length), xor)) for p in parity)
    bits = F.aggregate(F.zip_with(left, right, xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    near = bits * (100 + percent) <= (F.col("set_a.size") + F.col("set_b.size")) * (100 - percent)
    chosen = pairs.join(side("b"), "b").join(side("a"), "a").where(near)
    pairs = _store(chosen.select("a", "b", F.col("set_a.digest").alias("digest_a"), F.col("set_b.digest").alias("digest_b")), "similar_candidates")
    texts = _texts(source, pairs.select(F.explode(F.array("digest_a", "digest_b")).alias("digest")))

    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        recent = functools.lru_cache(64)(lambda text: shingles(text, width))
        for left, right in batches:
            verdicts = []
            for a, b in zip(map(recent, left), map(recent, right), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                verdicts.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pd.Series(verdicts, dtype=bool)

    text_of = lambda k: texts.select(F.col("digest").alias(f"digest_{k}"), F.col("text").alias(f"text_{k}"))
    both = pairs.join(text_of("b"), "digest_b").join(text_of("a"), "digest_a")
    return _store(both.where(F.pandas_udf(similar, "boolean")("text_a", "text_b")).select("a", "b"), "similar_links")


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose nodes are not in one group."""
    group_of = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}"))
    both = pairs.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    return both.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _main_groups(rows: DataFrame) -> DataFrame:
    """Rows (sig, main, members) of the signatures that several groups have; ``main`` has most members."""
    return (
        rows.groupBy("sig", "of").count().groupBy("sig")
        .agg(F.max(F.struct("count", "of"))["of"].alias("main"), F.sum("count").alias("members"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )


def _refined(members: DataFrame, sets: DataFrame, source: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Finer signatures (sig, node, size, of) of sets (family, node, size, of), and pairs (a, b) similar without one.

    The pairs link each set near its family's centre to the nearest one, which links all of them.
    """
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text, width).view(np.int64) for text in texts])

    def signed(found: pd.Series, usual: pd.Series, often: pd.Series, members: pd.Series) -> pd.DataFrame:
        rows = []
        for own, shared, counts, n in zip(found, usual, often, members, strict=True):
            away, sigs = finer_signatures(own.view(np.uint64), shared.view(np.uint64), counts, n, percent)
            rows.append((away, sigs.view(np.int64)))
        return pd.DataFrame(rows, columns=["away", "sigs"])

    digests = members.select("node").distinct().join(sets.select("node", "digest"), "node")
    texts = digests.join(_texts(source, digests.select("digest")), "digest")
    found = _store(texts.select("node", F.pandas_udf(hashes, "array<long>")("text").alias("found")), "similar_members")
    placed, sizes = members.join(found, "node"), members.groupBy("family").agg(F.count("*").alias("members"))
    usual = (
        placed.select("family", F.explode("found").alias("shingle")).groupBy("family", "shingle").agg(F.count("*").alias("n"))
        .join(sizes, "family").where(F.col("n") * USUAL > F.col("members"))
        .groupBy("family", "members").agg(F.sort_array(F.collect_list(F.struct("shingle", "n"))).alias("usual"))
    )
    near = F.pandas_udf(signed, "away long, sigs array<long>")("found", "usual.shingle", "usual.n", "members")
    # A family without usual shingles has an empty centre.
    known = placed.join(sizes, "family").join(usual.drop("members"), "family", "left").withColumn("usual", F.coalesce("usual", F.array().cast("array<struct<shingle:bigint,n:bigint>>")))
    rows = _store(known.select("family", "node", "size", "of", near.alias("near")).select("family", "node", "size", "of", "near.*"), "similar_finer")
    centre = rows.groupBy("family").agg(F.min(F.struct("away", "node", "of")).alias("centre"))
    close = rows.join(centre, "family").where("away + centre.away <= 0 AND of != centre.of")
    pairs = close.select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
    sigs = rows.select("family", F.explode("sigs").alias("sig"), "node", "size", "of")
    return sigs.select(F.xxhash64("family", "sig").alias("sig"), "node", "size", "of"), pairs


def _across(shared: DataFrame, groups: DataFrame, sets: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) that may be similar and are not in one group yet; they link all groups that such pairs link.

    Sets that share a signature with many others are paired by finer ones.  Within a signature, the
    members outside its largest group are compared with everyone else, so the members of that group
    are not paired among themselves.
    """
    rows = shared.select("sig", "node", "size").join(groups, "node", "left")
    rows = _store(rows.select("sig", "node", "size", F.coalesce("component", "node").alias("of")), "similar_groups")
    open_rows = _store(rows.join(_main_groups(rows), "sig"), "similar_open")
    many = open_rows.where(F.col("members") > MANY).select(F.col("main").alias("family"), "node", "size", "of").distinct()
    finer, close = _refined(_store(many, "similar_families"), sets, source, width, percent)
    rows = _store(open_rows.where(F.col("members") <= MANY).select("sig", "node", "size", "of").unionByName(finer), "similar_groups")
    rows = _store(rows.join(_main_groups(rows).drop("members"), "sig"), "similar_open")
    rest = rows.where("of != main").selectExpr("sig", "node AS x", "size AS x_size", "of AS x_of")
    pairs = rest.join(rows, "sig").where((F.col("of") != F.col("x_of")) & ((F.col("of") == F.col("main")) | (F.col("x") < F.col("node"))))
    pairs = pairs.where(_alike("size", "x_size", percent)).select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
    return pairs.unionByName(close).distinct()


def similar_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` (70 to 100) hundredths.  The component id is the smallest id reachable by links.
    A null or blank text has no shingles and no links; rows with a null id have a null component
    unless they are linked to others.  Other columns are ignored.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must be from 70 to 100")

    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release_kept()
        for texts in batches:
            found = [shingles(t, width) for t in texts]
            sets = {"node": map(node_of, found), "size": map(len, found), "parity": (parity_of(f, parity_bits(len(f))) for f in found)}
            yield pd.DataFrame({name: list(values) for name, values in sets.items()})

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest"))
    rows = source.select("id", "digest", F.pandas_udf(describe, "node long, size long, parity array<long>")("text").alias("s"))
    nodes = _store(rows.select("id", "digest", "s.*"), "similar_nodes")
    shared = _store(shared_signatures(docs, width, percent, text_col), "similar_signatures")

    # One text stands for a node.
    sets = nodes.join(shared.select("node").distinct(), "node").groupBy("node").agg(
        F.min("digest").alias("digest"), F.first("size").alias("size"), F.first("parity").alias("parity")
    )
    sets, texts = _store(sets, "similar_sets"), source.select("digest", "text")

    hubs = shared.where("node != hub").where(_alike("size", "hub_size", percent)).groupBy("node", "hub").agg(F.count("*").alias("n"))
    hubs = _store(hubs, "similar_hub_pairs")
    nearest = hubs.groupBy("node").agg(F.max(F.struct("n", "hub"))["hub"].alias("a")).select("a", F.col("node").alias("b"))
    links = verified(nearest, sets, texts, width, percent)
    tried = hubs.selectExpr("hub AS a", "node AS b")
    others = _apart(tried, connected_components(links)).join(nearest, ["a", "b"], "left_anti")
    groups = connected_components(links.unionByName(verified(others, sets, texts, width, percent)))
    apart = _across(shared, groups, sets, texts, width, percent).join(tried, ["a", "b"], "left_anti")
    found = verified(apart, sets, texts, width, percent)
    group_of = lambda k: groups.select(F.col("node").alias(k), F.col("component").alias(f"of_{k}"))
    bridges = found.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    merged = connected_components(bridges.select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b")))

    placed = (
        nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        .join(merged.withColumnRenamed("node", "group"), "group", "left")
        .select("id", "size", F.coalesce("component", "group").alias("group"))
    )
    least = placed.where("size > 0").groupBy("group").agg(F.min("id").alias("first"))
    return placed.join(least, "group", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")
    )
