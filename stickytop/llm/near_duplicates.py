"""Exact similarity join of documents on word shingles, and its components.

Documents with equal shingle sets are one class. Shingles that occur in one
class only can't be shared, so postings are kept for the others alone, and a
class with too few of them is settled at once. The rest are joined by prefix:
with shingles ordered from rare to frequent, two similar classes share at least
``k`` of their first ones if ``k - 1`` more than the usual prefix are looked
at. Each class picks the k with the least estimated candidate cost, and a pair
is verified only if it shares as many as the smaller of its two choices asks.

Groups of thousands of near copies would have millions of pairs. Each class is
therefore first compared with one central class of its postings; classes joined
by that need no comparison with each other, and only pairs between different
components are enumerated afterwards. Most of those are ruled out while they are
joined, by bitmaps of the two sets: bits that differ are shingles that differ.
Links between all different texts are found or implied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from stickytop.llm.columns import ROWS, join_by_size, unused_name, with_text_columns
from stickytop.llm.words import WHITESPACE, column_bytes, mix, slices, split_words, window_hashes, windows_inside
from stickytop.session import scratch_path

SHINGLE = 5
SIMILARITY_PERCENT = 80

#: Most prefix tokens that a pair may be asked to share.
MAX_SHARED = 6
#: Shingles per group of postings, to bound a task's memory.
GROUP_SHINGLES = 1_500_000
#: Bytes of text whose postings are dealt together.
DEAL_BYTES = 2 << 20
#: Shingles are compared by hashes of this many bits.
TOKEN_BITS = 48

#: Documents looked at to find frequent shingles, whose postings are spread.
#: The sample decides where postings are sorted, never which links are found.
FREQUENCY_SAMPLE = 4096
#: Texts of the sample that a frequent shingle occurs in, at least.
FREQUENT_IN_SAMPLE = 16
#: Most shingles treated as frequent, to bound what every task receives.
MAX_FREQUENT = 100_000


def shingle_sets(texts: list[bytes | None], size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Different shingle hashes of each text, and a 64-bit signature of each set.

    A text of fewer words than ``size`` has its whole sequence as one shingle.
    """
    words = split_words(texts, WHITESPACE, lower=True)
    hashes, at = words.hashes(), windows_inside(words, size)
    windows = window_hashes(hashes, size)[at] if len(at) else np.empty(0, np.uint64)
    cuts = np.searchsorted(at, words.first)
    sets, signatures = [], np.zeros(len(texts), np.uint64)
    for i, (a, b) in enumerate(zip(cuts.tolist(), cuts[1:].tolist(), strict=False)):
        first, last = int(words.first[i]), int(words.first[i + 1])
        found = np.unique(windows[a:b]) if b > a else window_hashes(hashes[first:last], last - first) if last > first else windows[:0]
        sets.append(found)
        signatures[i] = mix(found + np.uint64(len(found))).sum(dtype=np.uint64)
    return sets, signatures


def _planes(values: np.ndarray) -> bytes:
    """Bytes of the numbers, first all lowest ones, and so on: high ones are alike and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(width, len(planes) // width).T.copy().view(kind).ravel()


def _frequent_shingles(documents: DataFrame, size: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a good part of all different texts share, in order, and in how many about.

    Each occurs in more than one class for certain. Which ones a sample misses
    makes no difference to the links.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(column_bytes(batch, "text")):
                sets, signatures = shingle_sets(texts, size)
                shifted = [(s >> np.uint64(64 - TOKEN_BITS)).view(np.int64) for s in sets]
                yield pa.RecordBatch.from_pydict({"class": signatures.view(np.int64), "tokens": pa.array(shifted, pa.list_(pa.int64()))})

    sampled = documents.select("text").sample(min(1.0, FREQUENCY_SAMPLE / max(rows, 1)), seed=1)
    texts = sampled.mapInArrow(tokens, "class long, tokens array<long>").dropDuplicates(["class"])
    counts = texts.select(F.explode("tokens").alias("token")).groupBy("token").count().filter(F.col("count") >= FREQUENT_IN_SAMPLE)
    found = sorted((r.token, r["count"]) for r in counts.orderBy(F.desc("count"), "token").limit(MAX_FREQUENT).collect())
    scale = max(1, rows // FREQUENCY_SAMPLE)
    return np.array([t for t, _ in found], np.uint64), np.array([c * scale for _, c in found], np.int64)


def _places(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens are frequent, and the place of each in the ordered frequent ones."""
    if not len(frequent):
        return np.zeros(len(tokens), bool), np.zeros(len(tokens), np.int64)
    place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    return frequent[place] == tokens, place


def _dealt_shingles(documents: DataFrame, size: int, groups: int, frequent: np.ndarray) -> DataFrame:
    """Postings of runs of texts, by group: ordered tokens, the places of their classes, and these classes with their sizes.

    A group receives the classes that it has postings of, and no others, so that
    what is dealt grows with the postings and not with the number of groups.
    """
    width = np.uint64(-(-(1 << TOKEN_BITS) // groups))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            for _, texts in slices(column_bytes(batch, "text"), DEAL_BYTES):
                measured = [shingle_sets(part, size) for _, part in slices(texts)]
                sets, signatures = [s for own, _ in measured for s in own], np.concatenate([own for _, own in measured])
                _, chosen = np.unique(signatures, return_index=True)
                chosen = [i for i in chosen.tolist() if len(sets[i])]
                if not chosen:
                    continue
                tokens = np.concatenate([sets[i] for i in chosen]) >> np.uint64(64 - TOKEN_BITS)
                sizes = np.array([len(sets[i]) for i in chosen], np.uint32)
                owner = np.repeat(np.arange(len(chosen), dtype=np.uint32), sizes)
                order = np.argsort(tokens)
                tokens, owner = tokens[order], owner[order]
                part = (tokens // width).astype(np.int64)
                often, _ = _places(tokens, frequent)
                if often.any():
                    part[often] = groups + (signatures[chosen][owner[often]] % np.uint64(groups)).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    part, tokens, owner = part[order], tokens[order], owner[order]
                starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
                ends = list(zip(starts, [*starts[1:], len(tokens)], strict=True))
                steps = [np.diff(tokens[a:b], prepend=np.uint64(0)) for a, b in ends]
                held, owner = np.unique(part * len(chosen) + owner, return_inverse=True)
                cuts = np.append(np.searchsorted(held, part[starts] * len(chosen)), len(held)).tolist()
                own = [held[a:b] % len(chosen) for a, b in zip(cuts, cuts[1:], strict=False)]
                owners = [_planes((owner[a:b] - first).astype(np.uint32)) for (a, b), first in zip(ends, cuts, strict=False)]
                classes = signatures[chosen]
                columns = [part[starts].tolist(), [_planes(s) for s in steps], owners, [classes[c].tobytes() for c in own], [sizes[c].tobytes() for c in own]]
                yield pa.RecordBatch.from_pydict(dict(zip(("part", "tokens", "owners", "classes", "sizes"), map(list, columns), strict=True)), schema)

    schema = pa.schema([("part", pa.int64())] + [(n, pa.binary()) for n in ("tokens", "owners", "classes", "sizes")])

    return documents.select("text").mapInArrow(deal, "part long, tokens binary, owners binary, classes binary, sizes binary")


def _shared_shingles(documents: DataFrame, size: int, groups: int, frequent: np.ndarray, about: np.ndarray) -> DataFrame:
    """(class, n, token, df) of every shingle that occurs in at least two classes.

    Postings are dealt to groups by ranges of shingles and counted there. Those
    of ``frequent`` shingles, which could fill a group alone, are dealt by class
    instead and take their ``about`` as df: any order of shingles that all
    classes agree on finds the same links.
    """

    def gather(table: pa.Table) -> pa.Table:
        tokens, classes, sizes = [], [], []
        for row in table.to_batches(max_chunksize=64):
            for t, o, c, n in zip(*(row.column(i).to_pylist() for i in range(1, 5)), strict=True):
                owner = _numbers(o, np.uint32)
                tokens.append(np.cumsum(_numbers(t, np.uint64), dtype=np.uint64))
                classes.append(np.frombuffer(c, np.uint64)[owner])
                sizes.append(np.frombuffer(n, np.uint32)[owner])
        token, cls, n = np.concatenate(tokens), np.concatenate(classes), np.concatenate(sizes)
        del tokens, classes, sizes
        order = np.argsort(token)
        token, cls, n = token[order], cls[order], n[order]
        again = np.zeros(len(token) + 1, bool)
        again[1:-1] = token[1:] == token[:-1]
        twice = again[1:] | again[:-1] | _places(token, frequent)[0]
        token, cls, n = token[twice], cls[twice], n[twice]
        order = np.lexsort((cls, token))  # copies in different batches repeat a class's shingles
        token, cls, n = token[order], cls[order], n[order]
        fresh = np.ones(len(token), bool)
        fresh[1:] = (token[1:] != token[:-1]) | (cls[1:] != cls[:-1])
        token, cls, n = token[fresh], cls[fresh], n[fresh]
        _, which, count = np.unique(token, return_inverse=True, return_counts=True)
        often, place = _places(token, frequent)
        df = np.where(often, about[place], count[which]) if len(about) else count[which]
        keep = df > 1
        return pa.table({"class": cls[keep].view(np.int64), "n": n[keep].astype(np.int64), "token": token[keep].view(np.int64), "df": df[keep]})

    dealt = _dealt_shingles(documents, size, groups, frequent)
    return dealt.repartition(groups, "part").groupBy("part").applyInArrow(gather, "class long, n long, token long, df long")


def _store(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b).

    Each round takes the smallest label among neighbours and then the label of
    that label, so that chains shrink by half or more.
    """
    both = _store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "links")
    labels = _store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        stepped = _store(lower.join(jump, "next", "left").select("node", F.least("next", "further").alias("new"), "component"), "labels")
        changed = stepped.filter("new <> component").limit(1).count()
        labels = stepped.select("node", F.col("new").alias("component"))
        if not changed:
            return labels


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shared shingles reach ``percent`` of their union."""
    side = lambda name: sets.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    return joined.filter(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def _prefix(percent: int) -> Column:
    """(cost, shared): the number of shared tokens to ask for, by the least candidate cost."""
    usual = F.col("n") - F.ceil(F.col("n") * percent / 100) - (F.col("n") - F.size("tokens"))
    most = F.least(F.lit(MAX_SHARED), F.size("tokens") - usual)
    cost = lambda k: F.aggregate(F.slice("dfs", 1, (usual + k).cast("int")), F.lit(0).cast("long"), lambda total, df: total + df) / k
    return F.array_min(F.transform(F.sequence(F.lit(1), most.cast("int")), lambda k: F.struct(cost(k).alias("cost"), k.alias("shared"), (usual + k).cast("int").alias("length"))))


def _bitmap(half: int) -> Column:
    """64 bits, each the parity of a set's tokens that fall on it; half 0 and 1 take different tokens."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("token").bitwiseAND(63).cast("int"))
    return F.bit_xor(F.when(F.col("token").bitwiseAND(64) == 64 * half, bit).otherwise(0))


def link_classes(documents: DataFrame, rows: int, total: int, size: int, percent: int) -> DataFrame:
    """(node, component) of the classes that have links, given the number of documents and of all their shingles."""
    groups = max(1, -(-total // GROUP_SHINGLES), documents.sparkSession.sparkContext.defaultParallelism)
    listed = _shared_shingles(documents, size, groups, *_frequent_shingles(documents, size, rows)).groupBy("class", "n").agg(
        F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"), _bitmap(0).alias("low_bits"), _bitmap(1).alias("high_bits")
    )
    # A class is linked only if enough of its shingles occur elsewhere.
    listed = listed.filter(100 * F.size("shared") >= percent * F.col("n"))
    sets = _store(listed.select("class", "n", F.col("shared.token").alias("tokens"), F.col("shared.df").alias("dfs"), "low_bits", "high_bits"), "shingle-sets")
    chosen = sets.withColumn("prefix", _prefix(percent))
    common = F.size("tokens") / F.col("n")
    postings = _store(
        chosen.select("class", "n", F.size("tokens").alias("listed"), common.alias("common"), "low_bits", "high_bits", F.col("prefix.shared").alias("asked"), F.explode(F.slice("tokens", F.lit(1), F.col("prefix.length"))).alias("token")),
        "prefixes",
    )

    centres = postings.groupBy("token").agg(F.max(F.struct("common", "class")).alias("centre"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    near = postings.join(centres, "token").select(F.col("class").alias("a"), F.col("centre.class").alias("b"), "centre.common").filter("a <> b")
    best = near.groupBy("a", "b", "common").count().groupBy("a").agg(F.max(F.struct("common", "count", "b")).alias("best"))
    links = _store(_verified(best.select("a", "best.b"), sets, percent), "central-links")
    joined = components(links)

    placed = postings.join(joined, F.col("class") == F.col("node"), "left").withColumn("component", F.coalesce("component", "class")).drop("node")
    placed = _store(placed, "placed-prefixes")
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("token")
    open_ = _store(placed.join(mixed, "token", "left_semi"), "open-prefixes")
    left, right = (open_.select("token", *(F.col(c).alias(f"{c}_{s}") for c in ("class", "n", "asked", "component", "listed", "low_bits", "high_bits"))) for s in "ab")
    # Shared shingles are at most the listed ones of either side, and each bit that differs takes one from the two lists.
    differ = sum(F.bit_count(F.col(f"{half}_a").bitwiseXOR(F.col(f"{half}_b"))) for half in ("low_bits", "high_bits"))
    twice = F.least(2 * F.col("listed_a"), 2 * F.col("listed_b"), F.col("listed_a") + F.col("listed_b") - differ)
    possible = (100 + percent) * twice >= 2 * percent * (F.col("n_a") + F.col("n_b"))
    pairs = left.join(right, (left.token == right.token) & (F.col("class_a") < F.col("class_b")) & (F.col("component_a") != F.col("component_b")) & possible)
    counted = pairs.groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b")).agg(F.count(F.lit(1)).alias("found"), F.min(F.least("asked_a", "asked_b")).alias("asked"))
    rest = _store(_verified(counted.filter("found >= asked").select("a", "b"), sets, percent), "other-links")
    return components(links.union(rest)) if rest.limit(1).count() else joined


def _measure(size: int) -> Callable[[list[bytes | None]], list[np.ndarray]]:
    """Computes the number of shingles and the class of each text."""

    def measure(texts):
        sets, signatures = shingle_sets(texts, size)
        return [np.array([len(s) for s in sets], np.int64), signatures.view(np.int64)]

    return measure


def _classified(documents: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, n_shingles, class) of every document, and (class, smallest, component) of every class with words."""
    fields = [StructField("n_shingles", LongType()), StructField("class", LongType())]
    rows = _store(with_text_columns(documents, _measure(size), fields, keep=["doc_id"]), "document-classes")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    linked = link_classes(documents, count, total, size, percent)
    classes = rows.filter("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    placed = classes.join(linked, F.col("class") == F.col("node"), "left").select("class", "smallest", F.coalesce("component", "class").alias("component"))
    return rows, _store(placed, "classes")


def near_duplicates(documents: DataFrame, size: int = SHINGLE, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    component_id is the smallest doc_id that can be reached by links between
    documents whose sets have ``percent`` of their union in common. Documents
    without words are linked with nothing.
    """
    rows, placed = _classified(documents, size, percent)
    ids = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = placed.join(ids, "component").select("class", "component_id")
    joined = rows.filter("n_shingles > 0").join(found, "class").select("doc_id", "n_shingles", "component_id")
    return joined.union(rows.filter("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each component, with the smallest doc_id, unchanged; all documents without words stay.

    Documents whose id is their own are chosen by it. Only where an id is null
    or repeated are texts looked at again, to find the rows of the chosen text
    and keep one of them.
    """
    rows, placed = _classified(documents, SHINGLE, SIMILARITY_PERCENT)
    best = F.min(F.struct(F.col("smallest").isNull().alias("unnamed"), "smallest", "class"))
    chosen = _store(placed.groupBy("component").agg(best.alias("best")).select(F.col("best.smallest").alias("chosen_id"), F.col("best.class").alias("chosen_class")), "chosen")
    repeated = _store(rows.groupBy("doc_id").count().filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    copies = rows.filter("n_shingles > 0").join(chosen, (F.col("class") == F.col("chosen_class")) & (F.col("doc_id") == F.col("chosen_id")), "left_anti")
    left_out = _store(copies.select(F.col("doc_id").alias("copy")).union(repeated).filter("copy is not null").distinct(), "copies")
    single = join_by_size(documents.filter("doc_id is not null"), left_out, F.col("doc_id") == F.col("copy"), "left_anti")
    if not repeated.limit(1).count():
        return single
    unclear = join_by_size(documents, repeated, F.col("doc_id").eqNullSafe(F.col("repeated_id")), "left_semi")
    size, kind = unused_name(documents, "n_shingles"), unused_name(documents, "class")
    measured = with_text_columns(unclear, _measure(SHINGLE), [StructField(size, LongType()), StructField(kind, LongType())])
    same = (F.col(kind) == F.col("chosen_class")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    one = join_by_size(measured.filter(F.col(size) > 0), chosen, same, "left_semi").dropDuplicates([kind])
    return single.union(one.select(*documents.columns)).union(measured.filter(F.col(size) == 0).select(*documents.columns))
