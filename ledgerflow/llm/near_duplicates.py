"""Near-duplicate documents by Order MinHash, verified by a banded alignment.

A document is the sequence of its runs of five words; a run that comes again is
labelled with its occurrence number. Two documents are linked if the longest common
subsequence L of their runs reaches 80% of all their different runs, L / (n1 + n2 - L).
That is the Jaccard similarity of the runs, counting only those in the same order.

Candidates: each of ``SAMPLES`` hash orders picks the three least runs of a document and
joins them in text order to a key. Documents at the similarity limit share about half
of their keys; the chance to share none is about 1 in 100,000. The leader of a key is the
document whose keys are the most common ones, such as the original of many copies. All keys with
the same leader form one part, so texts that share many keys are not compared for each
of them. First every text of a part is compared with its leader; in large parts, those whose
sketches rule that out are compared with one of a few more leaders.

Then the texts outside the largest class of a part are compared with all others of the part.
Parts of more than ``PART_TEXTS`` texts, such as that of a common template, are first dealt
anew by the rarest runs of their texts, of which linked texts share at least one. Where that
does not save comparisons, or a run is in too many texts, the part is compared in blocks, each
with each. Neither loses a pair.

Texts are only read for pairs whose small sketches of ``BINS`` minima agree well enough.
A pair at the similarity limit fails that check about once in 500,000 cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import mix, shingles_of, slices, words_of
from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.work_tables import passing_tables, written

RUN_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 16
PICKS = 3
#: Further leaders of each part of more than ``PART_TEXTS`` texts.
LEADERS = 3
#: Texts that are compared wholly at once. Larger parts are dealt by rare runs or compared in blocks.
PART_TEXTS = 1000
#: The share of comparisons that dealing by rare runs may leave; otherwise parts are compared in blocks.
WORTH = 0.7
#: Different runs whose texts are looked up at once when a part is compared.
_RUNS_AT_ONCE = 4096
#: Minima in the small sketch of a document, and the share of equal ones that a pair needs.
BINS = 128
EQUAL_BINS = 0.6

_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))
_FACTORS = mix(_SALTS) | np.uint64(1)
_REPEAT_BITS = 22


def labelled_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs, each with its occurrence number in the text, and each text's first run."""
    runs, first = shingles_of(words_of(texts), RUN_WORDS)
    own = runs ^ np.repeat(mix(np.arange(len(texts), dtype=np.uint64)), np.diff(first))
    ranked = np.sort(own)
    again = np.zeros(1 << _REPEAT_BITS, bool)
    again[ranked[1:][ranked[1:] == ranked[:-1]] >> np.uint64(64 - _REPEAT_BITS)] = True
    # Only runs that may come again need numbers; the rest come once.
    maybe = np.flatnonzero(again[own >> np.uint64(64 - _REPEAT_BITS)])
    order = maybe[np.argsort(own[maybe], kind="stable")]
    begins = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]))
    occurrence = (np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))).astype(np.uint64)
    later = occurrence > 0
    runs[order[later]] = mix(runs[order[later]] + mix(occurrence[later]))
    return runs, first


def order_keys(runs: np.ndarray, first: np.ndarray, salts: np.ndarray = _SALTS) -> np.ndarray:
    """The Order MinHash keys of all texts, one row for each; texts without runs have no meaning here."""
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    # About 16 runs of a text rank below its limit; all runs of the few with too few are ranked.
    limit = np.where(size > 16, np.uint64(0xFFFFFFFFFFFFFFFF) // np.maximum(size, 17).astype(np.uint64) * np.uint64(16), np.uint64(0xFFFFFFFFFFFFFFFF))
    limits = limit[text]
    keys = np.empty((len(size), len(salts)), np.uint64)
    for sample, (salt, factor) in enumerate(zip(salts, mix(salts) | np.uint64(1))):
        ranks = (runs ^ salt) * factor
        low = np.flatnonzero(ranks <= limits)
        few = np.bincount(text[low], minlength=len(size)) < np.minimum(size, PICKS)
        if few.any():
            low = np.flatnonzero((ranks <= limits) | few[text])
        low = low[np.lexsort((ranks[low], text[low]))]
        begins = np.searchsorted(text[low], np.arange(len(size)))
        picked = begins[:, None] + np.arange(PICKS)
        beyond = np.arange(PICKS) >= size[:, None]
        places = np.where(beyond, len(runs), np.append(low, [len(runs)] * PICKS)[np.minimum(picked, len(low))])
        places.sort(axis=1)
        key = np.full(len(size), salt)
        for k in range(PICKS):
            some = size > k
            key[some] = mix(key[some] + runs[places[some, k]])
        keys[:, sample] = key
    return keys.view(np.int64)


def bin_minima(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the least run in each of ``BINS`` equal ranges of hashes, cut to 16 bits; 0 for an empty range."""
    texts = len(first) - 1
    slot = np.repeat(np.arange(texts) * BINS, np.diff(first)) + (runs // np.uint64((1 << 64) // BINS)).astype(np.int64)
    least = np.full(texts * BINS, np.uint64(0xFFFFFFFFFFFFFFFF))
    np.minimum.at(least, slot, runs)
    minima = np.zeros(texts * BINS, np.uint16)
    minima[slot] = (least[slot] & np.uint64(0xFFFF)) | np.uint64(1)
    return minima.reshape(texts, BINS)


def _set_flags(flags: np.ndarray) -> np.ndarray:
    """How many of the ``BINS`` flags are set in each row, adding eight at once."""
    return flags.view(np.uint64).sum(1) * np.uint64(0x0101010101010101) >> np.uint64(56)


def enough_equal_bins(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of two sketch tables, whether ``EQUAL_BINS`` of the filled bins agree."""
    return _set_flags((a == b) & (a > 0)) >= EQUAL_BINS * _set_flags((a | b) > 0)


def ordered_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """L / (n1 + n2 - L) of two sequences of labelled runs; 0 where it is below ``SIMILARITY``.

    A pair that reaches the limit leaves at most a ninth of all runs unmatched, so only
    matches in a diagonal band of that width can belong to its alignment. Labelled runs
    are unique in a document, hence the alignment is a longest increasing subsequence.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(at_a - at_b) <= total * (1 - SIMILARITY) / (1 + SIMILARITY)
    if band.sum() < SIMILARITY * (total - band.sum()):
        return 0.0
    path = at_b[band][np.argsort(at_a[band])]
    common = len(path) if (path[1:] > path[:-1]).all() else _longest_increasing(path)
    found = common / (total - common)
    return found if found >= SIMILARITY else 0.0


def _longest_increasing(values: np.ndarray) -> int:
    tails = np.full(len(values) + 1, np.iinfo(np.int64).max)
    length = 0
    for v in values.tolist():
        at = length if not length or v > tails[length - 1] else int(np.searchsorted(tails[:length], v))
        tails[at] = v
        length = max(length, at + 1)
    return length


def _sketches(docs: DataFrame) -> DataFrame:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            runs, first = labelled_runs(part.column("text"))
            keys = [k if n else None for k, n in zip(order_keys(runs, first), np.diff(first))]
            keys = pa.array(keys, pa.list_(pa.int64()))
            bins = pa.array([b.tobytes() for b in bin_minima(runs, first)], pa.binary())
            yield pa.record_batch([part.column("id"), part.column("digest"), keys, bins], ["id", "digest", "keys", "bins"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("id", F.unhex(F.md5(text.cast("binary"))).alias("digest"), text.alias("text"))
    kind = dict(docs.dtypes)["id"]
    return rows.mapInArrow(sketched, f"id {kind}, digest binary, keys array<long>, bins binary")


def _first_likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with the first leader of its part whose sketch does not rule out a link.

    A text that leads the part itself is only compared with the leaders before it.
    """
    for batch in batches:
        leaders = batch.column("leaders")
        text = np.repeat(np.arange(batch.num_rows), pc.list_value_length(leaders).to_numpy())
        lead, rows = leaders.flatten(), pa.array(text)
        a, b = (
            np.frombuffer(b"".join(bins.to_pylist()), np.uint16).reshape(-1, BINS)
            for bins in (batch.column("bins"), lead.field("bins"))
        )
        ids = batch.column("id").take(rows)
        itself = pc.equal(ids, lead.field("id")).to_numpy(zero_copy_only=False)
        found = np.flatnonzero(enough_equal_bins(a[text], b) | itself)
        found = found[np.unique(text[found], return_index=True)[1]]
        found = pa.array(found[~itself[found]])
        yield pa.record_batch([ids.take(found), lead.field("id").take(found)], ["a", "b"])


def _led(parts: DataFrame, bins: DataFrame) -> DataFrame:
    """Likely links (a, b) from the texts of ``parts`` (lead, id) to a leader of their part.

    Large parts have ``LEADERS`` further leaders, drawn at random, as most of their texts may differ from the first.
    """
    drawn = [F.min(F.struct(F.xxhash64("id", "lead", F.lit(draw)), "id"))["id"] for draw in range(LEADERS)]
    leaders = parts.groupBy("lead").agg(F.count("*").alias("n"), F.array("lead").alias("first"), F.array(*drawn).alias("drawn"))
    leaders = leaders.select("lead", F.posexplode(F.when(F.col("n") > PART_TEXTS, F.concat("first", "drawn")).otherwise(F.col("first"))).alias("place", "id"))
    leaders = leaders.join(bins, "id").groupBy("lead").agg(F.sort_array(F.collect_list(F.struct("place", "id", "bins"))).alias("leaders"))
    rows = parts.where("id != lead").join(bins, "id").join(leaders, "lead").select("id", "bins", "leaders")
    kind = dict(parts.dtypes)["id"]
    return rows.mapInArrow(_first_likely, f"a {kind}, b {kind}")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            for piece in slices(iter([part]), "text_b"):
                a, first_a = labelled_runs(piece.column("text_a"))
                b, first_b = labelled_runs(piece.column("text_b"))
                near = [
                    ordered_similarity(a[i:j], b[k:m]) > 0
                    for i, j, k, m in zip(first_a, first_a[1:], first_b, first_b[1:])
                ]
                yield piece.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    for end in "ab":
        pairs = pairs.join(docs.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.mapInArrow(compared, pairs.select("a", "b").schema)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each part, from batches in the order of their column ``part``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        part = rows.column("part").to_numpy()
        begins = np.flatnonzero(np.diff(part, prepend=~part[0])).tolist()
        for start, stop in zip(begins, begins[1:]):
            yield rows.slice(start, stop - start)
        held = rows.slice(begins[-1])
    if held is not None:
        yield held


def _class_numbers(part: pa.Table) -> np.ndarray:
    return part.column("class").combine_chunks().dictionary_encode().indices.to_numpy().copy()


def _with_likely_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose sketches do not rule out a link to another class of their part."""
    for part in _parts(batches):
        kind = _class_numbers(part)
        if not kind.any():
            continue
        bins = np.frombuffer(b"".join(part.column("bins").to_pylist()), np.uint16).reshape(-1, BINS)
        near = np.zeros(len(kind), bool)
        # Of two texts in different classes, at least one is outside the largest class.
        for i in np.flatnonzero(kind != np.bincount(kind).argmax()).tolist():
            partners = enough_equal_bins(bins, bins[i]) & (kind != kind[i])
            near |= partners
            near[i] |= partners.any()
        if near.any():
            yield from part.select(["part", "id", "class"]).filter(pa.array(near)).to_batches()


def shared_runs(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many labelled runs each two texts have in common, as a square table."""
    texts = len(first) - 1
    text = np.repeat(np.arange(texts), np.diff(first))
    _, number, times = np.unique(runs, return_inverse=True, return_counts=True)
    common = times[number] > 1
    text, number = text[common], np.unique(number[common], return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    text, number = text[order], number[order]
    shared = np.zeros((texts, texts), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, _RUNS_AT_ONCE):
        here = slice(*np.searchsorted(number, [start, start + _RUNS_AT_ONCE]))
        holds = np.zeros((texts, min(_RUNS_AT_ONCE, int(number[-1]) + 1 - start)), np.float32)
        holds[text[here], number[here] - start] = 1
        shared += holds @ holds.T
    return shared


def _linked_in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all classes of each part which any links of its texts join."""
    for part in _parts(batches):
        kind = _class_numbers(part)
        runs, first = labelled_runs(part.column("text").combine_chunks())
        shared, size = shared_runs(runs, first), np.diff(first)
        enough = shared >= SIMILARITY * (size[:, None] + size - shared) - 0.01
        found = []
        for i, j in np.argwhere(np.triu(enough & (kind[:, None] != kind), 1)).tolist():
            if kind[i] != kind[j] and ordered_similarity(runs[first[i] : first[i + 1]], runs[first[j] : first[j + 1]]):
                kind[kind == kind[j]] = kind[i]
                found.append((i, j))
        if found:
            ids = part.column("id").combine_chunks()
            yield pa.record_batch([ids.take(pa.array(end)) for end in zip(*found)], ["a", "b"])


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` (part, id, class) of parts with several classes, with the part's number of texts ``n``,
    its largest class ``main`` and the number ``few`` of texts outside that."""
    kinds = rows.groupBy("part", "class").agg(F.count("*").alias("own"))
    largest = F.max(F.struct("own", "class")).alias("largest")
    parts = kinds.groupBy("part").agg(F.sum("own").alias("n"), largest).where("n > largest.own")
    parts = parts.select("part", "n", F.col("largest.class").alias("main"), (F.col("n") - F.col("largest.own")).alias("few"))
    return rows.join(parts, "part")


def _rare_runs(texts: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(id, run) with the rarest runs of each text, so many that linked texts have one of them in common.

    A linked text lacks at most a fifth of the other's runs. So of that many runs and one more, the
    first in an order that holds for all texts, it has at least one, and the first of those they
    share is among the first of both. Runs of a single text count, but nobody shares them.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            runs, first = labelled_runs(part.column("text"))
            size = np.diff(first)
            ids = part.column("id").take(pa.array(np.repeat(np.arange(len(size)), size)))
            yield pa.record_batch([ids, pa.array(np.repeat(size, size)), pa.array(runs.view(np.int64))], ["id", "size", "run"])

    runs = texts.select("id", "text").mapInArrow(listed, f"id {dict(texts.dtypes)['id']}, size long, run long")
    runs = write(runs, "runs")
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    shared = runs.join(shared, "run").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "run"))).alias("runs"))
    # The small addition keeps rounding from taking a run too few.
    needed = F.floor(F.col("size") * (1 - SIMILARITY) + 0.001) + 1 - (F.col("size") - F.size("runs"))
    return shared.select("id", F.explode(F.slice("runs", F.lit(1), F.greatest(needed, F.lit(0)).cast("int"))).alias("run")).select("id", "run.run")


def _comparisons(rows: DataFrame) -> float:
    return rows.agg(F.sum(F.col("n").cast("double"))).first()[0] or 0


def _small_parts(rows: DataFrame, texts: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``rows`` (part, id, class) dealt into parts of about ``PART_TEXTS`` texts at most.

    Any two texts of a part that differ in class and may be linked share one of the new parts.
    """
    columns, rows = rows.columns, write(_sized(rows), "parts")
    small, large = (rows.where(F.col("n") <= PART_TEXTS).select(columns), rows.where(F.col("n") > PART_TEXTS))
    before = _comparisons(large)
    if not before:
        return small
    members = large.select("id", "class").distinct()
    rare = _rare_runs(texts.join(members, "id", "left_semi"), write)
    # A text whose row is repeated counts once, as the hashes of its copies would cancel out below.
    dealt = write(members.join(rare, "id").select(F.col("run").alias("part"), "id", "class").distinct(), "dealt")
    # Runs of the same texts need one part only.
    marks = F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("ids"), F.min("id").alias("low"), F.max("id").alias("high")
    same = dealt.groupBy("part").agg(*marks).where("n > 1").groupBy("n", "ids", "low", "high").agg(F.min("part").alias("part"))
    dealt = write(_sized(dealt.join(same.select("part"), "part", "left_semi")), "parts")
    if _comparisons(dealt) < WORTH * before:
        small = small.union(dealt.where(F.col("n") <= PART_TEXTS).select(columns))
        large = dealt.where(F.col("n") > PART_TEXTS)
    # Each block of texts outside the largest class meets each block of the part.
    blocks, few = (F.ceil(F.col(n) * 2 / PART_TEXTS).cast("int") for n in ("n", "few"))
    place, all_of = F.xxhash64("id"), lambda size: F.sequence(F.lit(0), size - 1)
    met = F.transform(all_of(few), lambda block: F.xxhash64("part", block, F.pmod(place, blocks).cast("int")))
    meets = F.transform(all_of(blocks), lambda block: F.xxhash64("part", F.pmod(place, few).cast("int"), block))
    tiles = F.when(F.col("class") == F.col("main"), met).otherwise(F.array_union(met, meets))
    return small.union(large.select(F.explode(tiles).alias("part"), "id", "class"))


def _links_left(rows: DataFrame, bins: DataFrame, texts: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) between texts that share a part but have different classes."""
    rows = _small_parts(rows, texts, write)
    kind = dict(texts.dtypes)["id"]
    likely = rows.join(bins, "id").select("part", "id", "class", "bins").repartition("part").sortWithinPartitions("part")
    likely = likely.mapInArrow(_with_likely_partner, f"part long, id {kind}, class {kind}")
    whole = likely.join(texts.select("id", "text"), "id").repartition("part").sortWithinPartitions("part")
    return write(whole.mapInArrow(_linked_in_parts, f"a {kind}, b {kind}"), "links")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id) for every id of ``docs``; a class is named by its least doc_id.

    A class holds all documents that links connect, directly or through others. Equal
    texts are always linked (a null text equals an empty one); texts without words have
    no other links. Texts of fewer than five words have one run, all their words. Rows that
    repeat a doc_id count as one document; rows without one are left out.
    """
    with passing_tables(docs.sparkSession) as write:
        return written(_classes(docs, write), "classes")


def _classes(docs: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    docs = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null")
    sketches = write(_sketches(docs), "sketches")
    texts = sketches.groupBy("digest").agg(F.min("id").alias("first"), F.any_value("keys").alias("keys"), F.any_value("bins").alias("bins"))
    texts = write(texts, "texts")
    bins = texts.select(F.col("first").alias("id"), "bins")
    copies = sketches.join(texts.select("digest", "first"), "digest").select(F.col("id").alias("a"), F.col("first").alias("b"))
    buckets = texts.where("keys is not null").select(F.col("first").alias("id"), F.explode("keys").alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = write(buckets.join(shared, "key"), "buckets")
    # Only texts that share a key are ever compared.
    texts = write(docs.join(buckets.groupBy("id").agg(F.sum("n").alias("usual")), "id"), "compared")
    lead = F.max(F.struct("usual", F.xxhash64("id").alias("hash"), "id"))
    leaders = buckets.join(texts.select("id", "usual"), "id").groupBy("key").agg(lead.alias("lead")).select("key", F.col("lead.id").alias("lead"))
    parts = write(buckets.join(leaders, "key").select("lead", "id").distinct(), "parts")

    links = write(_verified(_led(parts, bins), texts), "links")
    # Linked to one leader, texts get one name. Some classes have several; that only costs comparisons.
    stars = links.groupBy("b").agg(F.min("a").alias("a")).select("b", F.least("a", "b").alias("class"))
    names = links.join(stars, "b").select(F.col("a").alias("id"), "class").union(stars)
    names = names.groupBy("id").agg(F.min("class").alias("class"))
    rows = parts.join(names, "id", "left").select(F.xxhash64("lead").alias("part"), "id", F.coalesce("class", "id").alias("class"))
    left = _links_left(rows, bins, texts, write)
    linked = links.union(left).union(copies.where("a != b"))
    classes = connected_components(linked, write)
    return (
        docs.select("id").distinct().join(classes, "id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("component", "id").alias("class_id"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(corpus_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs``, with all its columns, for each class: that of the least doc_id.

    Rows without a doc_id are kept, as they belong to no class.
    """
    first = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    kept = docs.join(written(first, "kept"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))
