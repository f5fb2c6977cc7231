"""Near copies by a multi-index Hamming join of MinHash signatures.

A document's set of word pairs gives a signature of ``SYMBOLS`` min-hashes, each cut
to 16 bits. Two signatures differ in as many symbols as the sets are unlike: at a
similarity of 0.8, in 11 of 56 on average, and in more than ``MAX_DISTANCE`` once in
two million pairs. The signature is split into ``CHUNKS`` chunks. If at most
``MAX_DISTANCE`` symbols differ, some chunk has one error at most, by the pigeonhole
principle; so every chunk is indexed once for each place an error may have, without
the symbol there, and all pairs under the distance meet at a key.

Sets that meet and are close form clusters, and inside these whole sets are compared.
Clusters of more than a page are dealt out in pages: each page is compared in itself
and with one shared member, then what is not joined yet is compared with all pages.

Tables of sets grow with the corpus, so they are joined by sorting: a broadcast would
gather each of them in the driver. Only the ids that pick out texts may be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpulse.llm.components import connected_components
from bankpulse.llm.exchange import task_count
from bankpulse.llm.store import store
from bankpulse.llm.words import mix, shingle_sets, slices, split_words
from bankpulse.sources.tables import read_table

SHINGLE_WORDS = 2
SIMILARITY = (80, 100)
CHUNKS = 14
CHUNK_SYMBOLS = 4
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
MAX_DISTANCE = 2 * CHUNKS - 1  # two errors in every chunk are one too many
PAGE_SETS = 256
GROUP_SETS = 1024  # sets of one key whose signatures are compared in one task
_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-hash symbols of non-empty sets that begin at ``first`` in ``values``: one row a set."""
    lowest = np.stack([np.minimum.reduceat(values * factor, first) for factor in _FACTORS], axis=1)
    return (mix(lowest) & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(signs: np.ndarray) -> np.ndarray:
    """Keys of each signature: every chunk with each of its symbols left out. Two bytes name the place, six hold the rest."""
    wide = signs.astype(np.uint64).reshape(len(signs), CHUNKS, CHUNK_SYMBOLS)
    keys = np.zeros((len(signs), CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for error in range(CHUNK_SYMBOLS):
        keys[:, :, error] = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(error)
        for place in range(CHUNK_SYMBOLS):
            if place != error:
                keys[:, :, error] = keys[:, :, error] << np.uint64(16) | wide[:, :, place]
    return keys.reshape(len(signs), -1)


def close_pairs(signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a < b) of signatures within the distance, nearest first."""
    found, distances = [], []
    for a in range(len(signs) - 1):
        distance = np.count_nonzero(signs[a + 1 :] != signs[a], axis=1)
        near = np.flatnonzero(distance <= MAX_DISTANCE)
        found.append(np.column_stack([np.full(len(near), a), near + a + 1]))
        distances.append(distance[near])
    pairs = np.concatenate(found or [np.zeros((0, 2), np.int64)])
    pairs = pairs[np.argsort(np.concatenate(distances or [np.zeros(0, np.int64)]), kind="stable")]
    return pairs[:, 0], pairs[:, 1]


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Exact test of two sorted sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    share, whole = SIMILARITY
    if whole * len(small) < share * len(large):
        return False
    place = np.searchsorted(large, small)
    shared = int((large[np.minimum(place, len(large) - 1)] == small).sum())
    return whole * shared >= share * (len(a) + len(b) - shared)


def joining_links(signs: np.ndarray, known: list, sets: list[np.ndarray] | None = None, wanted: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between close signatures that join what is linked, one fewer than members in each class.

    With ``sets``, a pair is linked if its whole sets are similar. Members with one
    value of ``known`` are joined already; pairs without a ``wanted`` one are left out.
    """
    first: dict = {}
    parent = [first.setdefault(group, i) for i, group in enumerate(known)]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    left, right = close_pairs(signs)
    if wanted is not None:
        keep = wanted[left] | wanted[right]
        left, right = left[keep], right[keep]
    for a, b in zip(left.tolist(), right.tolist()):
        x, y = root(a), root(b)
        if x != y and (sets is None or similar(sets[a], sets[b])):
            parent[x] = y
            links.append((a, b))
    return links


def _signed(batches: Iterator[pa.RecordBatch], contents: bool = False) -> Iterator[pa.RecordBatch]:
    """Size, key and signature of each document's set, null where it is empty; the set itself if wanted."""
    for batch in slices(batches, "text"):
        values, edges = shingle_sets(split_words(batch.column(1)), SHINGLE_WORDS)
        sizes = np.diff(edges)
        filled = np.flatnonzero(sizes)
        signs, keys = np.zeros((batch.num_rows, SYMBOLS), np.uint16), np.zeros(batch.num_rows, np.uint64)
        if len(filled):
            signs[filled] = signatures(values, edges[:-1][filled])
            keys[filled] = mix(np.bitwise_xor.reduceat(values, edges[:-1][filled]) ^ sizes[filled].astype(np.uint64))
        columns = {
            "id": batch.column(0),
            "n": pa.array(sizes, pa.int64()),
            "set_key": pa.array(keys.view(np.int64), mask=sizes == 0),
            "signature": pa.array([row.tobytes() if size else None for row, size in zip(signs, sizes)], pa.binary()),
        }
        if contents:
            columns["content"] = pa.array([values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


_SIGNED = "id long, n long, set_key long, signature binary"


def _read_signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), SYMBOLS)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = chunk_keys(_read_signatures(batch.column(1)))
        names = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(names)], names=["place", "set_key"])


def _linked(members: DataFrame, tasks: int, *group: str) -> DataFrame:
    """Links (a, b) within each group of (set_key, known, wanted, signature, content).

    Groups are of bounded size. A null content leaves the decision to the signatures.
    """

    def compare(rows: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
        keys, known, wanted, signs, contents = zip(*rows.values())
        sets = None if contents[0] is None else [np.frombuffer(c, np.uint64) for c in contents]
        links = joining_links(np.frombuffer(b"".join(signs), np.uint16).reshape(len(rows), SYMBOLS), list(known), sets, np.array(wanted))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([keys[x[i]] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, rows = None, {}
        for batch in batches:
            columns = [column.to_pylist() for column in batch.columns]
            for now, row in zip(zip(*columns[: len(group)]), zip(*columns[len(group) :])):
                if now != name and rows:
                    yield from compare(rows)
                    rows = {}
                name = now
                rows[row[0]] = row
        if rows:
            yield from compare(rows)

    dealt = members.select(*group, "set_key", "known", "wanted", "signature", "content").repartition(tasks, *group).sortWithinPartitions(*group)
    return dealt.mapInArrow(run, "a long, b long")


def _clusters(sets: DataFrame, tasks: int) -> DataFrame:
    """Clusters outside which no set has another within the distance: (cluster, set_key, members)."""
    keyed = store(sets.select("set_key", "signature").mapInArrow(_keyed, "place long, set_key long"), "chunk_keys")
    shared = keyed.groupBy("place").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).filter("low < high")
    met = store(keyed.join(shared.select("place", "low").hint("merge"), "place"), "met")
    # Copies that differ in a few words meet at most keys; one key for each different group is enough.
    groups = met.groupBy("place").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_key")).alias("who"))
    groups = groups.groupBy("members", "who").agg(F.min("place").alias("place")).select("place", "members")
    met = store(met.join(groups.hint("merge"), "place"), "groups")
    plain = [F.col("set_key").alias("known"), F.lit(True).alias("wanted"), F.lit(None).cast("binary").alias("content")]
    small = met.filter(F.col("members") <= GROUP_SETS).join(sets.select("set_key", "signature").hint("merge"), "set_key").select("*", *plain)
    stars = met.filter((F.col("members") > GROUP_SETS) & (F.col("low") != F.col("set_key"))).select(F.col("set_key").alias("a"), F.col("low").alias("b"))
    near = connected_components(_linked(small, tasks, "place").unionAll(stars))
    named = near.select(F.col("component").alias("cluster"), F.col("node").alias("set_key"))
    return store(named.join(named.groupBy("cluster").agg(F.count("*").alias("members")).hint("merge"), "cluster"), "clusters")


def _exact_classes(clusters: DataFrame, contents: DataFrame, tasks: int, page_sets: int) -> DataFrame:
    """Class of each set that is linked with another one: (node, component)."""
    pages = F.ceil(F.col("members") / page_sets).cast("int")
    page = F.pmod(F.xxhash64("set_key"), pages).cast("int")
    large = clusters.filter(F.col("members") > page_sets)
    shared = large.groupBy("cluster", "members").agg(F.min("set_key").alias("set_key"))
    shared = shared.select("cluster", "set_key", F.explode(F.sequence(F.lit(0), pages - 1)).alias("page"))
    dealt = clusters.select("cluster", "set_key", page.alias("page")).unionAll(shared).distinct()
    alone = [F.col("set_key").alias("known"), F.lit(True).alias("wanted")]
    links = store(_linked(dealt.join(contents.hint("merge"), "set_key").select("*", *alone), tasks, "cluster", "page"), "links")
    if not large.limit(1).count():
        return connected_components(links)

    # What is not in a cluster's largest class yet meets all of the cluster.
    joined = connected_components(links).withColumnRenamed("node", "set_key")
    now = large.join(joined.hint("merge"), "set_key", "left").select("cluster", "set_key", "members", F.coalesce("component", "set_key").alias("known"))
    main = now.groupBy("cluster", "known").agg(F.count("*").alias("n")).groupBy("cluster").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    now = now.join(main.hint("merge"), "cluster").withColumn("wanted", F.col("known") != F.col("main"))
    loose = now.filter("wanted").groupBy("cluster").agg(F.ceil(F.count("*") / page_sets).cast("int").alias("others"))
    now = store(now.join(loose.hint("merge"), "cluster"), "loose")
    other = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("others")).cast("int")
    all_sets = now.select("cluster", "set_key", "known", F.lit(False).alias("wanted"), page.alias("page"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"))
    apart = now.filter("wanted").select("cluster", "set_key", "known", "wanted", F.explode(F.sequence(F.lit(0), pages - 1)).alias("page"), other.alias("other"))
    again = all_sets.unionAll(apart).groupBy("cluster", "page", "other", "set_key", "known").agg(F.max("wanted").alias("wanted"))
    more = _linked(again.join(contents.hint("merge"), "set_key"), tasks, "cluster", "page", "other")
    return connected_components(links.unionAll(more))


def classify_copies(documents: DataFrame, key: str = "doc_id", text: str = "text", page_sets: int = PAGE_SETS) -> DataFrame:
    """Class of near copies of every document: (key, n_shingles, component_id, kept).

    Words are compared with A-Z lower-cased, in shingles of two; a text of one word is
    one shingle. Documents link at a Jaccard similarity of 0.8 or more, confirmed on
    whole sets. ``component_id`` is the smallest key that links lead to, and only that
    document is ``kept``.

    Null and empty texts have no shingles and link with nothing. Repeated rows get one
    class, so all rows with its smallest key are kept. A row without a key has a null
    class unless it links with others, and is kept only if it has none.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    tasks = task_count(rows)
    signed = store(rows.mapInArrow(_signed, _SIGNED), "signatures")
    sets = signed.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("id"), F.min("signature").alias("signature"))
    sets = store(sets, "distinct_sets")
    clusters = _clusters(sets, tasks)
    # Texts are found again by their document; one key may have several texts, so each names its own set.
    owners = sets.join(clusters.select("set_key").hint("merge"), "set_key").select(F.coalesce("id", F.lit(0)).alias("owner")).distinct()
    texts = rows.join(owners, F.coalesce("id", F.lit(0)) == F.col("owner"), "left_semi")
    contents = texts.mapInArrow(lambda batches: _signed(batches, contents=True), _SIGNED + ", content binary")
    contents = store(contents.filter("set_key IS NOT NULL").select("set_key", "signature", "content"), "contents")
    classes = _exact_classes(clusters, contents, tasks, page_sets).withColumnRenamed("node", "set_key")

    named = sets.select("set_key", "id").join(classes.hint("merge"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest.hint("merge"), "component").select("set_key", "component_id")
    found = signed.join(named.hint("merge"), "set_key", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents, and which one of each class stays."""
    return classify_copies(read_table(spark, data_dir, "documents"))
