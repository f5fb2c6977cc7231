"""Join of all documents whose word shingles are similar: Jaccard of 0.75 or more.

Documents with equal shingle sets are one class. Of every other pair that is
similar, both sets hold a common shingle among their first quarter in one fixed
order, so sets that meet at such a shingle are all that need comparing. Shingles
that several sets have come last in that order, which keeps shared passages out of
it: a first exchange finds them, a second one uses the better order.

Sets that meet are compared in signature trees, first by bitmaps alone. Bitmaps
rule out nearly all pairs that only share a passage, and the rest fall into small
clusters. Then each cluster's whole sets are compared in trees once. Large clusters
are dealt out in pages: first within each page and with a shared member, then what is
not joined yet against all pages. Bitmaps go first there too, so pages of one template
that are unlike each other never send their whole sets around.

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
from bankpulse.llm.exchange import PACKED, bucket_count, pack, task_count, unpack
from bankpulse.llm.signature_tree import SIMILARITY, bitmap, spanning_links
from bankpulse.llm.store import store
from bankpulse.llm.words import mix, shingle_sets, slices, split_words
from bankpulse.sources.tables import read_table

PAGE_SETS = 256
FREQUENT_IN_SLICE = 4
FREQUENT_SHINGLES = 1_000_000
FREQUENT_MEMBERS = 3
_LARGE = np.uint32(1 << 31)
_SHORT = np.uint64(24)  # shingles meet by 40 bits and their bucket; whole sets are compared exactly


def _set_key(shingles: np.ndarray) -> np.uint64:
    """One number for a whole set."""
    return mix(np.bitwise_xor.reduce(shingles, keepdims=True) ^ np.uint64(len(shingles)))[0]


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    values, first = shingle_sets(split_words(batch.column(1)))
    return [values[a:b] for a, b in zip(first[:-1], first[1:])]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = _sets(batch)
        keys = np.array([_set_key(s) if len(s) else 0 for s in sets], dtype=np.uint64).view(np.int64)
        sizes = np.array([len(s) for s in sets])
        bitmaps = pa.array([bitmap(s).tobytes() if len(s) else None for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, mask=sizes == 0), bitmaps], names=["id", "n", "set_key", "bitmap"]
        )


def _distinct(sets: list[np.ndarray]) -> dict[int, np.ndarray]:
    return {int(_set_key(s)): s for s in sets if len(s)}


def _frequent_shingles(rows: DataFrame) -> np.ndarray:
    """The shingles that most different sets of a slice share.

    They only set the order in which shingles are looked at; any choice gives the
    same links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _distinct(_sets(batch))
            if sets:
                found, uses = np.unique(np.concatenate(list(sets.values())) >> _SHORT, return_counts=True)
                often = uses >= FREQUENT_IN_SLICE
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(uses[often], pa.int64())], names=["shingle", "uses"])

    counted = rows.mapInArrow(run, "shingle long, uses long").groupBy("shingle").agg(F.sum("uses").alias("uses"))
    return _most_frequent(counted)


def _most_frequent(counted: DataFrame) -> np.ndarray:
    """Sorted short hashes of the most used shingles, of bounded number."""
    top = counted.orderBy(F.desc("uses"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").toArrow()
    return np.unique(top.column(0).to_numpy().view(np.uint64))


def _has_near_size(group: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether another set of its group is close enough in size to each."""
    order = np.lexsort((n, group))
    share, whole = SIMILARITY
    near = (group[order][1:] == group[order][:-1]) & (whole * n[order][:-1].astype(np.int64) >= share * n[order][1:].astype(np.int64))
    found = np.zeros(len(n), dtype=bool)
    found[order] = np.append(near, False) | np.append(False, near)
    return found


def _exchanged(rows: DataFrame, tasks: int, frequent: np.ndarray) -> DataFrame:
    """Sets that have a shingle of their first quarter in common: (meeting, set_key, n)."""
    buckets = bucket_count(tasks)
    share, whole = SIMILARITY

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _distinct(_sets(batch))
            if not sets:
                continue
            sizes = np.array([len(s) for s in sets.values()])
            values = np.concatenate(list(sets.values()))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            short = values >> _SHORT
            place = np.minimum(np.searchsorted(frequent, short), max(len(frequent) - 1, 0))
            late = frequent[place] == short if len(frequent) else np.zeros(len(values), bool)
            order = np.lexsort((late, owner))  # stable: shingles stay sorted within each part
            rank = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            looked_at = sizes + share * -sizes // whole + 1  # n - ceil(0.75 n) + 1
            chosen = order[rank < np.repeat(looked_at, sizes)]
            values, late, owner = values[chosen], late[chosen], owner[chosen]
            keys = np.array(list(sets), dtype=np.uint64)[owner]
            # Frequent shingles certainly meet others: their sets are spread by set, not gathered by shingle.
            target = np.where(late, keys, values) & np.uint64(buckets - 1)
            short = values >> _SHORT
            n = sizes[owner].astype(np.uint32) | np.where(late, _LARGE, np.uint32(0))
            yield pack(target.astype(np.int64), [short.astype(np.uint32), (short >> np.uint64(32)).astype(np.uint8), keys, n])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, (low, high, keys, n) = unpack(batches, ["uint32", "uint8", "uint64", "uint32"])
        if not len(keys):
            return
        shingles = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
        late = n >= _LARGE
        order = np.lexsort((keys, shingles, buckets))
        buckets, shingles, keys, n, late = (x[order] for x in (buckets, shingles, keys, n, late))
        new_shingle = np.append(True, (shingles[1:] != shingles[:-1]) | (buckets[1:] != buckets[:-1]))
        fresh = new_shingle | np.append(True, keys[1:] != keys[:-1])
        shingles, keys, n, late, new_shingle = (x[fresh] for x in (shingles, keys, n, late, new_shingle))
        starts = np.flatnonzero(new_shingle)
        sizes = np.diff(np.append(starts, len(keys)))
        kept = (np.repeat(sizes, sizes) > 1) & _has_near_size(np.cumsum(new_shingle), n) | late
        yield pa.RecordBatch.from_arrays(
            [pa.array(shingles[kept].view(np.int64)), pa.array(keys[kept].view(np.int64)), pa.array((n[kept] & ~_LARGE).astype(np.int64))],
            names=["meeting", "set_key", "n"],
        )

    return store(rows.mapInArrow(send, PACKED).repartition(tasks, "bucket").mapInArrow(meet, "meeting long, set_key long, n long"), "met")


def _meeting_sets(rows: DataFrame, tasks: int) -> DataFrame:
    """Groups of sets that meet: (meeting, set_key, n, members)."""
    frequent = _frequent_shingles(rows)
    uses = _exchanged(rows, tasks, frequent).groupBy(F.col("meeting").alias("shingle")).agg(F.count("*").alias("uses"))
    met = _exchanged(rows, tasks, np.union1d(frequent, _most_frequent(uses.filter(F.col("uses") >= FREQUENT_MEMBERS))))
    # Copies that differ in a few words meet at very many shingles; one for each different group is enough.
    groups = met.groupBy("meeting").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_key")).alias("who"))
    groups = groups.filter("members > 1").groupBy("members", "who").agg(F.min("meeting").alias("meeting")).select("meeting", "members")
    return store(met.join(groups.hint("merge"), "meeting"), "groups")


def _compared(members: DataFrame, tasks: int, exact: bool) -> DataFrame:
    """Links (a, b) between the set keys of each task, by bitmaps or by whole sets."""
    task = ["meeting", "page", "other"]

    def compare(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2:
            return
        contents = [np.frombuffer(row[4], dtype=np.uint64) for row in rows]
        known, wanted = [r[1] for r in rows], np.array([r[2] for r in rows])
        if exact:
            links = spanning_links([bitmap(s) for s in contents], np.array([len(s) for s in contents]), contents, known, wanted)
        else:
            links = spanning_links(contents, np.array([r[3] for r in rows]), None, known, wanted)
        if links:
            yield pa.RecordBatch.from_arrays([pa.array([rows[x[i]][0] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, rows = None, []
        for batch in slices(batches, "content"):
            for *now, key, known, wanted, n, content in zip(*[column.to_pylist() for column in batch.columns]):
                if now != name:
                    yield from compare(rows)
                    name, rows = now, []
                rows.append((key, known, wanted, n, content))
        yield from compare(rows)

    dealt = members.select(*task, "set_key", "known", "wanted", "n", "content").repartition(tasks, *task).sortWithinPartitions(*task)
    return dealt.mapInArrow(run, "a long, b long")


def _clusters(groups: DataFrame, bitmaps: DataFrame, tasks: int, page_sets: int) -> DataFrame:
    """Clusters outside which no set has a similar one: (meeting, set_key, members)."""
    small = groups.filter(F.col("members") <= page_sets).drop("n").join(bitmaps.hint("merge"), "set_key")
    small = small.select("*", F.lit(0).alias("page"), F.lit(0).alias("other"), F.col("set_key").alias("known"), F.lit(True).alias("wanted"))
    large = groups.filter(F.col("members") > page_sets)
    stars = large.join(large.groupBy("meeting").agg(F.min("set_key").alias("b")).hint("merge"), "meeting").select(F.col("set_key").alias("a"), "b")
    near = connected_components(_compared(small, tasks, exact=False).unionAll(stars))
    named = near.select(F.col("component").alias("meeting"), F.col("node").alias("set_key"))
    return store(named.join(named.groupBy("meeting").agg(F.count("*").alias("members")).hint("merge"), "meeting"), "clusters")


def _not_joined(clusters: DataFrame, joined: DataFrame) -> DataFrame:
    """Sets of each cluster with their class so far; those outside its largest class are ``wanted``."""
    now = clusters.join(joined.withColumnRenamed("node", "set_key").hint("merge"), "set_key", "left")
    now = now.withColumn("known", F.coalesce("component", "set_key")).drop("component")
    main = now.groupBy("meeting", "known").agg(F.count("*").alias("n")).groupBy("meeting").agg(F.max_by("known", F.struct("n", "known")).alias("main"))
    return store(now.join(main.hint("merge"), "meeting").withColumn("wanted", F.col("known") != F.col("main")), "classes")


def _against_all(sets: DataFrame, page_sets: int) -> DataFrame:
    """Deal out sets so that every wanted one meets every other of its cluster: (meeting, page, other, set_key, known, wanted)."""
    sizes = sets.groupBy("meeting").agg(F.ceil(F.count("*") / page_sets).cast("int").alias("pages"), F.ceil(F.count_if("wanted") / page_sets).cast("int").alias("others"))
    sets = sets.select("meeting", "set_key", "known", "wanted").join(sizes.filter("others > 0").hint("merge"), "meeting")
    page, other = (F.pmod(F.xxhash64("set_key", *salt), F.col(n)).cast("int") for salt, n in (([], "pages"), ([F.lit(1)], "others")))
    everyone = sets.select("meeting", page.alias("page"), F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other"), "set_key", "known", F.lit(False).alias("wanted"))
    some = sets.filter("wanted").select("meeting", F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"), other.alias("other"), "set_key", "known", "wanted")
    return everyone.unionAll(some).groupBy("meeting", "page", "other", "set_key", "known").agg(F.max("wanted").alias("wanted"))


def link_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", page_sets: int = PAGE_SETS) -> tuple[DataFrame, DataFrame]:
    """Classes of similar documents and the links that join them.

    The first result is that of ``join_similar``. The second has a row (a, b), a < b,
    for each pair of different texts that was found similar and joins two parts of a
    class, named by the smallest keys that have the texts: one link fewer than
    different texts in each class.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    tasks = task_count(rows)
    measured = store(rows.mapInArrow(_measure, "id long, n long, set_key long, bitmap binary"), "sets")
    classes = measured.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("id").alias("id"))
    groups = _meeting_sets(rows, tasks)

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = _sets(batch)
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["set_key", "n", "content"])

    bitmaps = measured.join(classes.hint("merge"), ["set_key", "id"]).select("set_key", "n", F.col("bitmap").alias("content"))
    clusters = _clusters(groups, bitmaps, tasks, page_sets)
    needed = classes.join(clusters.select("set_key").hint("merge"), "set_key")
    contents = store(rows.join(needed, "id").select("set_key", "text").mapInArrow(read_sets, "set_key long, n long, content binary"), "contents")

    pages = F.ceil(F.col("members") / page_sets).cast("int")
    large = clusters.filter(F.col("members") > page_sets)
    leaders = large.groupBy("meeting", "members").agg(F.min("set_key").alias("set_key"))
    leaders = leaders.select("meeting", "set_key", F.explode(F.sequence(F.lit(0), pages - 1)).alias("page"))
    own = clusters.select("meeting", "set_key", F.pmod(F.xxhash64("set_key"), pages).cast("int").alias("page")).unionAll(leaders).distinct()
    first_round = own.join(contents.hint("merge"), "set_key").select("*", F.lit(0).alias("other"), F.col("set_key").alias("known"), F.lit(True).alias("wanted"))
    links = store(_compared(first_round, tasks, exact=True), "links")

    if large.limit(1).count():
        apart = _not_joined(large, connected_components(links))
        possible = store(_compared(_against_all(apart, page_sets).join(bitmaps.hint("merge"), "set_key"), tasks, exact=False), "possible")
        # A class that may be similar to another one is an end of some link; all its sets go on.
        ends = possible.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        going_on = apart.join(apart.join(ends.hint("merge"), "set_key").select("meeting", "known").distinct().hint("merge"), ["meeting", "known"], "left_semi")
        links = store(links.unionAll(_compared(_against_all(going_on, page_sets).join(contents.hint("merge"), "set_key"), tasks, exact=True)), "links")
    joined = connected_components(links)

    named = classes.join(joined.withColumnRenamed("node", "set_key").hint("merge"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest.hint("merge"), "component").select("set_key", "component_id")
    found = measured.join(named.hint("merge"), "set_key", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
    for end in ("a", "b"):
        links = links.join(classes.select(F.col("set_key").alias(end), F.col("id").alias(f"id_{end}")).hint("merge"), end)
    return found, links.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))


def join_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", page_sets: int = PAGE_SETS) -> DataFrame:
    """Class of similar documents for every row: (key, n_shingles, component_id).

    Words are compared with A-Z lower-cased, in shingles of five; a shorter text is
    one shingle. ``component_id`` is the smallest key that can be reached over
    links. Null and empty texts have no shingles and link with nothing; repeated
    rows belong together; a null key is kept but never names a class with others.
    """
    return link_similar(documents, key, text, page_sets)[0]


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the document with the smallest key of each class of similar ones, all columns kept.

    Of repeated rows with one key, one stays; rows without a key stay.
    """
    classes = join_similar(documents.filter(F.col(key).isNotNull()), key, text)
    stay = classes.filter(F.col("component_id") == F.col(key)).select(key).distinct()
    return documents.join(stay, key, "left_semi").dropDuplicates([key]).unionAll(documents.filter(F.col(key).isNull()))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return join_similar(read_table(spark, data_dir, "documents"))
