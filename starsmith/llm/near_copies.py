"""Near-copies by an inverted join over MinHash coordinates.

Every distinct set of word shingles has a signature of 48 coordinates, and is
posted under each of them. Two sets with a similarity of 0.85 agree in 28 or more
coordinates but for about two pairs in a million (a lower limit asks for fewer), so
two things can be skipped: a set that shares fewer coordinates than that with anyone,
and, of each other set, all but its rarest coordinates: sets that agree in 28 must
meet in one of those. Frequent coordinates, such as those of a notice that a million
pages carry, are never merged.

What meets under a coordinate is compared in two steps, so that a large group of
copies doesn't cost its square. First, each list's members are compared with its
first one only. Where that links them all, the list is done. Members of lists
that still hold several components are then compared with each other in blocks
of bounded size, inside the tasks, which return no more links than join them.
Each link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsmith.llm.components import components
from starsmith.llm.shingles import mixed, shingle_sets, signature
from starsmith.llm.stored import stored
from starsmith.llm.words import WHITE_SPACE, length_without
from starsmith.sources.tables import read_source

SHINGLE_WORDS = 5
#: Least similarity of a link, in per cent of the union, unless another is named.
LEAST_SIMILAR = 85
COORDINATES = 48
#: Largest share of pairs at the least similarity that may agree in too few coordinates.
MOST_MISSED = 2e-6
#: Members of a list compared at a time.
BLOCK = 400
#: Shingles whose shared members are counted at a time.
STRIPE = 4096


def least_matches(least_similar: int) -> int:
    """The coordinates in which sets of this similarity agree at least, but for ``MOST_MISSED`` of them."""
    same, missed = least_similar / 100, 0.0
    for count in range(COORDINATES):
        missed += math.comb(COORDINATES, count) * same ** count * (1 - same) ** (COORDINATES - count)
        if missed > MOST_MISSED:
            return max(count, 1)
    return COORDINATES


def order_factors(count: int = COORDINATES) -> np.ndarray:
    """An odd factor for each order under which a signature takes the smallest shingle."""
    return mixed(np.arange(count, dtype=np.uint64), 1) | np.uint64(1)


def signatures(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, the 128-bit key of the shingle set, and its signature
    (empty for a text without words)."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()),
                        ("signature", pa.list_(pa.int64()))])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = order_factors()
        for batch in batches:
            sizes, keys, rows = [], [], []
            for found in shingle_sets(batch["text"], words):
                sizes.append(len(found))
                keys.append([int(mixed(found, salt).sum(dtype=np.uint64).view(np.int64)) for salt in (2, 3)])
                rows.append(signature(found, factors).view(np.int64) if len(found) else np.zeros(0, dtype=np.int64))
            columns = (batch["doc_id"], sizes, [k[0] for k in keys], [k[1] for k in keys], rows)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, key_a long, key_b long, signature array<long>")


def posting_lists(sets: DataFrame, least_similar: int) -> DataFrame:
    """(post, doc_id, hub, members): the sets that meet under a coordinate that
    isn't skipped. ``hub`` is the smallest member. Of lists with the same
    members, one is kept."""
    posts = sets.select("doc_id", F.explode("signature").alias("post"))
    shared = posts.join(posts.groupBy("post").count().filter("count > 1"), "post")
    rarest = Window.partitionBy("doc_id").orderBy("count", "post")
    ranked = shared.select("doc_id", "post", F.row_number().over(rarest).alias("_rank"),
                           F.count(F.lit(1)).over(Window.partitionBy("doc_id")).alias("_shared"))
    prefix = stored(ranked.filter(F.col("_rank") <= F.col("_shared") - (least_matches(least_similar) - 1)).select("post", "doc_id"), "posts")
    key = [F.sum(F.xxhash64(F.lit(salt), "doc_id").cast("decimal(38,0)")).alias(f"_key{salt}") for salt in (1, 2)]
    lists = prefix.groupBy("post").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("members"), *key)
    kept = lists.filter("members > 1").groupBy("hub", "members", "_key1", "_key2").agg(F.min("post").alias("post"))
    return prefix.join(kept.select("post", "hub", "members"), "post")


def _similar(a: np.ndarray, b: np.ndarray, least_similar: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= least_similar * (len(a) + len(b) - both)


def confirmed(pairs: DataFrame, docs: DataFrame, least_similar: int) -> DataFrame:
    """The ``pairs`` (a, b) whose signatures agree often enough and whose full shingle sets are similar."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    matches = least_matches(least_similar)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = order_factors()
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch["text_a"], SHINGLE_WORDS), shingle_sets(batch["text_b"], SHINGLE_WORDS)):
                few = 100 * min(len(a), len(b)) < least_similar * max(len(a), len(b))
                keep.append(not few and (signature(a, factors) == signature(b, factors)).sum() >= matches
                            and _similar(a, b, least_similar))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], schema=schema).filter(pa.array(keep, pa.bool_()))

    first = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(checked, "a long, b long")


def linked_in_block(block: pd.DataFrame, least_similar: int) -> pd.DataFrame:
    """Links between the members of a block that lie in different components:
    enough of them to join whatever is similar, and no more."""
    sets = list(shingle_sets(pa.array(block["text"], pa.string()), SHINGLE_WORDS))
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(n), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    _, columns = np.unique(columns[shared], return_inverse=True)
    owners = owners[shared]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, STRIPE):
        low, high = np.searchsorted(columns, [start, start + STRIPE])
        has = np.zeros((n, STRIPE), dtype=np.float32)
        has[owners[low:high], columns[low:high] - start] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    component = block["component"].to_numpy()
    left, right = np.nonzero(np.triu((100 * common >= least_similar * union), 1) & (component[:, None] != component[None, :]))
    parent = {c: c for c in component.tolist()}

    def top(c: int) -> int:
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    ids, links = block["doc_id"].to_numpy(), []
    for i, j in zip(left, right):
        a, b = top(int(component[i])), top(int(component[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            links.append((ids[i], ids[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def rest_of_lists(lists: DataFrame, found: DataFrame, docs: DataFrame, least_similar: int) -> DataFrame:
    """Links inside the lists that still hold several of the components ``found``."""
    known = found.select(F.col("node").alias("doc_id"), F.col("component").alias("_component"))
    members = lists.filter("members > 2").join(known, "doc_id", "left").select(
        "post", "doc_id", "members", F.coalesce("_component", "doc_id").alias("component"))
    mixed_lists = members.groupBy("post").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    open_lists = members.join(mixed_lists.filter("_low != _high").select("post"), "post")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    # Every two blocks of a list meet once; a short list is one block.
    dealt = open_lists.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "post", "doc_id", "component", F.least("_own", "_other").alias("x"), F.greatest("_own", "_other").alias("y"))
    texts = dealt.join(docs.select("doc_id", "text"), "doc_id")
    return texts.groupBy("post", "x", "y").applyInPandas(
        lambda block: linked_in_block(block, least_similar), "a long, b long")


def near_copy_groups(docs: DataFrame, least_similar: int = LEAST_SIMILAR) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id,
    text): the smallest doc_id that can be reached over similar documents. Each
    row needs a doc_id of its own.

    Texts with fewer than five words have one shingle, all their words. Texts
    without words, and nulls, are linked with nothing.
    """
    signed = stored(signatures(docs), "signatures")
    firsts = signed.filter("n_shingles > 0").groupBy("key_a", "key_b").agg(F.min("doc_id").alias("first_id"))
    firsts = stored(firsts, "distinct-sets")
    distinct = signed.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    lists = stored(posting_lists(distinct, least_similar), "posting-lists")
    starred = lists.filter("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(confirmed(starred, docs, least_similar), "first-links")
    more = stored(rest_of_lists(lists, components(links), docs, least_similar), "more-links")
    found = components(links.unionByName(more)).withColumnRenamed("node", "first_id")
    sets = signed.select("doc_id", "n_shingles", "key_a", "key_b").join(firsts, ["key_a", "key_b"], "left").join(found, "first_id", "left")
    alone = F.col("n_shingles") == 0
    group = F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "first_id"))
    return sets.select("doc_id", "n_shingles", group.alias("component_id"))


def without_near_copies(docs: DataFrame, least_similar: int = LEAST_SIMILAR) -> DataFrame:
    """``docs`` with one row of each group of near-copies, that with the smallest
    doc_id. All columns stay. Rows are told apart by a number of their own, so
    different texts stay if their doc_id is null or repeats. Of texts without
    words, only rows with the same doc_id and text count as copies."""
    # Stored, so that a row keeps its number however often it is read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    found = near_copy_groups(rows.select(F.col("_row").alias("doc_id"), "text"), least_similar).select(
        F.col("doc_id").alias("_row"), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group"))
    blank = F.when(length_without(F.col("text"), WHITE_SPACE) == 0, F.col("text"))
    named = found.join(rows.select("_row", "doc_id", blank.alias("_blank")), "_row")
    own_id = F.when(F.col("_group").isNull(), F.col("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = named.groupBy("_group", own_id.alias("_own_id"), "_blank").agg(first.alias("_first")).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def near_copies(spark, source_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one that is kept."""
    groups = near_copy_groups(read_source(spark, source_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
