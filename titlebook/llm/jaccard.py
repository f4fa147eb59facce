"""Exact Jaccard similarity join over word shingles, using vertical partitioning.

The global shingle ordering is partitioned into fragments, which splits every set into segments. The
overlap of two sets is computed per fragment and summed per pair (Rong et al., "Fast and scalable
distributed set similarity joins for big data analytics", 2017).

Overlaps are computed only for pairs that pass the prefix and positional filters (Xiao et al.,
"Efficient similarity joins for near duplicate detection", 2008) and the bitmap filter (Sandes et
al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020). None of
the three produces false negatives. Shingles are compared by 57-bit hashes, so the probability that
a collision affects the overlap of two 1,000-shingle sets is 1e-11.

Both sides of every join read directly from a shuffle, so adaptive execution can split skewed keys.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    max_by,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from titlebook.llm.frames import (
    filter_and_deduplicate,
    lean_scratch,
    row_key,
    text_bytes,
)
from titlebook.llm.shingle_sets import (
    FRAGMENT_BITS,
    HASH_BITS,
    build_ranked_sets,
    text_digest,
)
from titlebook.operators.graph import find_component_leaders
from titlebook.operators.sizing import fits_broadcast
from titlebook.storage.workspace import Scratch, materialize

PIVOT_GROWTH = 32


def _prepare_texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(
        col(doc_id).cast("long").alias("doc_id"),
        text_digest(text_bytes(text)).alias("digest"),
        text_bytes(text).alias("text"),
    )


def _validate_params(words: int, percent: int) -> None:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be at least 1, and percent from 1 to 100")


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split each set into one ``(node, fragment, ranks)`` row per fragment."""
    start = col("start")
    end = coalesce(get("cuts", col("number") + 1), size("shared"))
    return sets.select("*", posexplode("cuts").alias("number", "start")).select(
        "node",
        shiftright(get("shared", start), HASH_BITS - FRAGMENT_BITS).alias("fragment"),
        F.slice("shared", start + 1, end - start).alias("ranks"),
    )


def _prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per prefix ``rank``: any rank that could be the first a similar pair shares.

    The position of the first shared rank bounds the overlap, which caps the other set's size at
    ``reach``. ``typicality`` is highest for the least-edited member of a near-duplicate group.
    """
    min_overlap = expr(f"(size * {percent} + 99) div 100")
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    prefixes = sets.filter("n_shared > 0").select(
        "node", "size", "typicality", "n_shared", prefix.alias("prefix")
    )
    max_match_size = expr(
        f"bigint(n_shared - position) * {100 + percent} div {percent} - size"
    )
    return prefixes.select("*", posexplode("prefix").alias("position", "rank")).select(
        "rank", "node", "size", "typicality", max_match_size.alias("reach")
    )


def _generate_candidate_pairs(pivots: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate pairs ``(a, b, sizes)`` of pivots and entries from different components.

    The join key avoids generating pairs within a shingle's largest component.
    """
    outsider_flags = when(col("outsider"), lit([True, False])).otherwise(lit([True]))
    x = pivots.withColumn("meets_outsider", explode(outsider_flags)).alias("x")
    y = entries.alias("y")
    join_condition = expr(
        "x.rank = y.rank AND x.meets_outsider = y.outsider AND x.leader != y.leader "
        "AND x.size <= y.reach AND y.size <= x.reach"
    )
    pair_exprs = [
        "least(x.node, y.node) a",
        "greatest(x.node, y.node) b",
        "x.size + y.size sizes",
    ]
    return x.join(y, join_condition).selectExpr(*pair_exprs).distinct()


def _filter_by_bitmap(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Prune candidate pairs whose bitmaps show that they cannot meet the similarity threshold.

    Edited copies of one text produce a quadratic number of pairs just below the threshold, and a
    bitmap is at most one eighth the size of a large set. The symmetric difference of two sets is at
    least the number of their shingles that occur in no other text, plus the Hamming distance
    between their bitmaps if those have equal length.
    """
    bitmaps = sets.filter("n_shared > 0").selectExpr(
        "node", "size - n_shared", "parity"
    )
    hamming_distance = aggregate(
        zip_with("parity_a", "parity_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        lit(0),
        lambda acc, bit_count: acc + bit_count,
    )
    same_length = size("parity_a") == size("parity_b")
    min_diff = (
        col("own_a") + col("own_b") + when(same_length, hamming_distance).otherwise(0)
    )
    return (
        candidates.join(bitmaps.toDF("a", "own_a", "parity_a"), "a")
        .join(bitmaps.toDF("b", "own_b", "parity_b"), "b")
        .filter((100 + percent) * min_diff <= (100 - percent) * col("sizes"))
        .select(*candidates.columns)
    )


def _links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sum each candidate pair's ``overlap`` across fragments and keep those meeting the threshold."""

    def build_segments(side: str) -> DataFrame:
        side_sets = sets
        # Prefilter with a broadcast semi-join to avoid shuffling all sets for a few candidates.
        if fits_broadcast(candidates):
            side_sets = sets.join(
                broadcast(candidates.select(side).toDF("node")), "node", "semi"
            )
        # Force a sort-merge join: the optimizer underestimates array sizes and would over-broadcast.
        return (
            _split_into_segments(side_sets)
            .toDF(side, "fragment", f"ranks_{side}")
            .hint("merge")
        )

    partial_overlap = size(array_intersect("ranks_a", "ranks_b"))
    return (
        candidates.join(build_segments("a"), "a")
        .join(build_segments("b"), ["b", "fragment"])
        .groupBy("a", "b", "sizes")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(100 * col("overlap") >= percent * (col("sizes") - col("overlap")))
    )


def _choose_pivots(entries: DataFrame, sample_size: int, scratch: Scratch) -> DataFrame:
    """Return entries that could still merge two components, with ``pivot`` and ``outsider`` flags.

    For each shingle, outsiders are the sets that contain it but are not in its largest component.
    Its pivots are the set with the highest typicality in that component, plus about ``sample_size``
    sets each from inside and outside the component.
    """
    component_stats = entries.groupBy("rank", "leader").agg(
        F.count("*").alias("members"),
        F.max("typicality").alias("typicality"),
        max_by("node", "typicality").alias("node"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    shingle_stats = component_stats.groupBy("rank").agg(
        F.sum("members").alias("holders"),
        F.max(struct("members", "typicality", "node", "leader")).alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_component_shingles = scratch.save(
        shingle_stats.filter("holders > largest.members")
    )
    is_outsider = col("leader") != col("largest.leader")
    largest_size = col("largest.members")
    stratum_size = when(is_outsider, col("holders") - largest_size).otherwise(
        largest_size
    )
    # Use the same sampling value for all of a set's shingles to limit the number of distinct pairs.
    sample_value = xxhash64("node", lit(sample_size)) / 2.0**64 + 0.5
    is_pivot = (col("node") == col("largest.node")) | (
        sample_value * stratum_size < sample_size
    )
    return (
        entries.join(cross_component_shingles, "rank")
        .filter("reach >= least_size AND size <= most_reach")
        .select(
            *entries.columns, is_pivot.alias("pivot"), is_outsider.alias("outsider")
        )
    )


def _with_component_labels(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    return nodes.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )


def _find_connected_components(
    sets: DataFrame, percent: int, scratch: Scratch
) -> DataFrame:
    """Return ``(node, leader)`` for sets with a similarity edge, with one leader per component.

    A group of n near duplicates has O(n^2) edges, but n are enough to connect it. Each iteration
    therefore compares only a sample of pivots per shingle against the other sets containing it,
    skips pairs that are already connected, and then drops the pivots. The sample grows until no
    outsider remains, so every candidate pair ends up either compared or transitively connected. To
    keep the result exact, a set that passes the filters but has no edges is compared with all of
    its candidates.
    """
    prefix_entries = scratch.save(_prefix_entries(sets, percent))
    entries = prefix_entries.withColumn("leader", col("node"))
    leaders = entries.select("node", "leader").filter(lit(False))
    for iteration in count():
        entries, num_pending = scratch.save_and_measure(
            _choose_pivots(entries, PIVOT_GROWTH**iteration - 1, scratch),
            count_if(col("outsider") & ~col("pivot")),
        )
        candidates = _filter_by_bitmap(
            _generate_candidate_pairs(entries.filter("pivot"), entries), sets, percent
        )
        edges = _links(scratch.save(candidates), sets, percent)
        leaders = find_component_leaders(leaders.union(edges.select("a", "b")), scratch)
        if not num_pending:
            return leaders
        entries = _with_component_labels(
            entries.filter("NOT pivot").select(*prefix_entries.columns), leaders
        )


def _cluster_texts(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Return each ``digest`` with its ``size`` and the ``first`` id and digest of its component."""
    _validate_params(words, percent)
    with lean_scratch(texts.sparkSession) as scratch:
        sets = scratch.save(build_ranked_sets(texts, words, percent))
        nodes = sets.select("digest", "node", "first_id", "size")
        members = _with_component_labels(
            nodes, _find_connected_components(sets, percent, scratch)
        )
        sort_key = struct(isnull("first_id").alias("unnamed"), "first_id", "digest")
        representatives = scratch.save(
            members.groupBy("leader").agg(F.min(sort_key).alias("first"))
        )
        return materialize(
            members.join(representatives, "leader").select("digest", "size", "first")
        )


def near_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id)`` for every row.

    Each text becomes a set of shingles of ``words`` consecutive words, split on ASCII whitespace
    with A-Z lowercased. A shorter text forms a single shingle. Two texts are connected when their
    Jaccard similarity is at least ``percent`` percent. ``component_id`` is the smallest id in the
    connected component.

    A text that is null or has no words has no shingles and forms its own component. Texts are never
    truncated. Rows with duplicate ids are treated as separate documents. Rows with null ids are
    matched normally but never supply the component id. Other columns are ignored. Empty input
    produces empty output.
    """
    texts = _prepare_texts(documents, doc_id, text)
    component_id = when(col("size") > 0, col("first.first_id")).otherwise(col("doc_id"))
    return texts.join(_cluster_texts(texts, words, percent), "digest", "left").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one row per :func:`near_duplicate_groups` group, preserving all columns.

    Keeps the row with the smallest id. If several rows tie, exactly one is kept.
    """
    clusters = _cluster_texts(_prepare_texts(documents, doc_id, text), words, percent)
    keys = documents.select(
        row_key(doc_id, text).alias("key"),
        text_digest(text_bytes(text)).alias("digest"),
    )
    keep_condition = "size = 0 OR (key.id <=> first.first_id AND digest = first.digest)"
    return filter_and_deduplicate(
        documents,
        row_key(doc_id, text),
        keys.join(clusters, "digest").filter(keep_condition),
    )


def similar_pairs(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``(id_a, id_b, intersection, union)`` for every similar pair of distinct texts.

    Each text is identified by its smallest id. The output is quadratic in the size of a
    near-duplicate group; :func:`near_duplicate_groups` avoids that cost.
    """
    _validate_params(words, percent)
    with lean_scratch(documents.sparkSession) as scratch:
        sets = scratch.save(
            build_ranked_sets(_prepare_texts(documents, doc_id, text), words, percent)
        )
        singleton_cols = {"leader": col("node"), "outsider": lit(True)}
        entries = scratch.save(_prefix_entries(sets, percent)).withColumns(
            singleton_cols
        )
        candidates = _filter_by_bitmap(
            _generate_candidate_pairs(entries, entries), sets, percent
        )
        edges = _links(scratch.save(candidates), sets, percent)
        ids = sets.select("node", "first_id")
        edges_with_ids = edges.join(ids.toDF("a", "x"), "a").join(
            ids.toDF("b", "y"), "b"
        )
        sorted_ids = sort_array(array("x", "y"))
        return materialize(
            edges_with_ids.select(
                sorted_ids[0].alias("id_a"),
                sorted_ids[1].alias("id_b"),
                col("overlap").alias("intersection"),
                (col("sizes") - col("overlap")).alias("union"),
            )
        )
