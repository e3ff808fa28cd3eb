"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

A pair is a candidate only if its sets share a prefix token under each of several global orderings;
see Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). The buckets
of the first ordering generate candidate pairs, the other orderings prune most false positives, and
the remaining pairs are verified against the actual words.

A group of near duplicates has quadratically many edges, but a spanning tree is enough to cluster
it. Each set is therefore first compared with the leader of its buckets, which connects most of such
a group in one pass. After that, only pairs from different components matter. These are verified a
few per set at a time, most promising first, until none remain. Text is shuffled only for pairs that
pass all filters.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    first,
    min_by,
    mode,
    posexplode,
    row_number,
    sha2,
    struct,
    unhex,
)

from callmetrics.llm.shingle_orders import (
    PARITY_WORDS,
    JaccardBounds,
    exact_shingles,
    compute_frequency_levels,
    parity_bits,
    random_prefix,
    shingle_sets_by_hash,
    shingle_sets_by_rarity,
)
from callmetrics.llm.texts import Columns, select_id_and_text, map_batches, map_chunks
from callmetrics.operators.graph.components import connected_components
from callmetrics.operators.joins import skew_safe_join, bloom_prefilter
from callmetrics.sources.scratch import Workspace, materialize, workspace

# Buckets are split into blocks of about this many sets, which can be compared in separate tasks.
_BLOCK_SETS = 256

# Candidates verified per set in the first pass, and the growth factor for each subsequent pass.
_TRIES = 8


def find_similarity_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: Fraction | float = Fraction(4, 5),
    orders: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set is
    its distinct sequences of ``shingle_words`` words, or a single shingle of all its words if it
    has fewer. Two documents are linked if their Jaccard similarity is at least ``threshold``, using
    exact arithmetic.

    Text that is null or has no words yields an empty set and matches nothing. Rows with a null id
    are dropped and duplicate rows count once. An id with several texts gets one row per text and
    may merge their clusters. Empty input produces empty output.
    """
    bounds = JaccardBounds(Fraction(threshold).limit_denominator(10_000))
    if not 0 < bounds.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = select_id_and_text(docs).dropna(subset="doc_id")
    with workspace(docs.sparkSession) as work:
        prefixes = work.store(_compute_prefixes(docs, shingle_words, bounds))
        doc_digests = work.store(prefixes.select("doc_id", "digest", "size").distinct())
        aggs = (
            first(name).alias(name) for name in ("head", "size", "prefix", "needed")
        )
        sets = work.store(
            prefixes.groupBy("digest").agg(F.min("doc_id").alias("node"), *aggs),
            prefixes,
        )

        postings = work.store(_build_shared_postings(work, sets))
        sets = work.store(sets.select("digest", "node"), replacing=sets)
        state = work.store(
            postings.groupBy("node")
            .agg(F.min("priority").alias("priority"))
            .selectExpr("*", "node AS component", "array(-1L, 0L) AS tried")
        )
        records = work.store(
            _build_set_records(docs, state, shingle_words, bounds, orders)
        )
        verifier = _PairVerifier(work, records, shingle_words, bounds.threshold, orders)
        components = _link_components(work, postings, state, verifier).select(
            "node", "component"
        )

        labelled_sets = sets.join(components, "node", "left")
        return materialize(
            skew_safe_join(doc_digests, labelled_sets, "digest", "inner").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "IF(size = 0, doc_id, coalesce(component, node)) AS component_id",
            )
        )


def _compute_prefixes(docs: DataFrame, width: int, bounds: JaccardBounds) -> DataFrame:
    """Compute each document's rarest shingles and a digest for deduplicating exact copies."""
    frequency_levels = docs.sparkSession.sparkContext.broadcast(
        compute_frequency_levels(docs, width)
    )

    def extract_prefixes(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets_by_rarity(chunk["text"], width, frequency_levels.value)
        heads = [tokens[: bounds.head(len(tokens))].view(np.int64) for tokens in sets]
        sizes = list(map(len, sets))
        bound_cols = (
            list(map(bound, sizes)) for bound in (bounds.prefix, bounds.shared_in_head)
        )
        return chunk["doc_id"], chunk["digest"], sizes, heads, *bound_cols

    schema = "doc_id long, digest binary, size long, head array<long>, prefix int, needed int"
    return map_chunks(
        docs.withColumn("digest", unhex(sha2("text", 256))), extract_prefixes, schema
    )


def _build_shared_postings(work: Workspace, sets: DataFrame) -> DataFrame:
    """Build postings for shared prefix tokens, keeping only sets with enough shared tokens.

    The set with the lowest ``priority`` is the bucket leader. This favours the set with the fewest
    unshared tokens, which in a group of edited copies is the original.
    """
    tokens = sets.select("node", posexplode("head").alias("place", "token"))
    shared_tokens = work.store(
        tokens.groupBy("token").count().filter("count > 1").select("token")
    )
    return (
        tokens.join(shared_tokens, "token", "left_semi")
        .groupBy("node")
        .agg(collect_list(struct("token", "place")).alias("shared"))
        .join(sets.select("node", "size", "prefix", "needed"), "node")
        .filter("size(shared) >= needed")
        .selectExpr(
            "node",
            "size",
            "hash(node) - shiftleft(1000L * size(shared) div prefix, 32) AS priority",
            "inline(filter(shared, posting -> posting.place < prefix))",
        )
    )


def _build_set_records(
    docs: DataFrame, nodes: DataFrame, width: int, bounds: JaccardBounds, orders: int
) -> DataFrame:
    """Build the records needed to filter and verify the sets that may have a match.

    A Bloom filter selects the texts without a shuffle. Its false positives appear in no pair.
    """

    def build_records(chunk: pa.RecordBatch) -> Columns:
        sets = shingle_sets_by_hash(chunk["text"], width)
        prefixes = (
            [
                random_prefix(tokens, order, bounds.prefix(len(tokens)))
                for tokens in sets
            ]
            for order in range(1, orders)
        )
        sizes = list(map(len, sets))
        parities = list(map(parity_bits, sets))
        return chunk["node"], chunk["text"], sizes, parities, *prefixes

    texts = bloom_prefilter(docs.toDF("node", "text"), nodes.select("node"))
    prefix_fields = "".join(f", prefix{order} array<int>" for order in range(1, orders))
    schema = f"node long, text binary, size long, parity array<long>{prefix_fields}"
    return map_chunks(texts, build_records, schema)


class _PairVerifier:
    """Checks which (``node``, ``partner``) pairs meet the similarity threshold."""

    def __init__(
        self,
        work: Workspace,
        records: DataFrame,
        width: int,
        threshold: Fraction,
        orders: int,
    ) -> None:
        self.records = work.store(records.drop("text").distinct())
        self._work = work
        self._texts = records.select("node", "text")
        self._width = width
        self.threshold = threshold
        self._orders = orders

    def distance(self, a: str, b: str) -> str:
        """Return SQL for a lower bound on the size of the symmetric difference of two sets."""
        word_indices = range(PARITY_WORDS)
        return " + ".join(
            f"bit_count({a}.parity[{i}] ^ {b}.parity[{i}])" for i in word_indices
        )

    def suffices(self, overlap: str, a: str, b: str) -> str:
        """Return a SQL predicate for whether ``overlap`` shared tokens meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({overlap}) * {numerator + denominator} >= {numerator} * ({a}.size + {b}.size)"

    def near_enough(self, a: str, b: str) -> str:
        max_overlap = f"least({a}.size, {b}.size, ({a}.size + {b}.size - ({self.distance(a, b)})) div 2)"
        return self.suffices(max_overlap, a, b)

    def candidates(self, pairs: DataFrame) -> DataFrame:
        """Return the (``src``, ``dst``) pairs that pass the bounds and all prefix filters."""
        edges = pairs.selectExpr(
            "least(node, partner) AS src", "greatest(node, partner) AS dst"
        )
        joined = _join_endpoints(
            edges.distinct(), self.records.select("node", struct("*"))
        )
        for order in range(1, self._orders):
            joined = joined.filter(f"arrays_overlap(a.prefix{order}, b.prefix{order})")
        return joined.filter(self.near_enough("a", "b")).select("src", "dst")

    def links(self, pairs: DataFrame) -> DataFrame:
        width, threshold = self._width, self.threshold

        def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
            a = exact_shingles(text_a.as_py(), width)
            b = exact_shingles(text_b.as_py(), width)
            overlap = len(a & b)
            return overlap >= threshold * (len(a) + len(b) - overlap)

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                is_match = pa.array(map(is_similar, batch["a"], batch["b"]), pa.bool_())
                yield batch["src"].filter(is_match), batch["dst"].filter(is_match)

        candidates = self._work.store(self.candidates(pairs))
        texts = bloom_prefilter(
            self._texts, candidates.selectExpr("explode(array(src, dst)) AS node")
        )
        return map_batches(
            _join_endpoints(candidates, texts.distinct()), verify, "src long, dst long"
        )


def _join_endpoints(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Join ``node_values`` to both endpoints, as ``a`` for ``src`` and ``b`` for ``dst``."""
    with_b = skew_safe_join(edges, node_values.toDF("dst", "b"), "dst", "inner")
    return skew_safe_join(with_b, node_values.toDF("src", "a"), "src", "inner")


def _link_components(
    work: Workspace, postings: DataFrame, state: DataFrame, verify: _PairVerifier
) -> DataFrame:
    """Merge matching sets and return the final ``state``, mapping ``node`` to ``component``.

    Each set's candidates are ordered by distance and id. ``tried`` is a cursor holding the last
    candidate checked, and is null once the candidates are exhausted.
    """
    leaders = postings.groupBy("token").agg(min_by("node", "priority").alias("leader"))
    followers = skew_safe_join(postings, leaders, "token", "inner").filter(
        "node != leader"
    )
    pairs = followers.groupBy("node").agg(mode("leader", True).alias("partner"))
    state = work.store(_merge_components(state, verify.links(pairs)), replacing=state)

    postings = work.store(
        _apply_positional_filter(postings, verify.threshold), postings
    )
    tries = _TRIES
    while True:
        postings = work.store(
            _filter_multi_component_buckets(postings, state), replacing=postings
        )
        pairs = work.store(_next_candidates(postings, verify, tries))
        if pairs.isEmpty():
            return state
        edges = verify.links(pairs)
        for endpoint in ("src", "dst"):
            edges = skew_safe_join(
                edges,
                state.selectExpr(f"node AS {endpoint}", "component"),
                endpoint,
                "inner",
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        pending = pairs.filter(f"turn = {tries}").select("node", "tried")
        merged = _merge_components(state.drop("tried"), edges).join(
            pending, "node", "left"
        )
        state = work.store(merged, replacing=state)
        if pending.isEmpty():
            return state
        work.discard(pairs)
        tries *= _TRIES


def _merge_components(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, labelling each result with its lowest id."""
    mapping = connected_components(edges).selectExpr(
        "node AS component", "component AS lowest"
    )
    joined = skew_safe_join(state, mapping, "component")
    return joined.withColumn("component", coalesce("lowest", "component")).drop(
        "lowest"
    )


def _apply_positional_filter(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep postings whose token could be the first one their set shares with a matching set.

    The later a token appears in a set, the smaller the matching set must be. Checking this bound
    against each bucket's minimum and maximum prunes whole groups without generating pairs, such as
    pages that share a template but have too much unique content.
    """
    numerator, denominator = threshold.as_integer_ratio()
    max_match_size = (
        f"(size - place) * {numerator + denominator} div {numerator} - size"
    )
    bucket_bounds = postings.groupBy("token").agg(
        F.min("size").alias("smallest"), expr(f"max({max_match_size}) AS furthest")
    )
    joined = skew_safe_join(postings, bucket_bounds, "token", "inner")
    return joined.filter(f"{max_match_size} >= smallest AND size <= furthest").select(
        *postings.columns
    )


def _filter_multi_component_buckets(postings: DataFrame, state: DataFrame) -> DataFrame:
    """Keep postings in multi-component buckets, adding the leader's component as ``main``."""
    members = skew_safe_join(
        postings.select("token", "place", "node"), state, "node", "inner"
    )
    buckets = (
        members.groupBy("token")
        .agg(
            expr("min(struct(priority, node, component)).component AS main"),
            expr("min(component) != max(component) AS mixed"),
            expr(f"ceil(count(*) / {_BLOCK_SETS}) AS blocks"),
        )
        .filter("mixed")
    )
    return skew_safe_join(members, buckets, "token", "inner")


def _next_candidates(
    members: DataFrame, verify: _PairVerifier, tries: int
) -> DataFrame:
    """Return each set's next unchecked candidates that pass the length, position and parity bounds.

    Of two sets in different components, at most one is in the bucket's main component, so only the
    sets outside that component need to probe.
    """
    sets = verify.records.select("node", "size", "parity")
    set_struct = struct("node", "component", "place", "size", "parity")
    enriched = skew_safe_join(members, sets, "node", "inner").withColumn(
        "own", set_struct
    )
    blocks = enriched.groupBy(
        "token", expr("pmod(xxhash64(node), blocks) AS block")
    ).agg(collect_list("own").alias("others"))
    probes = enriched.filter("component != main AND tried IS NOT NULL").selectExpr(
        "token", "own", "tried", "explode(sequence(0L, blocks - 1)) AS block"
    )

    max_overlap = "least(own.size - own.place, other.size - other.place)"
    predicate = f"{verify.suffices(max_overlap, 'own', 'other')} AND {verify.near_enough('own', 'other')}"
    candidates = (
        f"filter(others, other -> other.component != own.component AND {predicate})"
    )
    sort_keys = f"transform({candidates}, other -> array({verify.distance('own', 'other')}, other.node))"
    next_keys = (
        f"slice(sort_array(filter({sort_keys}, key -> key > tried)), 1, {tries})"
    )
    return (
        skew_safe_join(probes, blocks, ["token", "block"], "inner")
        .selectExpr("own.node", f"explode({next_keys}) AS tried")
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("node").orderBy("tried"))
        )
        .filter(f"turn <= {tries}")
        .withColumn("partner", col("tried")[1])
    )
