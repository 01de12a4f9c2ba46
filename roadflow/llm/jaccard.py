"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Documents with identical shingle sets are deduplicated to one representative. `sketch_buckets`
guarantees that any two similar representatives share a bucket. Bucket members are then compared in
tiles of bounded size, where the Hamming distance between bit sketches prunes most pairs and the
rest are verified against the exact sets.

Buckets are never expanded into all their pairs. A tile holds some *probe* documents (`is_host`) and
one copy of each candidate that shares a bucket with any of them. For clustering, each document is
first compared with one typical member of its buckets (the leader), which resolves a large cluster
of near-duplicates in linear time. Only documents still outside the largest connected component of
one of their buckets are then compared with all members of that bucket.

Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A
null text or one without words has an empty set and matches nothing. Rows with a null `doc_id` are
dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input produces
empty output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.corpus import (
    explode_group_ids,
    estimate_group_count,
    deduplicate_by_key,
    hash_group_id,
)
from roadflow.llm.id_filter import filter_ids
from roadflow.llm.parity_sketch import (
    ShingleSets,
    get_size_band,
    build_bit_sketches,
    shingle_sets,
)
from roadflow.llm.sketch_buckets import bucket_members, profile_sets
from roadflow.llm.tasks import Columns, map_groups
from roadflow.operators.components import connected_components
from roadflow.operators.keys import join_skewed_lookup
from roadflow.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TILE_BYTES = 2 << 20

_LINK_COLUMNS = ("a", "b", "n_common", "n_either")


def _find_candidate_pairs(
    sets: ShingleSets, is_probe: np.ndarray, components: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the sets in other components that pass the size and sketch filters.

    The caller may merge `components` in place between probes. A pair of probes is yielded once.
    """
    sizes = sets.sizes()
    is_pending = np.ones(len(components), bool)
    bands = get_size_band(sizes, threshold_pct)
    for band in np.unique(bands[is_probe]).tolist():
        probes = np.flatnonzero(is_probe & (bands == band))
        min_size = sizes[probes].min()
        max_size = sizes[probes].max()
        in_range = np.flatnonzero(
            (100 * sizes >= threshold_pct * min_size)
            & (threshold_pct * sizes <= 100 * max_size)
        )
        sketches = build_bit_sketches(sets.take(in_range), 4 << band)
        for probe, row in zip(
            probes.tolist(), np.searchsorted(in_range, probes).tolist()
        ):
            is_pending[probe] = False
            max_distance = (
                (sizes[in_range] + sizes[probe])
                * (100 - threshold_pct)
                // (100 + threshold_pct)
            )
            is_eligible = is_pending[in_range] & (
                components[in_range] != components[probe]
            )
            candidates = np.flatnonzero(
                is_eligible & (abs(sizes[in_range] - sizes[probe]) <= max_distance)
            )
            distances = np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                axis=1, dtype=int
            )
            yield probe, in_range[candidates[distances <= max_distance[candidates]]]


def _find_links_in_tile(
    tile: pa.RecordBatch, shingle_size: int, threshold_pct: int, spanning: bool
) -> Columns:
    """Return the similarity links of the tile's probes, or only a spanning forest if `spanning`."""
    tile = tile.sort_by("doc_id")
    sets = shingle_sets(tile["text"], shingle_size)
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_probe = tile["is_host"].to_numpy(zero_copy_only=False)
    links = []
    for probe, candidates in _find_candidate_pairs(
        sets, is_probe, components, threshold_pct
    ):
        probe_set = sets.members(probe)
        merged_components = set()
        for candidate, component in zip(
            candidates.tolist(), components[candidates].tolist()
        ):
            if component in merged_components:
                continue
            candidate_set = sets.members(candidate)
            overlap = np.count_nonzero(
                probe_set.take(probe_set.searchsorted(candidate_set), mode="clip")
                == candidate_set
            )
            union_size = len(probe_set) + len(candidate_set) - overlap
            if 100 * overlap >= threshold_pct * union_size:
                links.append(
                    (*sorted(doc_ids[[probe, candidate]]), overlap, union_size)
                )
                if spanning:
                    merged_components.add(component)
        if merged_components:
            components[np.isin(components, list(merged_components))] = components[probe]
    return dict(zip(_LINK_COLUMNS, np.array(links, np.int64).reshape(-1, 4).T))


def _find_members_outside_largest_component(members: DataFrame) -> DataFrame:
    """Return the members outside their bucket's largest component, with the bucket's `leader`.

    The leader is that component's member with the lowest `novelty`, which is the most likely to
    match the others.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        (-F.count("*")).alias("lead"),
        F.min(F.struct("novelty", "doc_id")).alias("leader"),
    )
    largest = F.min(F.struct("lead", "leader", F.col("component").alias("leading")))
    bucket_stats = component_stats.groupBy("bucket").agg(
        largest.alias("first"), F.count("*").alias("parties")
    )
    leaders = bucket_stats.filter("parties > 1").select(
        "bucket", "first.leader", "first.leading"
    )
    return join_skewed_lookup(members, leaders, "bucket").filter("component != leading")


def _count_splits_per_key(df: DataFrame, key: str, split_bytes: int) -> DataFrame:
    """Return the number of splits of size `split_bytes` that each key's texts need, as `shares`."""
    return df.groupBy(key).agg(F.ceil(F.sum("n_bytes") / split_bytes).alias("shares"))


def _find_connected_components(links: DataFrame) -> DataFrame:
    """Label each linked `doc_id` with the minimum id in its connected component, as `component`."""
    components = materialize(connected_components(links.select("a", "b")), "components")
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled = join_skewed_lookup(components, min_ids, "component").select(
        "node", "smallest"
    )
    return labelled.toDF("doc_id", "component")


def _with_component(
    df: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    joined = join_skewed_lookup(df, components.toDF(key, "component"), key, how="left")
    return joined.withColumn("component", F.coalesce("component", key))


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `threshold_pct`.

    Each shingle is `shingle_size` words long. The result is exact for any threshold, but below
    about 65% the sketches stop being selective and the cost becomes quadratic in the corpus size.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_size: int = SHINGLE_WORDS,
        threshold_pct: int = SIMILARITY_PERCENT,
        tile_bytes: int = TILE_BYTES,
    ):
        if shingle_size < 1 or not 0 < threshold_pct <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")
        self._width = shingle_size
        self._percent = threshold_pct
        self._tile_bytes = tile_bytes
        texts = deduplicate_by_key(documents, "doc_id", "text")
        self._profiles = profile_sets(texts, shingle_size, threshold_pct)
        self._members = bucket_members(
            texts, self._profiles, shingle_size, threshold_pct
        )
        candidate_ids = materialize(
            self._members.select("doc_id").distinct(), "candidates"
        )
        self._texts = materialize(
            filter_ids(texts, candidate_ids, keep=True), "candidate-texts"
        )

    def representatives(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `representative`, the first id with its set."""
        return self._profiles.select("doc_id", "n_shingles", "representative")

    def pairs(self) -> DataFrame:
        """Return all pairs of similar representatives, with `a` < `b`.

        `n_common` and `n_either` are the sizes of the intersection and union of their shingle sets.
        """
        links = self._try_all(
            self._members.withColumn("component", F.col("doc_id")), False
        )
        return links.distinct()

    def groups(self) -> DataFrame:
        """Every `doc_id` with `n_shingles` and `component_id`, the smallest id that links reach."""
        leader_links = materialize(self._try_leaders(), "links")
        members = _with_component(
            self._members, _find_connected_components(leader_links)
        )
        remaining_links = self._try_all(
            materialize(members, "bucket-members"), spanning=True
        )
        components = _find_connected_components(
            leader_links.unionByName(remaining_links)
        )
        labelled = _with_component(self.representatives(), components, "representative")
        return labelled.select(
            "doc_id", "n_shingles", F.col("component").alias("component_id")
        )

    def _hosts(self, unmerged: DataFrame) -> DataFrame:
        """Partition unmerged members into balanced probe blocks, co-located by best leader."""
        probes = unmerged.groupBy("doc_id", "n_bytes", "component")
        probes = materialize(
            probes.agg(F.min("leader").doc_id.alias("anchor")), "hosts"
        )
        num_blocks = estimate_group_count(probes, F.col("n_bytes"), self._tile_bytes)
        block = hash_group_id(num_blocks, "anchor") + hash_group_id(
            F.col("shares"), "doc_id"
        )
        # Salt hot anchors into splits much smaller than a block to avoid skewed block sizes.
        probes = join_skewed_lookup(
            probes,
            _count_splits_per_key(probes, "anchor", self._tile_bytes // 8),
            "anchor",
        )
        return probes.select(
            "doc_id", "component", "anchor", (block % num_blocks).alias("block")
        )

    def _try_leaders(self) -> DataFrame:
        """Find links among each block's probes and their best leaders."""
        probes = self._hosts(
            _find_members_outside_largest_component(
                self._members.withColumn("component", F.col("doc_id"))
            )
        )
        assignments = probes.select(
            "block", F.explode(F.array("doc_id", "anchor")).alias("doc_id")
        )
        assignments = assignments.distinct().withColumns(
            {"share": F.lit(0), "component": F.col("doc_id"), "is_host": F.lit(True)}
        )
        return self._verify(assignments, spanning=True)

    def _try_all(self, members: DataFrame, spanning: bool) -> DataFrame:
        """Find links from members outside a bucket's largest component to all bucket members."""
        unmerged = materialize(
            _find_members_outside_largest_component(members), "outsiders"
        )
        probes = self._hosts(unmerged)
        bucket_blocks = (
            unmerged.join(probes, "doc_id").select("bucket", "block").distinct()
        )
        candidates = members.join(bucket_blocks, "bucket").select(
            "block", "doc_id", "n_bytes", "component"
        )
        candidates = materialize(candidates.distinct(), "guests")
        split_counts = _count_splits_per_key(candidates, "block", self._tile_bytes)
        candidates = join_skewed_lookup(candidates, split_counts, "block").withColumns(
            {
                "share": hash_group_id(F.col("shares"), "doc_id", "block"),
                "is_host": F.lit(False),
            }
        )
        probes = probes.join(split_counts, "block").withColumns(
            {"share": explode_group_ids(F.col("shares")), "is_host": F.lit(True)}
        )
        assignments = candidates.unionByName(probes, allowMissingColumns=True)
        assignments = assignments.groupBy("block", "share", "doc_id", "component")
        return self._verify(
            assignments.agg(F.max("is_host").alias("is_host")), spanning
        )

    def _verify(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Join the texts to their tile assignments and find the links within each tile."""
        shingle_size = self._width
        threshold_pct = self._percent

        def verify_tile(tile: pa.RecordBatch) -> Columns:
            return _find_links_in_tile(tile, shingle_size, threshold_pct, spanning)

        assignments = materialize(assignments, "seats")
        texts = filter_ids(self._texts, assignments.select("doc_id"), keep=True)
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return map_groups(
            assignments.join(texts, "doc_id"), ["block", "share"], verify_tile, schema
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold_pct: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Drop near-duplicates, keeping each cluster's minimum `doc_id` and preserving all columns."""
    clusters = JaccardJoin(documents, shingle_size, threshold_pct).groups()
    duplicate_ids = materialize(
        clusters.filter("doc_id != component_id").select("doc_id"), "duplicates"
    )
    return filter_ids(documents, duplicate_ids, keep=False)
