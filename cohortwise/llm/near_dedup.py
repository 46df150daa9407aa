"""Group near-duplicate documents using fast similarity sketches, LSH banding and exact verification.

1. Documents with identical shingle sets are reduced to one representative, so exact duplicates add no further cost.
2. Representatives whose sketches match on a band share a bucket. Each is compared only with its bucket's smallest
   set, which connects a group of near duplicates of any size in a linear number of comparisons.
3. A bucket that still spans several components may contain more edges. For each member, count the shingles shared
   with any other component. This gives an upper bound on its overlaps and prunes members that only have
   boilerplate in common.
4. The remaining documents form *families*: candidate groups of texts close to the threshold. Their overlaps are
   computed by blocked matrix multiplication, and each task reports only the components it merged.

No edge within a bucket is missed, without capping bucket size or materialising a bucket's pairs. Only the last step
is superlinear: it scales with a family's size times the number of its members outside its largest component.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from cohortwise.llm import ragged
from cohortwise.llm.batches import map_chunks
from cohortwise.llm.columns import column, text_of
from cohortwise.llm.components import UnionFind, connected_components
from cohortwise.llm.parcels import (
    HashPartitioner,
    columns_to_numpy,
    map_to_shuffle_blocks,
)
from cohortwise.llm.sketching import (
    ShingleSets,
    band_keys,
    choose_lsh_bands,
    shingles,
    minhash_sketch,
)
from cohortwise.llm.tiles import explode_to_tiles, panel_pairs
from cohortwise.llm.words import splitmix64
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join, salted_join, temp_column_name
from cohortwise.sources.storage import checkpoint

BLOCK_SHINGLES = 1 << 20
# Each document counts as at least this many shingles, which bounds the number of documents per block.
_MIN_DOC_WEIGHT = 512
_PANEL_ROWS = 256
_TEXT_BYTES_PER_SHINGLE = 6
_HAS_MULTIPLE_COMPONENTS = "min(component) < max(component)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    Letters A to Z are lowercased, and a text with fewer than ``shingle_words`` words is a single shingle. ``miss``
    bounds the LSH false negative rate: the probability that a pair exactly at the threshold shares no band. The
    rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                "Need shingle_words >= 1, 0 < percent <= 100 and 0 < miss < 1."
            )

    def allows(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets with these sizes and overlap meet the similarity threshold."""
        return f"{100 + self.percent} * {overlap} >= {self.percent} * ({size} + {other_size})"


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component of matches, and the row with that id is
    kept. A text that is null or has no words matches nothing. A row with a null id also matches nothing; it is kept
    and has a null component. Rows with the same id share a component, which can match through any of their texts.
    """
    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"), text_of(text_col).alias("text")
    )
    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    sketches = checkpoint(
        map_chunks(texts, schema, partial(_sketch_chunk, similarity=similarity))
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_duplicates = summarize(
        eligible, ["digest"], original="min(doc_id)", last="max(doc_id)"
    ).filter("original < last")
    eligible = lookup_join(eligible, exact_duplicates.drop("last"), ["digest"], "left")
    members = _bucket_members(eligible.filter("original IS NULL OR doc_id = original"))
    candidates = checkpoint(
        lookup_join(
            texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        ).distinct()
    )

    pairs = members.filter("doc_id != pivot").select("doc_id", "pivot")
    components = connected_components(_verify_pairs(pairs, candidates, similarity))
    unresolved = _unresolved_members(members, components)
    if not unresolved.isEmpty():
        components = components.union(
            _find_remaining_edges(unresolved, candidates, similarity)
        )
    components = connected_components(
        components.union(eligible.select("doc_id", "original"))
    )

    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles"),
        components.toDF("doc_id", "root"),
        ["doc_id"],
        "left",
    )
    return project(
        labelled,
        "doc_id",
        "n_shingles",
        component_id="coalesce(root, doc_id)",
        kept="root IS NULL",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each of the ``near_duplicate_groups``.

    Rows are returned unchanged. Ties on id are broken by the smallest text. Rows with a null id are all kept.
    """
    key_col = temp_column_name("key")
    tied_col = temp_column_name("tied")
    row_col = temp_column_name("row")
    groups = near_duplicate_groups(docs, similarity, id_col, text_col).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = summarize(groups, ["doc_id", "kept"], n_rows="count(*)").filter(
        "n_rows > 1 OR NOT kept"
    )
    keyed = docs.withColumn(key_col, column(id_col).cast("bigint"))
    flagged = lookup_join(
        keyed,
        duplicate_ids.select("doc_id", "kept").toDF(key_col, tied_col),
        [key_col],
        "left",
    )
    unique_docs = flagged.filter(f"{tied_col} IS NULL").drop(key_col, tied_col)
    if flagged.select(tied_col).filter(tied_col).isEmpty():
        return unique_docs
    first_row = min_by(struct(*map(column, docs.columns)), text_of(text_col)).alias(
        row_col
    )
    return unique_docs.union(
        flagged.filter(tied_col).groupBy(key_col).agg(first_row).select(f"{row_col}.*")
    )


def _sketch_chunk(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    sets = ShingleSets.of(docs["text"], similarity.shingle_words)
    n_bands, bins_per_band = choose_lsh_bands(similarity.percent / 100, similarity.miss)
    keys = band_keys(minhash_sketch(sets, n_bands * bins_per_band), n_bands)
    yield pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": np.diff(sets.bounds),
            "digest": [
                xxhash.xxh3_128_digest(sets.hashes[start:end])
                for start, end in pairwise(sets.bounds)
            ],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(docs) + 1) * n_bands, keys.ravel()
            ),
        }
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets with their bucket's ``pivot``, the member with the fewest shingles."""
    exploded = project(sketches, "doc_id", "n_shingles", bucket="explode(buckets)")
    pivot_expr = "min_by(doc_id, shiftleft(n_shingles, 32) + hash(doc_id))"
    shared_buckets = summarize(
        exploded, ["bucket"], pivot=pivot_expr, n_members="count(*)"
    ).filter("n_members > 1")
    return checkpoint(
        lookup_join(exploded, shared_buckets.drop("n_members"), ["bucket"])
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the id pairs whose exact Jaccard similarity, computed on unhashed shingles, meets the threshold."""
    pairs = checkpoint(pairs.toDF("one", "other").distinct())
    with_left_text = salted_join(pairs, texts.toDF("one", "one_text"), ["one"])
    with_both_texts = salted_join(
        with_left_text, texts.toDF("other", "other_text"), ["other"], counted=pairs
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_shingles = lru_cache(maxsize=4)(
            partial(shingles, width=similarity.shingle_words)
        )

        def is_match(left_text: bytes, right_text: bytes) -> bool:
            left = cached_shingles(left_text)
            right = cached_shingles(right_text)
            overlap = len(left & right)
            return overlap > 0 and 100 * overlap >= similarity.percent * (
                len(left) + len(right) - overlap
            )

        for batch in batches:
            text_columns = (
                batch[name].cast(pa.binary()).to_pylist()
                for name in ("one_text", "other_text")
            )
            yield batch.select(["one", "other"]).filter(
                pa.array(map(is_match, *text_columns), pa.bool_())
            )

    return with_both_texts.mapInArrow(verify, "one bigint, other bigint")


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-pivot members with their ``component``, for buckets where they span multiple components."""
    non_pivots = lookup_join(
        members.filter("doc_id != pivot"),
        components.toDF("doc_id", "root"),
        ["doc_id"],
        "left",
    )
    non_pivots = project(
        non_pivots, "bucket", "doc_id", "n_shingles", component="coalesce(root, doc_id)"
    )
    mixed_buckets = summarize(
        non_pivots, ["bucket"], is_mixed=_HAS_MULTIPLE_COMPONENTS
    ).filter("is_mixed")
    return checkpoint(
        lookup_join(non_pivots, mixed_buckets.select("bucket"), ["bucket"], "left_semi")
    )


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between components that share a bucket, pruning members with too few cross-component shingles."""
    documents = members.select("doc_id", "component", "n_shingles").distinct()
    members = lookup_join(
        members,
        _count_cross_component_shingles(documents, texts, similarity),
        ["doc_id"],
    )
    members = checkpoint(
        members.filter(f"100 * n_foreign >= {similarity.percent} * n_shingles")
    )
    buckets = summarize(
        members,
        ["bucket"],
        anchor="min(doc_id)",
        least="min(n_shingles)",
        is_mixed=_HAS_MULTIPLE_COMPONENTS,
    )
    members = lookup_join(members, buckets.filter("is_mixed"), ["bucket"])
    members = members.filter(similarity.allows("n_foreign", "n_shingles", "least"))

    families = connected_components(members.select("doc_id", "anchor")).toDF(
        "doc_id", "root"
    )
    documents = summarize(
        members,
        ["doc_id", "component"],
        weight=f"greatest(max(n_shingles), {_MIN_DOC_WEIGHT})",
    )
    documents = checkpoint(
        derive_columns(
            lookup_join(documents, families, ["doc_id"], "left"),
            family="coalesce(root, doc_id)",
        )
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.combine_chunks(), similarity)

    tiles = explode_to_tiles(
        lookup_join(texts, _assign_blocks(documents), ["doc_id"]), "n_partners"
    )
    return tiles.groupBy("family", "low", "high").applyInArrow(
        compare, "one bigint, other bigint"
    )


def _assign_blocks(documents: DataFrame) -> DataFrame:
    """Assign each document a ``block`` in its family and ``n_partners``, the number of leading blocks to compare with.

    A family's largest component gets the last blocks, which do not need to be compared with each other.
    """
    component_weights = summarize(
        documents, ["family", "component"], weight="sum(weight)"
    )
    families = summarize(
        component_weights,
        ["family"],
        main="max(struct(weight, component)).component",
        n_main=f"ceil(max(weight) / {BLOCK_SHINGLES})",
        n_other=f"ceil((sum(weight) - max(weight)) / {BLOCK_SHINGLES})",
    )
    return project(
        lookup_join(documents, families.filter("n_other > 0"), ["family"]),
        "doc_id",
        "component",
        "family",
        block="if(component = main, n_other + pmod(xxhash64(doc_id), n_main), pmod(xxhash64(doc_id), n_other))",
        n_partners="if(component = main, n_other, n_other + n_main)",
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the matches between the components in a tile."""
    components, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    union_find = UnionFind(len(components))
    texts = tile["text"].chunk(0)

    def build_shingle_sets(positions: np.ndarray) -> ShingleSets:
        return ShingleSets.of(texts.take(positions), similarity.shingle_words)

    for rows, row_sets, columns, column_sets in panel_pairs(
        tile, _PANEL_ROWS, build_shingle_sets
    ):
        size_sums = np.add.outer(np.diff(row_sets.bounds), np.diff(column_sets.bounds))
        is_match = (100 + similarity.percent) * row_sets.overlaps(
            column_sets
        ) >= np.maximum(similarity.percent * size_sums, 1)
        left, right = np.nonzero(is_match)
        union_find.unite(
            component_indices[rows[left]], component_indices[columns[right]]
        )
    roots = components[union_find.roots()]
    return pa.table({"one": components, "other": roots}).filter(components != roots)


def _count_cross_component_shingles(
    documents: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``n_foreign``, an upper bound on the number of each document's shingles found in another component.

    It is the document's cross-component count within its own chunk plus the additional count found for its whole
    component after the shuffle. The bound is exact for singleton components, and a chunk emits each shingle only once.
    """
    n_shingles = documents.selectExpr("sum(n_shingles)").first()[0]
    partitioner = HashPartitioner.for_bytes(
        texts.sparkSession, n_shingles * _TEXT_BYTES_PER_SHINGLE
    )
    documents = documents.select("doc_id", "component").distinct()
    map_fn = partial(
        _emit_shingles, width=similarity.shingle_words, buckets=partitioner
    )
    shuffle_blocks = map_to_shuffle_blocks(
        lookup_join(texts, documents, ["doc_id"]), map_fn
    )
    counts = checkpoint(
        partitioner.reduce(
            shuffle_blocks,
            "doc_id bigint, component bigint, n bigint",
            _count_cross_component_in_bucket,
        )
    )
    component_counts = summarize(
        counts.filter("doc_id IS NULL"), ["component"], n_more="sum(n)"
    )
    counts = lookup_join(
        counts.filter("doc_id IS NOT NULL"), component_counts, ["component"], "left"
    )
    return summarize(counts, ["doc_id"], n_foreign="max(n + coalesce(n_more, 0))")


def _emit_shingles(
    docs: pa.RecordBatch, width: int, buckets: HashPartitioner
) -> Iterator[pa.RecordBatch]:
    """Emit one record per distinct shingle and one per document.

    For a shingle, ``n`` is 1 if it spans components within this chunk. For a document, ``n`` counts such shingles.
    """
    sets = ShingleSets.of(docs["text"], width)
    ids, components = columns_to_numpy(docs, "doc_id", "component")
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    doc_indices = ragged.segment_ids(sets.bounds)[order]
    runs = ragged.run_bounds(hashes)
    is_shared = (
        ragged.sums(ragged.run_starts(hashes, components[doc_indices]), runs) > 1
    )
    records = {
        "key": np.append(hashes[runs[:-1]].view(np.int64), ids),
        "is_document": np.repeat([False, True], [len(is_shared), len(ids)]),
        "component": np.append(components[doc_indices[runs[:-1]]], components),
        "n": np.append(
            is_shared,
            np.bincount(
                doc_indices[np.repeat(is_shared, np.diff(runs))], minlength=len(ids)
            ),
        ),
    }
    yield buckets.send(splitmix64(records["key"].view(np.uint64)), records)


def _count_cross_component_in_bucket(records: pa.Table) -> pa.Table:
    """Return the per-document counts, plus null-id rows counting each component's other cross-component shingles."""
    doc_counts = (
        records.filter(records["is_document"])
        .drop_columns("is_document")
        .rename_columns({"key": "doc_id"})
    )
    shingle_records = records.filter(pc.invert(records["is_document"]))
    hashes, components, counted = columns_to_numpy(
        shingle_records, "key", "component", "n"
    )
    order = np.lexsort((counted, components, hashes))
    hashes = hashes[order]
    components = components[order]
    counted = counted[order]
    runs = ragged.run_bounds(hashes)
    is_first = ragged.run_starts(hashes, components)
    is_shared = np.repeat(ragged.sums(is_first + counted, runs) > 1, np.diff(runs))
    components, counts = np.unique(
        components[is_shared & is_first & (counted == 0)], return_counts=True
    )
    component_counts = pa.table(
        {
            "doc_id": pa.nulls(len(counts), pa.int64()),
            "component": components,
            "n": counts,
        }
    )
    return pa.concat_tables([doc_counts, component_counts])
