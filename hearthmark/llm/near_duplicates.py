"""Near-duplicate detection using an exact Jaccard similarity join on word n-grams and connected components.

1. Documents with identical shingle sets are collapsed to one set, map-side first, regardless of the number of copies.
2. Shingle frequencies are counted over the whole corpus, and each set is sorted from rarest to most frequent shingle.
   Shingles unique to one set are pruned, as are sets with too few remaining shingles to reach the threshold.
3. The remaining sets are joined using prefix trees; see :mod:`hearthmark.llm.set_join`.

Shingles are compared by 57 bits of their hashes. There is no sampling, estimation or capping.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from hearthmark.llm.set_join import find_similar_sets
from hearthmark.llm.tables import null_to_empty
from hearthmark.llm.tally import DigestCounts, block_count, map_blocks_with_counts
from hearthmark.llm.words import Words, rolling_reduce
from hearthmark.llm.workers import limit_arrow_batch_size, slices
from hearthmark.operators.components import connected_components
from hearthmark.operators.joins import lookup_join
from hearthmark.sources.workspace import materialize, materialize_as_parquet

# A token packs the magnitude of a shingle's count above this many bits of its hash, so tokens sort rarest first.
HASH_BITS = 57

# Each map task caches this many set ids and omits the text of later documents with a cached set.
MAX_CACHED_SETS = 500_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``threshold``.

    Only ASCII letters are lower-cased. A text shorter than one shingle is treated as a single shingle. Each prefix tree
    holds about ``tree_tokens`` shingles, which controls task memory but does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tree_tokens: int = 1 << 18

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must lie above 0 and up to 1."
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text, in ascending order."""
        for chunk in slices(texts):
            words = Words.of(pc.ascii_lower(chunk))
            hashes = words.hashes()
            shingles = rolling_reduce(hashes, self.shingle_words)
            for start, end in pairwise(words.firsts.tolist()):
                if end - start >= self.shingle_words:
                    doc_shingles = np.sort(
                        shingles[start : end - self.shingle_words + 1]
                    )
                    yield np.concatenate(
                        [
                            doc_shingles[:1],
                            doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                        ]
                    )
                else:
                    yield np.array(
                        (
                            [xxhash.xxh3_64_intdigest(hashes[start:end])]
                            if end > start
                            else []
                        ),
                        np.uint64,
                    )


def _document_key() -> Column:
    """Build a join key that distinguishes documents with duplicate ids. The struct is non-null even if a field is null."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(null_to_empty()).alias("hash")).alias("identity")


def _assign_set_ids(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each document's ``set_id``, ``size`` and ``text``, with null text if the task has already seen the set."""
    limit_arrow_batch_size(docs.sparkSession)

    def hash_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_ids: set[bytes] = set()
        for batch in batches:
            seen_ids = seen_ids if len(seen_ids) < MAX_CACHED_SETS else set()
            set_ids, sizes, is_new = [], [], []
            for shingles in settings.shingle_sets(batch["text"]):
                set_ids.append(xxhash.xxh3_128_digest(shingles))
                sizes.append(len(shingles))
                is_new.append(len(shingles) > 0 and set_ids[-1] not in seen_ids)
                seen_ids.add(set_ids[-1])
            texts = pc.if_else(is_new, batch["text"], None)
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "set_id": set_ids,
                    "size": sizes,
                    "text": texts,
                }
            )

    keyed_df = docs.select(_document_key(), null_to_empty().alias("text"))
    schema = (
        keyed_df.select("identity")
        .schema.add("set_id", "binary")
        .add("size", "long")
        .add("text", "string")
    )
    return keyed_df.mapInArrow(hash_shingle_sets, schema)


def _build_nodes(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Assign each document a ``node`` id. One representative per candidate set also gets ``tokens`` and ``home``."""
    num_blocks = block_count(
        docs.sparkSession,
        docs.agg(F.sum(octet_length(null_to_empty()))).first()[0] or 0,
    )
    # Texts with the same set must be co-located. Rows without text only pass through, so salt them across blocks.
    partition_key = xxhash64("set_id", when(col("text").isNull(), col("identity")))
    blocked_df = _assign_set_ids(docs, settings).withColumn(
        "block", pmod(partition_key, lit(num_blocks)).cast("int")
    )

    def deduplicate_sets(block: pa.Table) -> tuple[list[int], np.ndarray]:
        text_indices = pc.indices_nonzero(block["text"].is_valid())
        row_indices = list(
            dict(
                zip(
                    block["set_id"].take(text_indices).to_pylist(),
                    text_indices.to_pylist(),
                )
            ).values()
        )
        shingle_sets = settings.shingle_sets(
            block["text"].take(pa.array(row_indices, pa.int64()))
        )
        return row_indices, np.concatenate([np.empty(0, np.uint64), *shingle_sets])

    def build_tokens(
        block: pa.Table, lookup_counts: Callable[[np.ndarray], DigestCounts]
    ) -> pa.Table:
        row_indices, shingles = deduplicate_sets(block)
        all_tokens = lookup_counts(shingles).magnitude.astype(np.int64) << HASH_BITS | (
            shingles >> 64 - HASH_BITS
        ).view(np.int64)
        tokens = [None] * len(block)
        home_tokens = [None] * len(block)
        threshold = settings.share
        for i, set_tokens in zip(
            row_indices,
            np.split(all_tokens, np.cumsum(block["size"].to_numpy()[row_indices])),
        ):
            shared_tokens = np.sort(set_tokens[set_tokens >= 1 << HASH_BITS])
            if (
                len(shared_tokens) * threshold.denominator
                >= len(set_tokens) * threshold.numerator
            ):
                # Near-duplicates differ in their rarest shingles and share their most frequent with unrelated documents.
                # They are most likely to agree on the minimum hash among the shingles of median frequency.
                median_floor = (
                    shared_tokens[len(shared_tokens) // 2] >> HASH_BITS << HASH_BITS
                )
                tokens[i], home_tokens[i] = (
                    shared_tokens,
                    shared_tokens[np.searchsorted(shared_tokens, median_floor)],
                )
        nodes = block.select(["identity", "set_id", "size"]).append_column(
            "home", pa.array(home_tokens, pa.int64())
        )
        return nodes.append_column("tokens", pa.array(tokens, pa.list_(pa.int64())))

    schema = (
        blocked_df.select("identity", "set_id", "size")
        .schema.add("home", "long")
        .add("tokens", ArrayType(LongType()))
    )
    nodes_df = map_blocks_with_counts(
        blocked_df,
        num_blocks,
        lambda block: deduplicate_sets(block)[1],
        build_tokens,
        schema,
    )
    return materialize_as_parquet(
        nodes_df.withColumn("node", monotonically_increasing_id())
    )


def _assign_components(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``identity``, ``size``, ``n_links`` and ``first``, the key of its component's representative."""
    nodes_df = _build_nodes(docs, settings)
    is_candidate = col("home").isNotNull()
    sets_df = (
        nodes_df.filter("size > 0")
        .groupBy("set_id")
        .agg(
            count("*").alias("copies"),
            F.min(struct(col("identity.doc_id").isNull(), "identity")).alias("least"),
            max_by("node", is_candidate).alias("node"),
            F.max(is_candidate).alias("is_candidate"),
        )
    )
    sets_df = materialize(sets_df.filter("copies > 1 OR is_candidate"))
    matches_df = materialize(
        find_similar_sets(
            nodes_df.filter(is_candidate), sets_df, settings.share, settings.tree_tokens
        )
    )

    components_df = connected_components(
        matches_df.select(col("node").alias("left"), col("root").alias("right"))
    )
    link_counts_df = (
        matches_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    linked_sets_df = sets_df.join(link_counts_df, "node", "left").selectExpr(
        "set_id",
        "least",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    linked_sets_df = materialize(linked_sets_df)
    # Both joins can have a hot key, which adaptive execution splits only if neither side ends in an aggregation.
    representatives_df = materialize(
        linked_sets_df.groupBy("component").agg(
            F.min("least")["identity"].alias("first")
        )
    )
    assignments_df = linked_sets_df.join(representatives_df, "component").select(
        "set_id", "first", "n_links"
    )
    return nodes_df.join(assignments_df, "set_id", "left").selectExpr(
        "identity",
        "size",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first, identity) AS first",
    )


def cluster_documents(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the number of matching rows) for each row.

    ``component_id`` is the minimum id in the row's connected component, including its own. Texts are never truncated.
    A text that is null or has no words has no shingles and matches nothing. Duplicate rows match like any other copies.
    Rows with a null id are matched normally, but ``component_id`` is null only if all ids in the component are null.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, settings).select(
        "identity.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`cluster_documents` component, preserving all columns.

    Rows with the same id and text are deduplicated to one, even if the text is empty.
    """
    is_representative = (col("identity") == col("first")).alias("stays")
    duplicates_df = (
        _assign_components(docs, settings)
        .groupBy("identity", is_representative)
        .count()
        .filter("NOT stays OR count > 1")
    )
    flagged_df = lookup_join(
        docs.select(_document_key(), struct("*").alias("row")),
        duplicates_df.drop("count"),
        ["identity"],
    )
    return (
        flagged_df.filter("stays IS NULL")
        .union(flagged_df.filter("stays").dropDuplicates(["identity"]))
        .select("row.*")
    )
