"""Exact k-nearest-neighbour join that avoids a cross join.

Points are partitioned into cells of equal size, and adjacent cells are grouped into regions. Each query first searches
its own cell, where the k-th distance gives an upper bound on the search radius. It then only has to search cells whose
bounding boxes intersect that radius.

Neighbour lists are far larger than the points they reference, so they are assembled in the task that consumes them. A
cell needed by many of a region's queries is replicated to those queries. For the remaining cells, the queries are
shuffled to the cell and their candidates are shuffled back.

Skew is handled in three ways. Identical points are limited to the k lowest ids, since no others can be selected. A cell
that is still too large for one task is hash-partitioned into slices. Queries on a hot cell are salted into several
buckets, called lanes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthmark.operators.block_search import (
    NEIGHBOUR_DTYPE,
    POINTS_PER_CELL,
    Finds,
    Points,
    run_offsets,
    search_block,
    search_candidate_cells,
)
from hearthmark.operators.cells import SAMPLE_PER_CELL, CellTree
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ordered import top_n_per_group
from hearthmark.operators.sampling import sample_approx
from hearthmark.sources.tables import create_small_df, shuffle_partition_count
from hearthmark.sources.workspace import materialize

# The upper bound caps the sample and the tree sent to every task. Beyond it, cells grow and tasks subdivide them.
FEWEST_CELLS, MOST_CELLS = 8, 1 << 15

# Per-task size limits: a cell slice, a region or its fetched points, and a lane of queries with their candidates.
POINTS_PER_SLICE = 1 << 20
POINTS_PER_REGION = 1 << 18
MAX_FETCHED_POINTS = 3 << 19
VISITS_PER_LANE = 4096
CANDIDATES_PER_LANE = 1 << 21
CANDIDATES_PER_BATCH = 1 << 18

# Estimated candidates per remote query, as a fraction of k. A block is fetched once its remote queries and their
# candidates would outnumber its points.
FOUND_SHARE = 0.1

# Points are stored and shuffled as compressed chunks, one chunk per row.
POINTS_PER_CHUNK = 8192
CODEC = "zstd"
CHUNK_SCHEMA = (
    "block BIGINT, size BIGINT, points BINARY, low ARRAY<DOUBLE>, high ARRAY<DOUBLE>"
)

LANE_KEYS = ("region", "lane")
RESULT_SCHEMA = "id BIGINT, neighbour_ids ARRAY<BIGINT>, distances ARRAY<DOUBLE>, labels ARRAY<DOUBLE>"


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (
        (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column)
        .flatten()
        .to_numpy()
    )
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _serialize_candidates(candidates: Finds) -> pa.Array:
    """Serialize each query's candidates into one binary value that Spark can shuffle without decoding."""
    byte_offsets = (candidates.offsets * NEIGHBOUR_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(candidates.found.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _serialize_points(points: pa.Table) -> pa.Table:
    """Serialize one block's points into ``CHUNK_SCHEMA`` rows, using a columnar layout for better compression."""
    chunks = []
    for start in range(0, len(points), POINTS_PER_CHUNK):
        chunk = points.slice(start, POINTS_PER_CHUNK)
        x = _to_matrix(chunk["vector"])
        data = b"".join(
            column.tobytes()
            for column in (chunk["id"].to_numpy(), chunk["label"].to_numpy(), x.T)
        )
        payload = {"size": len(chunk), "points": pa.compress(data, CODEC, asbytes=True)}
        chunks.append(
            {
                "block": chunk["block"][0].as_py(),
                **payload,
                "low": x.min(axis=0),
                "high": x.max(axis=0),
            }
        )
    return pa.Table.from_pylist(chunks)


def _deserialize_points(chunks: pa.Table, num_dims: int) -> dict[int, Points]:
    arrays_by_block = {}
    for block, size, compressed in zip(
        *(chunks[name].to_pylist() for name in ("block", "size", "points"))
    ):
        data = pa.decompress(compressed, 8 * size * (num_dims + 2), CODEC)
        arrays_by_block.setdefault(block, []).append(
            np.frombuffer(data, np.int64).reshape(-1, size)
        )

    def to_points(columns: np.ndarray) -> Points:
        return Points(
            columns[2:].T.copy().view(np.float64),
            columns[0].copy(),
            columns[1].copy().view(np.float64),
        )

    return {
        block: to_points(np.hstack(arrays_by_block.pop(block)))
        for block in list(arrays_by_block)
    }


@dataclass(frozen=True)
class _NeighbourSearcher:
    """Executor-side search logic. A block is one slice of one cell, and blocks are numbered by their cell's ``rank``.

    Each lane fetches up to ``most_fetched`` blocks, each needed by at least ``least_demand`` of its queries.
    """

    tree: CellTree
    rank: np.ndarray
    slices: int
    k: int
    slack: float
    least_demand: float
    most_fetched: int
    carried: Sequence[str]

    HOME_SCHEMA = """
        region BIGINT, lane BIGINT, id BIGINT, vector ARRAY<DOUBLE>, block BIGINT,
        radius DOUBLE, blocks ARRAY<BIGINT>, far_blocks ARRAY<BIGINT>"""
    AWAY_SCHEMA = "region BIGINT, lane BIGINT, id BIGINT, found BINARY"

    def _blocks(self, chunks: pa.Table) -> dict[int, Points]:
        return _deserialize_points(chunks, self.tree.low.shape[1])

    def _steps(self, queries: pa.Table) -> Iterator[tuple[int, pa.Table]]:
        batch_size = max(1, CANDIDATES_PER_BATCH // self.k)
        return (
            (start, queries.slice(start, batch_size))
            for start in range(0, len(queries), batch_size)
        )

    def _search(self, queries: pa.Table, blocks: dict[int, Points]) -> Finds:
        """Find each query's nearest points within its ``radius``, searching only its listed ``blocks``."""
        x = _to_matrix(queries["vector"])
        radius = queries["radius"].to_numpy()
        block_lists = queries["blocks"].combine_chunks()
        query_idx = np.arange(len(x)).repeat(block_lists.value_lengths().to_numpy())
        return search_candidate_cells(
            x, radius, query_idx, block_lists.flatten().to_numpy(), blocks, self.k
        )

    def at_home(self, queries: pa.Table, chunks: pa.Table) -> pa.Table:
        """Compute each query's radius from its own block, and split the blocks within it into fetched and remote."""
        queries, blocks = queries.sort_by("block"), self._blocks(chunks)
        x = _to_matrix(queries["vector"])
        local_block = queries["block"].to_numpy()
        radius = np.concatenate(
            [
                self._search(batch, blocks).radius(self.k)
                for _, batch in self._steps(queries)
            ]
        )

        row, cell = map(
            np.concatenate, zip(*self.tree.cells_within(x, radius / (1 + self.slack)))
        )
        row, block = (
            row.repeat(self.slices),
            (self.rank[cell, None] * self.slices + np.arange(self.slices)).ravel(),
        )
        is_other_block = block != local_block[row]
        row, block = np.append(np.arange(len(x)), row[is_other_block]), np.append(
            local_block, block[is_other_block]
        )
        order = np.argsort(row, kind="stable")
        row, block, query_counts = row[order], block[order], np.bincount(block)
        is_fetched = np.isin(
            block, np.argsort(-query_counts, kind="stable")[: self.most_fetched]
        )
        is_fetched &= query_counts[block] >= self.least_demand

        def to_block_lists(mask: np.ndarray) -> pa.Array:
            return pa.ListArray.from_arrays(run_offsets(row[mask], len(x)), block[mask])

        passthrough = {
            name: queries[name]
            for name in (*LANE_KEYS, "id", "vector", "block", *self.carried)
        }
        return pa.table(
            {
                **passthrough,
                "radius": radius,
                "blocks": to_block_lists(is_fetched),
                "far_blocks": to_block_lists(~is_fetched),
            }
        )

    def away(self, queries: pa.Table, chunks: pa.Table) -> pa.Table:
        """Run the remote queries routed to this region, dropping those with no candidates within their radius."""
        candidates = self._search(queries, self._blocks(chunks))
        origin_keys = {name: queries[f"home_{name}"] for name in LANE_KEYS}
        return pa.table(
            {
                **origin_keys,
                "id": queries["id"],
                "found": _serialize_candidates(candidates),
            }
        ).filter(candidates.counts() > 0)

    def finish(
        self, input_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Search a lane's fetched blocks, merge in the remote candidates and keep the k nearest per query."""
        batches_by_type = {"vector": [], "found": [], "points": []}
        for batch in input_batches:
            for column, batches in batches_by_type.items():
                batches.append(batch.filter(batch[column].is_valid()))
        blocks = self._blocks(pa.Table.from_batches(batches_by_type.pop("points")))
        queries = pa.Table.from_batches(batches_by_type.pop("vector")).sort_by("block")
        remote_results = pa.Table.from_batches(batches_by_type.pop("found"))
        remote_query_idx = pc.index_in(
            remote_results["id"], queries["id"].combine_chunks()
        ).to_numpy()
        for start, query_batch in self._steps(queries):
            in_batch = (start <= remote_query_idx) & (
                remote_query_idx < start + len(query_batch)
            )
            local = self._search(query_batch, blocks)
            remote = remote_results["found"].filter(in_batch)
            counts = np.append(
                local.counts(),
                pc.binary_length(remote).to_numpy() // NEIGHBOUR_DTYPE.itemsize,
            )
            query_idx = np.append(
                np.arange(len(query_batch)), remote_query_idx[in_batch] - start
            ).repeat(counts)
            candidates = np.concatenate(
                [
                    local.found,
                    np.frombuffer(b"".join(remote.to_pylist()), NEIGHBOUR_DTYPE),
                ]
            )
            candidates, offsets = Finds.nearest(
                query_idx, candidates, len(query_batch), self.k
            )
            list_arrays = (
                pa.ListArray.from_arrays(offsets, candidates[name])
                for name in ("id", "distance", "label")
            )
            columns = [
                query_batch["id"],
                *list_arrays,
                *(query_batch[name] for name in self.carried),
            ]
            yield from pa.table(
                columns, ["id", "neighbour_ids", "distances", "labels", *self.carried]
            ).to_batches()


def _build_cell_tree(
    points: DataFrame, num_points: int, points_per_cell: float
) -> CellTree:
    """Fit a tree on a sample so that each cell holds about ``points_per_cell`` of the ``num_points`` points."""
    sample_size = min(
        num_points, math.ceil(SAMPLE_PER_CELL * num_points / points_per_cell)
    )
    sample = (
        sample_approx(points, sample_size, num_points, "id")
        .select("vector")
        .toArrow()["vector"]
    )
    return CellTree.fit(_to_matrix(sample), points_per_cell * sample_size / num_points)


def _with_block_id(
    rows: DataFrame, tree: CellTree, rank: np.ndarray, num_slices: int
) -> DataFrame:
    @arrow_udf("bigint")
    def get_cell_rank(vectors: pa.Array) -> pa.Array:
        return pa.array(rank[tree.cell_of(_to_matrix(vectors))])

    return rows.withColumn(
        "block",
        get_cell_rank("vector") * num_slices + pmod(xxhash64("id"), lit(num_slices)),
    )


def _compute_bounding_boxes(
    chunks: DataFrame, tree: CellTree, num_slices: int, num_dims: int
) -> CellTree:
    bound_aggs = {"low": F.min, "high": F.max}
    corners = (
        array(*(agg(col(name)[axis]) for axis in range(num_dims)))
        for name, agg in bound_aggs.items()
    )
    ranks, low, high = (
        chunks.groupBy(expr(f"block DIV {num_slices}")).agg(*corners).toArrow().columns
    )
    return tree.with_boxes(
        tree.cells_in_order()[ranks.to_numpy()], _to_matrix(low), _to_matrix(high)
    )


def _search_regions(
    queries: DataFrame,
    chunks: DataFrame,
    queries_per_lane: float,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each region's queries with its points and apply ``search_fn``, salting by lane to keep groups small."""
    lane_counts = queries.groupBy("region").agg(
        ceil(count("*") / queries_per_lane).alias("lanes")
    )
    lane_lookup = LookupTable.of(lane_counts, ["region"])
    salted_queries = lane_lookup.join_to(queries, "inner").withColumn(
        "lane", pmod(F.hash("id"), col("lanes"))
    )
    replicated_chunks = lane_lookup.join_to(chunks, "inner").withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    num_partitions = shuffle_partition_count(queries.sparkSession)
    salted_queries, replicated_chunks = (
        df.drop("lanes").repartition(num_partitions, *LANE_KEYS).groupBy(*LANE_KEYS)
        for df in (salted_queries, replicated_chunks)
    )
    return salted_queries.cogroup(replicated_chunks).applyInArrow(
        lambda left, right: search_fn(left, right), schema
    )


def _route_remote_queries(
    planned_queries: DataFrame, blocks_per_region: int
) -> DataFrame:
    """Return one row per query and region, listing the ``blocks`` it needs there that its lane does not fetch."""
    regions = expr(
        f"explode(array_distinct(transform(far_blocks, far -> far DIV {blocks_per_region})))"
    )
    origin_keys = (col(name).alias(f"home_{name}") for name in LANE_KEYS)
    remote_queries = planned_queries.select(
        *origin_keys, "id", "vector", "radius", "far_blocks"
    ).withColumn("region", regions)
    region_blocks = expr(
        f"filter(far_blocks, far -> far DIV {blocks_per_region} = region)"
    )
    return remote_queries.withColumn("blocks", region_blocks).drop("far_blocks")


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    slack: float = 0.0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Find up to ``k`` nearest points for each query by Euclidean distance, breaking ties by lowest id.

    ``queries`` needs a unique ``id`` and a ``vector`` of finite doubles; ``points`` also needs a ``label``. The result
    has the query's ``id`` and the parallel arrays ``neighbour_ids``, ``distances`` and ``labels``, nearest first. It is
    empty if there are no points. A positive ``slack`` makes the search approximate: fewer cells are searched, and the
    i-th neighbour may be up to ``1 + slack`` times as far as the true one. The query columns named in ``carried`` are
    passed through to the result, which avoids a join.
    """
    passthrough_schema = "".join(
        f", `{name}` {dict(queries.dtypes)[name]}" for name in carried
    )
    base_cols = col("id").cast("bigint"), "vector"
    # Sort by hash first so that Spark rarely has to compare whole vectors.
    hashed_points = points.select(
        *base_cols, col("label").cast("double"), xxhash64("vector").alias("hash")
    )
    points = materialize(
        top_n_per_group(hashed_points, ["hash", "vector"], ["id"], k).drop(
            "hash", "place"
        )
    )
    num_points, num_dims = points.agg(count("*"), F.max(F.size("vector"))).first()
    if not num_points:
        return create_small_df(
            points.sparkSession, [], RESULT_SCHEMA + passthrough_schema
        )

    points_per_cell = max(
        min(POINTS_PER_CELL, num_points / FEWEST_CELLS), 8 * k, num_points / MOST_CELLS
    )
    tree = _build_cell_tree(points, num_points, points_per_cell)
    num_slices = math.ceil(points_per_cell / POINTS_PER_SLICE)
    cells = tree.cells_in_order()
    rank = np.zeros(len(tree.left), np.int64)
    rank[cells] = np.arange(len(cells))
    points_per_block = points_per_cell / num_slices
    blocks_per_region = max(
        1, int(min(POINTS_PER_REGION, num_points / FEWEST_CELLS) / points_per_block)
    )
    # A region's points are replicated to each of its lanes, so scale the lane size with the region size.
    queries_per_lane = VISITS_PER_LANE * math.ceil(
        blocks_per_region * points_per_cell / POINTS_PER_CELL
    )

    region = expr(f"block DIV {blocks_per_region}")
    chunks = (
        _with_block_id(points, tree, rank, num_slices)
        .groupBy("block")
        .applyInArrow(_serialize_points, CHUNK_SCHEMA)
    )
    chunks = materialize(chunks.withColumn("region", region))
    fetch_limits = points_per_block / (k * FOUND_SHARE + 1), max(
        1, int(MAX_FETCHED_POINTS / points_per_block)
    )
    searcher = _NeighbourSearcher(
        _compute_bounding_boxes(chunks, tree, num_slices, num_dims),
        rank,
        num_slices,
        k,
        slack,
        *fetch_limits,
        carried,
    )
    chunks = chunks.drop("low", "high")

    queries = materialize(
        _with_block_id(queries.select(*base_cols, *carried), tree, rank, num_slices)
    )
    queries = queries.withColumns(
        {"region": region, "blocks": array("block"), "radius": lit(math.inf)}
    )
    planned_queries = materialize(
        _search_regions(
            queries,
            chunks,
            queries_per_lane,
            searcher.at_home,
            searcher.HOME_SCHEMA + passthrough_schema,
        )
    )
    remote_queries = _route_remote_queries(planned_queries, blocks_per_region)
    remote_results = _search_regions(
        remote_queries,
        chunks,
        min(queries_per_lane, CANDIDATES_PER_LANE / k),
        searcher.away,
        searcher.AWAY_SCHEMA,
    )
    block_requests = planned_queries.select(
        struct(*LANE_KEYS).alias("lane"), explode("blocks").alias("block")
    )
    lanes_by_block = LookupTable.of(
        block_requests.groupBy("block").agg(collect_set("lane").alias("lanes")),
        ["block"],
    )
    fetched_chunks = lanes_by_block.join_to(chunks, "inner", skewed=False).select(
        inline("lanes"), "block", "size", "points"
    )
    lane_inputs = fetched_chunks.unionByName(remote_results, allowMissingColumns=True)
    lane_inputs = lane_inputs.unionByName(
        planned_queries.drop("far_blocks"), allowMissingColumns=True
    )

    def search_and_merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return searcher.finish(batches)

    lane_groups = lane_inputs.repartition(
        shuffle_partition_count(lane_inputs.sparkSession), *LANE_KEYS
    ).groupBy(*LANE_KEYS)
    return lane_groups.applyInArrow(
        search_and_merge, RESULT_SCHEMA + passthrough_schema
    )
