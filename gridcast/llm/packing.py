"""Sequence packing with a grouping genetic algorithm (Falkenauer, 1996).

Pieces are hash-partitioned into *cells* of a fixed target size. Each cell is a sample of the corpus,
so it packs about as efficiently, and cells are solved in parallel. Each cell uses several *islands*:
populations that evolve in separate tasks and migrate their best packing to the next island between
epochs. A packing is an array of bin indices, one per piece, in descending order of piece length.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import select_and_cast
from gridcast.llm.shards import shard_number
from gridcast.llm.tasks import Columns, map_cogroups, map_groups
from gridcast.llm.workspace import materialize_result

_PIECE_COLUMNS = {"doc_id": "long", "piece": "int", "start": "long", "length": "long"}
_ISLANDS_SCHEMA = "cell long, island long, lengths binary, packings binary"


@dataclass(frozen=True)
class GeneticSearchSettings:
    """Search settings for each cell. An island stops early at the cell's lower bound on bins."""

    cell_size: int = 65_536
    islands: int = 3
    epochs: int = 3
    population: int = 4
    generations: int = 40
    injected_bins: int = 8
    dissolved_bins: int = 3
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    carry: tuple[str, ...] = (),
    search: GeneticSearchSettings = GeneticSearchSettings(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    The input needs ``doc_id``, a ``piece`` index, ``start``, a ``length`` from 1 to ``capacity``,
    and the passthrough columns named in ``carry``. Pieces are never split or dropped, and duplicate
    rows are placed separately. Ties on length are broken by the other columns, so the result is
    deterministic for the same rows and seed. Empty input returns no rows. Each task loads the
    passthrough columns of an entire cell, so use ``pack_token_ids`` for token ids.
    """
    passthrough_types = {
        name: pieces.dtypes[pieces.columns.index(name)][1] for name in carry
    }
    columns = _PIECE_COLUMNS | passthrough_types
    pieces = materialize_result(select_and_cast(pieces, **columns), "pieces")
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_cells = n_pieces // search.cell_size + 1
    cell = shard_number(n_cells, "doc_id", "piece")

    def initialize_islands(group: pa.Table) -> Columns:
        lengths = np.sort(group["length"].to_numpy())[::-1].astype(np.int32)
        return _serialize_islands(
            group, list(range(search.islands)), lengths, [[]] * search.islands
        )

    lengths_df = pieces.select(cell.alias("cell"), "length")
    islands = map_groups(lengths_df, ["cell"], initialize_islands, _ISLANDS_SCHEMA)
    for epoch in range(search.epochs):
        evolve = partial(_evolve_island, capacity=capacity, search=search, epoch=epoch)
        # Islands are small but CPU-heavy, so Spark would otherwise coalesce them into too few tasks.
        repartitioned = islands.repartition(n_cells * search.islands, "cell", "island")
        islands = map_groups(repartitioned, ["cell", "island"], evolve, _ISLANDS_SCHEMA)

    def assign_sequences(group: pa.Table, populations: pa.Table) -> Columns:
        tie_breakers = [(name, "ascending") for name in columns]
        group = group.sort_by([("length", "descending"), *tie_breakers])
        lengths, packings = _deserialize_island(populations)
        bins = min(packings, key=partial(_packing_cost, lengths))
        order = np.argsort(bins, kind="stable")
        offsets = arrays.sizes_to_offsets(lengths[order])[:-1]
        return {name: group[name].take(order) for name in columns} | {
            "sequence_id": (group["cell"][0].as_py() << 24)
            + bins[order].astype(np.int64),
            "offset": offsets - offsets[np.searchsorted(bins[order], bins[order])],
        }

    output_columns = columns | {"sequence_id": "long", "offset": "long"}
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in output_columns.items())
    return map_cogroups(
        pieces.withColumn("cell", cell), islands, ["cell"], assign_sequences, schema
    )


def pack_token_ids(
    pieces: DataFrame,
    capacity: int,
    search: GeneticSearchSettings = GeneticSearchSettings(),
) -> DataFrame:
    """Pack pieces with ``ids`` into sequences. The input is read twice, so materialize it first.

    The search uses a hash of the ids, which are joined back after placement. Duplicate rows and
    different texts with the same ``doc_id`` appear once per input row. Empty input returns no rows.
    """
    join_keys = ["doc_id", "piece", "ids_hash"]
    pieces = select_and_cast(pieces, **_PIECE_COLUMNS, ids="binary").withColumn(
        "ids_hash", F.xxhash64("ids")
    )
    placements = pack_pieces(pieces, capacity, ("ids_hash",), search)
    return assemble_sequences(
        placements.join(pieces.select(*join_keys, "ids").distinct(), join_keys)
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return concatenated ``ids`` per ``sequence_id``, with per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = placements.groupBy("sequence_id").agg(sorted_pieces)
    assembled = sequences.select(
        "sequence_id", concatenated_ids, "pieces.doc_id", "pieces.offset"
    )
    return assembled.toDF("sequence_id", "ids", "doc_ids", "offsets")


def _serialize_islands(
    group: pa.Table,
    islands: list[int],
    lengths: np.ndarray,
    populations: list[list[np.ndarray]],
) -> Columns:
    return {
        "cell": [group["cell"][0].as_py()] * len(islands),
        "island": islands,
        "lengths": [lengths.tobytes()] * len(islands),
        "packings": [
            np.array(packings, np.int32).tobytes() for packings in populations
        ],
    }


def _deserialize_island(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    lengths = np.frombuffer(rows["lengths"][0].as_py(), np.int32)
    packings = arrays.unpack(rows.sort_by("packings")["packings"], np.int32)[0]
    return lengths, list(packings.reshape(-1, len(lengths)))


def _evolve_island(
    rows: pa.Table, capacity: int, search: GeneticSearchSettings, epoch: int
) -> Columns:
    """Evolve an island's population and migrant, then copy the best packing to the next island."""
    cell = rows["cell"][0].as_py()
    island = rows["island"][0].as_py()
    rng = np.random.default_rng([search.seed, cell, island, epoch])
    lengths, packings = _deserialize_island(rows)
    min_bins = -(-int(lengths.sum()) // capacity)
    population = {_packing_cost(lengths, bins): bins for bins in packings}

    for individual in range(0 if packings else search.population):
        # Island 0 starts with plain best-fit decreasing, so the result is never worse than that.
        jitter = rng.normal(1, 0.03 * (individual + island), len(lengths))
        order = np.argsort(-lengths * jitter, kind="stable")
        bins = best_fit(np.full(len(lengths), -1), order, lengths, capacity)
        population[_packing_cost(lengths, bins)] = bins
    for _ in range(search.generations):
        costs = sorted(population)[: search.population]
        if costs[0][0] == min_bins:
            break
        receiver, donor = (
            population[costs[i]] for i in rng.permutation(len(costs))[[0, -1]]
        )
        child = crossover(receiver, donor, lengths, capacity, search, rng)
        population = {cost: population[cost] for cost in costs} | {
            _packing_cost(lengths, child): child
        }

    survivors = [population[cost] for cost in sorted(population)[: search.population]]
    target_islands = [island, (island + 1) % search.islands]
    return _serialize_islands(rows, target_islands, lengths, [survivors, survivors[:1]])


def _packing_cost(lengths: np.ndarray, bins: np.ndarray) -> tuple[int, float]:
    """Rank by fewest bins, then most uneven loads, since a nearly empty bin is easier to remove."""
    loads = np.bincount(bins, lengths)
    return len(loads), -float(loads @ loads)


def best_fit(
    bins: np.ndarray, unassigned: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Place each ``unassigned`` piece (bin -1), in order, in the fullest bin with enough space."""
    loads = np.bincount(bins[bins >= 0], lengths[bins >= 0]).astype(np.int64)
    partial_bins = np.flatnonzero((loads > 0) & (loads < capacity))
    open_bins = sorted(
        zip((capacity - loads[partial_bins]).tolist(), partial_bins.tolist())
    )
    n_bins, assignments = len(loads), []
    for length in lengths[unassigned].tolist():
        if (index := bisect_left(open_bins, (length,))) < len(open_bins):
            free_space, bin_id = open_bins.pop(index)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        assignments.append(bin_id)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    bins = bins.copy()
    bins[unassigned] = assignments
    return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]


def crossover(
    receiver: np.ndarray,
    donor: np.ndarray,
    lengths: np.ndarray,
    capacity: int,
    search: GeneticSearchSettings,
    rng: np.random.Generator,
) -> np.ndarray:
    """Create a child by injecting donor bins that are much fuller than their pieces' current bins.

    Receiver bins that would contain duplicates are removed, along with a few of the emptiest as a
    mutation. The displaced pieces are reinserted using best-fit decreasing.
    """
    receiver_loads = np.bincount(receiver, lengths)
    donor_loads = np.bincount(donor, lengths)
    gains = (
        np.bincount(donor, np.maximum(donor_loads[donor] - receiver_loads[receiver], 0))
        + 1
    )
    priority = (
        gains
        * (donor_loads >= np.median(donor_loads))
        * rng.exponential(size=len(gains))
    )
    is_injected = np.isin(
        donor, np.argsort(-priority)[: rng.integers(1, search.injected_bins + 1)]
    )
    waste = (capacity - receiver_loads) * rng.exponential(size=len(receiver_loads))
    removed_bins = np.append(
        receiver[is_injected], np.argsort(-waste)[: search.dissolved_bins]
    )
    child = np.where(np.isin(receiver, removed_bins), -1, receiver)
    child[is_injected] = len(receiver_loads) + donor[is_injected]
    return best_fit(child, np.flatnonzero(child < 0), lengths, capacity)
