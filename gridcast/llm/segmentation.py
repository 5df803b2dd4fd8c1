"""N-best SentencePiece encoding and decoding of documents.

Text is split into *chunks* wherever no piece can span two adjacent bytes, roughly once per word. The
text's lattice is the concatenation of its chunk lattices, so the forward pass runs once per distinct
chunk. The n best paths can only deviate from the best path in the ``n - 1`` chunks with the smallest
score margins, so the backward search is restricted to those chunks and remains exact.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import documents, select_and_cast
from gridcast.llm.lattice import Lattice, Pieces
from gridcast.llm.tasks import Columns, map_partitions, map_texts


def encode_n_best(docs: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """Return the ``n`` best segmentations of each full text, or all of them if there are fewer.

    Returns ``doc_id``, ``rank`` (1-based), ``score`` (the sum of the model's piece scores), ``ids``
    and ``round_trip`` (whether the ids decode to the original text). Models with byte fallback
    always round-trip, since a leading space is added but no other normalization is applied. BPE
    scores are merge ranks, so the best path may differ from the result of applying the merges.

    Ties are broken deterministically for a given text. Null or empty text has one segmentation with
    no ids. Duplicate rows are encoded separately, and rows with a null ``doc_id`` are dropped. The
    model is loaded on the driver and broadcast to the executors.
    """
    if n < 1:
        raise ValueError("at least one segmentation must be asked for")
    broadcast_pieces = docs.sparkSession.sparkContext.broadcast(Pieces.load(model_file))
    schema = "doc_id long, rank int, score double, ids array<int>, round_trip boolean"
    return map_texts(
        documents(docs), lambda batch: _encode(batch, broadcast_pieces.value, n), schema
    )


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id``, ``rank`` and ``text``.

    Control ids, null ids, out-of-vocabulary ids and null lists decode to the empty string.
    Invalid UTF-8 bytes become the Unicode replacement character.
    """
    broadcast_pieces = encoded.sparkSession.sparkContext.broadcast(
        Pieces.load(model_file)
    )

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        text = _decode(batch["ids"], broadcast_pieces.value)
        return {"doc_id": batch["doc_id"], "rank": batch["rank"], "text": text}

    rows = select_and_cast(encoded, doc_id="long", rank="int", ids="array<int>")
    schema = "doc_id long, rank int, text binary"
    decoded = map_partitions(rows, lambda batches: map(decode_batch, batches), schema)
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _decode(id_lists: pa.Array, pieces: Pieces) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
    piece_bytes = pa.array([*pieces.spellings, b""], pa.large_binary())
    data, piece_offsets = arrays.unpack(
        piece_bytes.take(np.minimum(ids, len(pieces.spellings)))
    )
    n_ids = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    decoded = arrays.pack(data, piece_offsets[arrays.sizes_to_offsets(n_ids)])
    without_first_byte = pc.binary_replace_slice(decoded, 0, 1, "")
    return pc.if_else(pc.starts_with(decoded, " "), without_first_byte, decoded)


def _encode(batch: pa.RecordBatch, pieces: Pieces, n: int) -> Columns:
    data, bounds = arrays.unpack(batch["text"])
    is_nonempty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_nonempty], ord(" "))
    bounds = bounds + arrays.sizes_to_offsets(is_nonempty)
    is_split_point = np.ones(len(data) + 1, bool)
    is_split_point[1:-1] = ~pieces.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_split_point[bounds] = True
    split_points = np.flatnonzero(is_split_point)
    dict_encoded = arrays.pack(data, split_points).dictionary_encode()
    lattice = Lattice(pieces, dict_encoded.dictionary)
    chunks = dict_encoded.indices.to_numpy()

    best_ids, id_offsets = arrays.unpack(lattice.paths.take(chunks), np.int32)
    chunk_offsets = np.searchsorted(split_points, bounds)
    margins = lattice.margins[chunks]
    best_scores = arrays.row_sums(lattice.scores[chunks], chunk_offsets)
    rows, sequences = [], []
    for doc_index, (first, end) in enumerate(
        zip(chunk_offsets[:-1], chunk_offsets[1:])
    ):
        candidates = first + np.sort(
            np.argsort(margins[first:end], kind="stable")[: n - 1]
        )
        fixed_score = best_scores[doc_index] - lattice.scores[chunks[candidates]].sum()
        paths = (
            lattice.n_best(chunks[candidates].tolist(), n)
            if len(candidates)
            else [(0.0, [])]
        )
        fixed_spans = zip(
            id_offsets[[first, *(candidates + 1)]], id_offsets[[*candidates, end]]
        )
        fixed_ids = [best_ids[start:stop] for start, stop in fixed_spans]
        for rank, (score, path_ids) in enumerate(paths, 1):
            parts = [
                part for pair in zip(fixed_ids, path_ids) for part in pair
            ] + fixed_ids[-1:]
            sequences.append(np.concatenate(parts, dtype=np.int32))
            rows.append((doc_index, rank, fixed_score + score))

    doc_indices, ranks, scores = map(list, zip(*rows))
    ids = arrays.to_list_array(
        np.concatenate(sequences), arrays.sizes_to_offsets(list(map(len, sequences)))
    )
    original_texts = batch["text"].take(doc_indices).cast(pa.large_binary())
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "rank": ranks,
        "score": scores,
        "ids": ids,
        "round_trip": pc.equal(_decode(ids, pieces), original_texts),
    }
