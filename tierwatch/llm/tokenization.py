"""SentencePiece encoding and decoding that produces the same token ids as the ``sentencepiece`` library.

Each batch is split into segments at boundaries that no piece can span, which include word boundaries. Segments
repeat often, so each distinct segment is tokenized once (see ``lattice``) and its ids are reused for duplicates.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import with_arrow_columns, iter_chunk_slices, sanitize_text
from tierwatch.llm.lattice import UNKNOWN, Lattice
from tierwatch.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from tierwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Bytes of text per batch. Uncached segments are tokenized in smaller chunks and cached for later batches.
_BATCH_BYTES = 4 << 20
_LATTICE_BYTES = 64 << 10
_REMEMBERED_BYTES = 12 << 20
_UNKNOWN_TEXT = " ⁇ "


def _pack_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class Codec:
    """SentencePiece encoder and decoder for Arrow arrays. Lookup tables are built lazily on first use."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        split_chunks = [
            self._stretches(texts[chunk]) for chunk in iter_chunk_slices(texts)
        ]
        dict_encoded = pa.concat_arrays(
            [segments for segments, _ in split_chunks]
        ).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        cached_ids = Ragged.of_lists(self._known_ids)
        encoded = []
        for segments, text_offsets in split_chunks:
            ids = cached_ids.take(cache_indices[: len(segments)])
            cache_indices = cache_indices[len(segments) :]
            encoded.append(Ragged(ids.values, ids.offsets[text_offsets]).to_lists())
        return pa.concat_arrays(encoded)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = Ragged.of_lists(id_lists)
        in_range = (ids.values >= 0) & (ids.values < len(self._model.pieces))
        ids = Ragged(np.where(in_range, ids.values, self._unknown_id), ids.offsets)
        ids = ids.where(self._surfaces.lengths[ids.values] > 0)
        if self._model.adds_leading_space:
            ids.values[ids.offsets[:-1][ids.lengths > 0]] += len(self._model.pieces)
        surfaces = self._surfaces.take(ids.values)
        joined = Ragged(surfaces.values, surfaces.offsets[ids.offsets]).to_binary()
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _remember(self, segments: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct segment, tokenizing and caching any misses.

        Cached segments are looked up in the input, rather than the reverse, to keep the hash table small.
        """
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_hits = pc.index_in(self._known, segments)
        cache_indices = np.full(len(segments), -1, np.int32)
        cache_indices[cache_hits.drop_null().to_numpy()] = np.flatnonzero(
            cache_hits.is_valid()
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._match(misses[chunk].cast(pa.string()))
            for chunk in iter_chunk_slices(misses, _LATTICE_BYTES)
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return cache_indices

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize texts and split them into segments no piece spans. Return the segments and per-text offsets."""
        if self._model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), " {2,}", " ")
        if self._model.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        text = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = self._separable.take(_pack_byte_pairs(text.values))
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(text.values, boundaries).to_binary().cast(
            pa.binary()
        ), np.searchsorted(boundaries, text.offsets)

    def _match(self, segments: pa.Array) -> pa.Array:
        """Tokenize each segment. Out-of-vocabulary characters use byte fallback if available, else the unknown id."""
        data = Ragged.of_bytes(segments).values
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        boundaries = lengths_to_offsets(pc.utf8_length(segments).to_numpy())
        ids, starts = self._lattice.segment(code_points, boundaries[1:])
        is_unknown = ids == UNKNOWN
        counts = np.ones(len(ids), np.int64)
        if self._byte_ids.size:
            offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            counts[is_unknown] = np.diff(offsets)[starts[is_unknown]]
            ids = np.repeat(ids, counts)
            ids[ids == UNKNOWN] = self._byte_ids[
                data[concat_ranges(offsets[starts[is_unknown]], counts[is_unknown])]
            ]
        else:
            counts[1:][
                is_unknown[1:] & is_unknown[:-1] & ~np.isin(starts[1:], boundaries)
            ] = 0
            ids = np.repeat(np.where(is_unknown, self._unknown_id, ids), counts)
        return Ragged(
            ids.astype(np.int32),
            lengths_to_offsets(counts)[np.searchsorted(starts, boundaries)],
        ).to_lists()

    @cached_property
    def _lattice(self) -> Lattice:
        return Lattice(self._model)

    @cached_property
    def _unknown_id(self) -> int:
        return self._model.ids_of(PieceType.UNKNOWN)[0]

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array(
            sorted(
                self._model.ids_of(PieceType.BYTE), key=self._model.pieces.__getitem__
            ),
            np.int64,
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table indicating whether text can be split between each pair of bytes.

        Without byte fallback, consecutive unknown characters share one id, so the second byte must be a known character.
        """
        pieces = [
            self._model.pieces[piece_id].encode()
            for piece_id in self._model.ids_of(PieceType.NORMAL)
        ]
        is_valid_start = (np.arange(256) & 0xC0) != 0x80
        if not self._byte_ids.size:
            is_valid_start = np.isin(
                np.arange(256), [piece[0] for piece in pieces if len(piece) == 1]
            )
        separable = np.tile(is_valid_start, 256)
        separable[_pack_byte_pairs(np.frombuffer(b"\xff".join(pieces), np.uint8))] = (
            False
        )
        return separable

    @cached_property
    def _surfaces(self) -> Ragged:
        """Decoded bytes for every token id, followed by the variants used at the start of a text."""
        special = {PieceType.CONTROL: b"", PieceType.UNKNOWN: _UNKNOWN_TEXT.encode()}
        regular, leading = [], []
        for piece, kind in zip(self._model.pieces, self._model.kinds):
            regular.append(
                bytes.fromhex(piece[3:5])
                if kind == PieceType.BYTE
                else special.get(kind, piece.encode())
            )
            leading.append(
                regular[-1].removeprefix(b" ")
                if kind == PieceType.NORMAL
                else regular[-1]
            )
        return Ragged.of_bytes(pa.array(regular + leading))


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    check_round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text and add ``token_ids`` and ``n_tokens``, without BOS or EOS tokens.

    Null or empty texts produce no ids, and duplicate rows get identical ids. With ``check_round_trip``, the ids are
    decoded in the same pass and ``round_trips`` indicates whether the result equals the input. With byte fallback it
    does, unless the text contains U+2581, which SentencePiece treats as a space, or the model collapses spaces.
    """
    codec = Codec(model)

    def encode_batch(texts: pa.Array) -> list:
        ids = codec.encode(texts)
        columns = [ids, pc.list_value_length(ids)]
        if check_round_trip:
            columns.append(
                pa.concat_arrays(
                    [
                        pc.equal(codec.decode(ids[chunk]), texts[chunk])
                        for chunk in iter_chunk_slices(texts)
                    ]
                )
            )
        return columns

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trips boolean" if check_round_trip else ""
    )
    return with_arrow_columns(
        docs, sanitize_text(text_col), encode_batch, schema, _BATCH_BYTES
    )


def decode(rows: DataFrame, model: PieceModel, ids_col: str = "token_ids") -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column.

    Null or empty arrays decode to an empty string. Control tokens are skipped, null or unknown ids decode to
    `` ⁇ ``, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = Codec(model)
    ids = F.transform(
        F.coalesce(ids_col, F.array()),
        lambda token_id: F.coalesce(token_id.try_cast("int"), F.lit(-1)),
    )
    return with_arrow_columns(
        rows, ids, lambda id_lists: [codec.decode(id_lists)], "decoded string"
    )
