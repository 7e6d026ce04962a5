"""Byte-level BPE encoding and decoding using the merge ranks of a given vocabulary."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelframe.llm import pretokenizer, ragged
from pixelframe.llm.texts import map_chunks, map_texts
from pixelframe.runtime import broadcast_model
from pixelframe.sources.folders import Folder

CACHE_PIECES = 400_000
# Pieces up to this length are merged in vectorised batches and cached.
SHORT_PIECE_BYTES = 32

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens indexed by rank, with a bounded cache of encoded pieces stored as packed int32 token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        self.pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int32)
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = pretokenizer.split(texts)
        pieces = pieces.dictionary_encode()
        encoded = pa.array(
            self._merged(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        data, byte_offsets = ragged.from_binary(encoded.take(pieces.indices))
        return ragged.to_lists(data.view(np.int32), byte_offsets[offsets] // 4)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        data, byte_offsets, offsets = self._spelled(ids)
        return ragged.to_binary(data, byte_offsets[offsets])

    def token_starts(self, ids: pa.ListArray) -> pa.ListArray:
        _, byte_offsets, offsets = self._spelled(ids)
        starts = (
            byte_offsets[:-1]
            - byte_offsets[offsets][ragged.offsets_to_parent_indices(offsets)]
        )
        return ragged.to_lists(starts.astype(np.int32), offsets)

    def _spelled(self, ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token bytes, the byte offsets of each token and the token offsets of each list."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        indices = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, byte_offsets = ragged.from_binary(
            self.tokens.take(indices).fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return (
            data,
            byte_offsets,
            ragged.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        if len(self.cache) > CACHE_PIECES:
            self.cache.clear()
        pieces_by_length: dict[int, list[bytes]] = {}
        for piece in set(pieces).difference(self.cache):
            if piece in self.ranks:
                self.cache[piece] = np.int32(self.ranks[piece]).tobytes()
            elif len(piece) <= SHORT_PIECE_BYTES:
                pieces_by_length.setdefault(len(piece), []).append(piece)
        self._merge_short(pieces_by_length)
        return [self.cache.get(piece) or self._merge_long(piece) for piece in pieces]

    def _merge_short(self, pieces_by_length: dict[int, list[bytes]]) -> None:
        """Encode and cache short pieces. Those with equal token counts form a matrix that loses a column per merge."""
        max_length = max(pieces_by_length, default=0)
        pieces = np.zeros(0, object)
        ids = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 1, -1):
            new_pieces = pieces_by_length.get(width, [])
            pieces = np.append(pieces, np.array(new_pieces, object))
            ids = np.vstack(
                [
                    ids,
                    self.byte_ids[
                        np.frombuffer(b"".join(new_pieces), np.uint8)
                    ].reshape(-1, width),
                ]
            )
            pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            ranks = self.pair_ranks[self.pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            rows = np.arange(len(ids))
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[rows, merge_positions]
            is_done = min_ranks == _NO_MERGE
            self.cache.update(
                zip(
                    pieces[is_done].tolist(),
                    ids[is_done].view(f"V{4 * width}").ravel().tolist(),
                )
            )
            ids[rows, merge_positions] = min_ranks
            keep_mask = (np.arange(width) != merge_positions[:, None] + 1) & ~is_done[
                :, None
            ]
            pieces = pieces[~is_done]
            ids = ids[keep_mask].reshape(-1, width - 1)

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece using a min-heap of adjacent pairs, so that even very long pieces take O(n log n) time."""
        ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(piece):
                if (rank := self.ranks.get(piece[start : ends[middle]])) is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(piece)):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return np.array(
            [self.ranks[piece[start:end]] for start, end in enumerate(ends) if end],
            np.int32,
        ).tobytes()


class Tokenizer:
    """Column functions for BPE encoding and decoding. Rows are independent, so duplicates and other columns are safe."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._vocabulary = broadcast_model(Vocabulary(ranks))

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> Tokenizer:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        folder, filename = Folder.holding(path)
        entries = (
            line.split() for line in folder.read(filename).splitlines() if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text gives an empty array; special tokens are treated as plain text."""
        vocabulary = self._vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        return map_texts(encode, "array<int>", text)

    def encode_with_offsets(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their starting UTF-8 byte ``offsets`` in the text."""
        vocabulary = self._vocabulary

        def encode_with_offsets(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return ragged.to_structs(
                ids=ids, offsets=vocabulary.value.token_starts(ids)
            )

        return map_texts(
            encode_with_offsets, "struct<ids array<int>, offsets array<int>>", text
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        vocabulary = self._vocabulary

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return ragged.to_structs(ids=ids, decoded=vocabulary.value.decode(ids))

        return map_texts(round_trip, "struct<ids array<int>, decoded binary>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. A null array gives empty bytes; a null or unknown id gives U+FFFD."""
        vocabulary = self._vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return map_chunks(decode, "binary", F.col(ids) if isinstance(ids, str) else ids)
