"""Count SentencePiece BPE tokens using vectorized, rank-ordered merges.

Each task splits its texts into pre-tokens at boundaries that no vocabulary piece can span, and
stores the distinct pre-tokens as one ragged array of symbols. Each step merges the lowest-ranked
pair of every pre-token at once. The remaining symbols are counted without producing token ids.
"""

from __future__ import annotations

import heapq
import sys
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from skyreckon.functions.columns import require_columns
from skyreckon.llm import ragged
from skyreckon.llm.frames import add_columns_from_text

_SPACE_MARK = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# Each vectorized step is linear in the pre-token length, so longer pre-tokens use a heap instead.
_MAX_VECTORIZED_LENGTH = 512
# Texts whose token counts are sensitive to normalization, trimming, byte fallback and model type.
_PROBE_TEXTS = ("  Two  spaces\tand a\nline ", "ﬁ Ａ ① \U0001fae0", "unthinkably12345")


def count_tokens(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, excluding BOS and EOS tokens.

    ``model_file`` is read on the driver. It must be a BPE model with byte fallback and no
    normalization other than adding a leading space. Strings such as ``<s>`` are ordinary text.
    Null and empty texts count as 0, duplicate rows get the same counts, and empty input produces
    empty output.
    """
    require_columns(df, [text_col])
    merges = MergeTable.load(model_file)
    return add_columns_from_text(
        df, text_col, merges.count, "n_bytes long, n_tokens long", 4 << 20
    )


@dataclass
class MergeTable:
    """BPE merge rules that map each symbol pair to its merged symbol and rank.

    Symbols 1 to 4 represent out-of-vocabulary characters by their byte length. ``ranks`` and
    ``merged`` have one more entry than ``pairs``: a sentinel at index -1 for unknown pairs.
    """

    characters: dict[int, int]
    tokens_per_symbol: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    separable: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> MergeTable:
        model = SentencePieceProcessor(model_file=str(model_file))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        scores = {
            model.id_to_piece(index).replace(_SPACE_MARK, " "): model.get_score(index)
            for index in range(model.get_piece_size())
            if not any(is_reserved(index) for is_reserved in reserved_checks)
        }
        table = cls.of_pieces(scores)
        _, counts = replace(table).count(pa.array(_PROBE_TEXTS))
        if list(counts) != [len(model.encode(probe)) for probe in _PROBE_TEXTS]:
            raise ValueError(
                f"{model_file} is not a BPE model with byte fallback over raw text"
            )
        return table

    @classmethod
    def of_pieces(cls, scores: dict[str, float]) -> MergeTable:
        """Build a merge rule for each symbol pair that forms a piece. Higher scores merge first."""
        symbol_texts = sorted({*scores, *"".join(scores)})
        symbols = {text: index for index, text in enumerate(symbol_texts, 5)}
        token_counts = [
            *range(5),
            *(1 if s in scores else len(s.encode()) for s in symbol_texts),
        ]
        score_ranks = {
            score: rank for rank, score in enumerate(sorted({*scores.values()})[::-1])
        }
        merges = {
            symbols[piece[:pos]] << 32 | symbols[piece[pos:]]: piece
            for piece in scores
            for pos in range(1, len(piece))
            if piece[:pos] in symbols and piece[pos:] in symbols
        }
        return cls(
            characters={ord(s): symbol for s, symbol in symbols.items() if len(s) == 1},
            tokens_per_symbol=np.array(token_counts, np.int64),
            pairs=pd.Index(list(merges), dtype=np.int64),
            ranks=np.array(
                [*(score_ranks[scores[p]] for p in merges.values()), _NO_MERGE],
                np.int64,
            ),
            merged=np.array([*(symbols[p] for p in merges.values()), 0], np.int32),
            separable=ragged.build_separable_pair_table(
                piece.encode() for piece in scores
            ),
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        n_bytes = np.diff(ragged.from_arrow(texts)[1])
        data, offsets = ragged.from_arrow(pc.replace_substring(texts, _SPACE_MARK, " "))
        data = np.insert(data, offsets[:-1][n_bytes > 0], ord(" "))
        offsets = offsets + ragged.lengths_to_offsets(n_bytes > 0)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.separable[
            ragged.byte_pair_indices(data)
        ] & ragged.is_char_start(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens, pre_token_ids = ragged.dictionary_encode_segments(data, boundaries)
        counts = self._count_pre_tokens(pre_tokens)
        return n_bytes, ragged.row_sums(
            counts[pre_token_ids], np.searchsorted(boundaries, offsets)
        )

    @cached_property
    def _symbol_of(self) -> np.ndarray:
        """Code point to symbol lookup table, built in the task as it is large but easy to derive."""
        table = np.full(sys.maxunicode + 1, 4, np.int32)
        table[:0x10000], table[:0x800], table[:0x80] = 3, 2, 1
        table[list(self.characters)] = list(self.characters.values())
        return table

    def _count_pre_tokens(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = ragged.from_arrow(pre_tokens)
        symbols = self._symbol_of[ragged.decode_code_points(data)]
        lengths = ragged.row_sums(ragged.is_char_start(data), offsets)
        offsets = ragged.lengths_to_offsets(lengths)
        is_short = lengths <= _MAX_VECTORIZED_LENGTH

        counts = np.zeros(len(lengths), np.int64)
        counts[is_short] = self._merge_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] = self._merge_by_heap(symbols[offsets[row] : offsets[row + 1]])
        return counts

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def _merge_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Count tokens by repeatedly merging every sequence's leftmost lowest-ranked pair at once.

        Each sequence ends with the sentinel symbol 0, which never merges and counts as no tokens.
        """
        counts = np.zeros(len(lengths), np.int64)
        active_rows = np.arange(len(lengths))
        symbols = np.insert(symbols, np.cumsum(lengths), 0)
        lengths = lengths + 1
        pair_ids = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(active_rows):
            starts = ragged.lengths_to_offsets(lengths)[:-1]
            best_merges = np.minimum.reduceat(
                self.ranks[pair_ids] << 32 | np.arange(len(pair_ids)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            counts[active_rows[~can_merge]] = ragged.row_sums(
                self.tokens_per_symbol[symbols[~keep_mask]],
                ragged.lengths_to_offsets(lengths[~can_merge]),
            )

            pos = best_merges[can_merge] & 0xFFFFFFFF
            symbols[pos] = self.merged[pair_ids[pos]]
            pair_ids[pos - 1] = self._find_pairs(symbols[pos - 1], symbols[pos])
            pair_ids[pos] = self._find_pairs(symbols[pos], symbols[pos + 2])
            keep_mask[pos + 1] = False
            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            active_rows = active_rows[can_merge]
            lengths = lengths[can_merge] - 1
        return counts

    @cached_property
    def _merges(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist()))
        )

    def _merge_by_heap(self, sequence: np.ndarray) -> int:
        """Count one long sequence's tokens in ``O(n log n)``, merging as ``_merge_in_step`` does."""
        symbols = [0, *sequence.tolist(), 0]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge(pos: int) -> tuple[int, int]:
            return self._merges.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], (_NO_MERGE, 0)
            )

        heap = [get_merge(pos)[0] << 32 | pos for pos in range(len(symbols) - 1)]
        heapq.heapify(heap)
        while heap[0] >> 32 != _NO_MERGE:
            queued_rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            rank, merged = get_merge(pos)
            if rank == queued_rank:
                symbols[pos], symbols[next_pos[pos]] = merged, 0
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, get_merge(changed_pos)[0] << 32 | changed_pos)
        return int(self.tokens_per_symbol[symbols].sum())
