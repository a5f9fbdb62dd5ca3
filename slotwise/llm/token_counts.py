"""Exact token counts for every prefix of a text under a SentencePiece BPE model, using dynamic programming.

Truncating a text changes its last tokens, so the counts cannot be derived from a single encoding. However, a sequence
of pieces is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text (Berglund
and van der Merwe, "Formalizing BPE tokenization", 2023). So exactly one of the pieces that could end a prefix is
compatible with the last piece of the preceding text, and the prefix has one more token than that text.

The count table is delta-encoded as one byte per character. Truncation and token budget queries need only this table.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.frames import null_to_empty, read_vocabulary_bytes, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_FIRST_OF_SPACES = re.compile("(?<=[^ ]) ")
_UNSUPPORTED = (
    "the model must be BPE with byte fallback, split at spaces and leave text as it is"
)
_NO_STEP = 128
_STEM_LENGTH = 5
_REMEMBERED_ENTRIES = 800_000
_REMEMBERED_LENGTH = 32
# Runs of spaces, a ligature and a rare character detect models that normalise text or lack byte fallback.
_TRIAL_TEXT = " Sixty  quizzical\tjays,\n12 \N{LATIN SMALL LIGATURE FI}nches \N{GOTHIC LETTER AHSA} unbelievably  "


def with_token_counts(documents_df: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, and ``token_steps``, the encoded counts of all its prefixes.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null text has zero tokens.
    Rows are processed independently. Existing columns with these two names are replaced; all others pass through.
    """
    model_bytes = read_vocabulary_bytes(model)
    PrefixCounter(model_bytes).require_supported_model()

    @F.arrow_udf("n_tokens long, token_steps binary")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PrefixCounter(model_bytes)
        for texts in batches:
            steps = pa.array(
                (counter.steps(text.as_py()) for text in texts), pa.binary()
            )
            totals = pa.array(
                (decode_prefix_counts(encoded.as_py())[-1] for encoded in steps),
                pa.int64(),
            )
            yield pa.StructArray.from_arrays(
                [totals, steps], ["n_tokens", "token_steps"]
            )
        counter.forget()

    return with_struct_fields(documents_df, count_tokens(null_to_empty("text")))


def decode_prefix_counts(steps: bytes) -> np.ndarray:
    """Decode the count table into an array whose element ``i`` is the token count of the first ``i`` characters."""
    return np.cumulative_sum(
        np.frombuffer(steps, np.uint8).astype(np.int64) - _NO_STEP, include_initial=True
    )


def count_prefix_tokens(steps: str | Column, prefix_length: Column) -> Column:
    """Count tokens in the first ``prefix_length`` characters, capped at the text length. Null if either input is."""
    return _query_prefix_counts(
        lambda counts, length: counts[min(max(length, 0), len(counts) - 1)],
        steps,
        prefix_length,
    )


def get_max_prefix_length(steps: str | Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or null if either input is null."""
    return _query_prefix_counts(
        lambda counts, max_tokens: np.flatnonzero(counts <= max(max_tokens, 0))[-1],
        steps,
        budget,
    )


def truncate_to_token_budget(counted_df: DataFrame, budget: int) -> DataFrame:
    """Truncate ``with_token_counts`` output to the longest prefix within the budget, updating both token columns."""
    length = get_max_prefix_length("token_steps", F.lit(budget)).cast("int")
    truncated_df = counted_df.withColumns(
        {name: F.substring(name, 1, length) for name in ("text", "token_steps")}
    )
    return truncated_df.withColumn(
        "n_tokens", count_prefix_tokens("token_steps", F.octet_length("token_steps"))
    )


def _query_prefix_counts(
    query_fn: Callable[[np.ndarray, int], int], steps: str | Column, argument: Column
) -> Column:
    @F.arrow_udf("long")
    def run_query(tables: pa.Array, values: pa.Array) -> pa.Array:
        inputs = (
            (table.as_py(), value.as_py()) for table, value in zip(tables, values)
        )
        results = (
            None if None in pair else query_fn(decode_prefix_counts(pair[0]), pair[1])
            for pair in inputs
        )
        return pa.array(results, pa.int64())

    return run_query(steps, argument)


class _LazyCache(dict):
    """A dict that computes missing entries on demand and caches those with short keys."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute = compute

    def __missing__(self, key: str) -> object:
        value = self.compute(key)
        if len(key) <= _REMEMBERED_LENGTH:
            self[key] = value
        return value


class PrefixCounter:
    """Computes prefix token counts for one model by dynamic programming (DP).

    No piece has a space after a non-space character, so text is split before each run of spaces and the segments are
    processed independently. A segment's DP *row* has two bytes per character: the length of the last piece of the
    prefix ending there, and the token count delta. Word and stem rows are cached, so only a new word's ending is
    computed.
    """

    def __init__(self, model_bytes: bytes) -> None:
        self.tokenizer = tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=model_bytes
        )
        special_checks = (tokenizer.is_control, tokenizer.is_unknown, tokenizer.is_byte)
        regular_ids = (
            piece_id
            for piece_id in range(tokenizer.vocab_size())
            if not any(check(piece_id) for check in special_checks)
        )
        self.ids = {
            tokenizer.id_to_piece(piece_id).replace(_SPACE, " "): piece_id
            for piece_id in regular_ids
        }
        self.rows = _LazyCache(self._row)
        self.may_follow = _LazyCache(
            lambda prev_piece: _LazyCache(partial(self._may_follow, prev_piece))
        )
        self.remembered = 0
        self.line_tokens = len(tokenizer.encode("\n"))

    def require_supported_model(self) -> None:
        """Raise ``ValueError`` if the model would produce incorrect prefix counts."""
        is_separable = not any(
            "\n" in piece or " " in piece.lstrip(" ") for piece in self.ids
        )
        expected = [
            len(self.tokenizer.encode(_TRIAL_TEXT[:end]))
            for end in range(len(_TRIAL_TEXT) + 1)
        ]
        if (
            not is_separable
            or decode_prefix_counts(self.steps(_TRIAL_TEXT)).tolist() != expected
        ):
            raise ValueError(_UNSUPPORTED)

    def steps(self, text: str) -> bytes:
        """Return one byte per character: its token count delta, offset by 128."""
        if not text:
            return b""
        text = text.replace(_SPACE, " ")
        words = (
            _FIRST_OF_SPACES.split(text)
            if text[0] == " " or "  " in text
            else text.split(" ")
        )
        steps = b"".join(map(self.rows.__getitem__, words))[1::2]
        # The model prepends a space to the text. Add its delta to the first character's.
        return bytes([steps[0] + steps[1] - _NO_STEP]) + steps[2:]

    def forget(self) -> None:
        """Clear the caches."""
        self.remembered = 0
        self.rows.clear()
        self.may_follow.clear()

    def _row(self, word: str) -> bytes:
        """Compute the DP row of a word with one leading space by extending its stem's row.

        Only one piece can end a prefix, so the most likely candidates are tried first: the last piece extended by the
        new character, then that character alone.
        """
        self._make_room()
        ids, may_follow = self.ids, self.may_follow
        stem = word[:_STEM_LENGTH] if len(word) > _STEM_LENGTH else word[:-1]
        row = bytearray(self.rows[stem] if word else (1, _NO_STEP + 1))
        segment = " " + word
        prev_piece, last_piece = _get_last_piece_pair(
            segment, row, len(stem) + 1 - row[-2], len(stem) + 1
        )
        for char in word[len(stem) :]:
            if (extended := last_piece + char) in ids and may_follow[prev_piece][
                extended
            ]:
                last_piece, delta = extended, 0
            elif char not in ids:
                prev_piece = last_piece
                last_piece = char
                delta = len(char.encode())
            elif may_follow[last_piece][char]:
                prev_piece = last_piece
                last_piece = char
                delta = 1
            else:
                prev_piece, last_piece, delta = self._search(segment, row)
            row.append(len(last_piece))
            row.append(_NO_STEP + delta)
        return bytes(row)

    def _search(self, segment: str, row: bytearray) -> tuple[str, str, int]:
        """Find the next prefix's last two pieces and count delta when its new character shifts token boundaries."""
        end, delta = len(row) // 2 + 1, 1
        for start in reversed(range(end - 1)):
            delta -= row[2 * start + 1] - _NO_STEP
            if segment[start:end] in self.ids:
                prev_piece, last_piece = _get_last_piece_pair(segment, row, start, end)
                if self.may_follow[prev_piece][last_piece]:
                    return prev_piece, last_piece, delta
        raise ValueError(_UNSUPPORTED)

    def _may_follow(self, prev_piece: str, last_piece: str) -> bool:
        """Check whether two pieces are the encoding of their text. The first may be empty or an unknown character.

        A newline never merges, so prepending one isolates the text from the leading space that the model adds.
        """
        self._make_room()
        pieces = [piece for piece in (prev_piece, last_piece) if piece in self.ids]
        encoded = self.tokenizer.encode("\n" + "".join(pieces))[self.line_tokens :]
        return encoded == [self.ids[piece] for piece in pieces]

    def _make_room(self) -> None:
        """Count a new cache entry and clear the caches if the size limit is exceeded."""
        self.remembered += 1
        if self.remembered > _REMEMBERED_ENTRIES:
            self.forget()


def _get_last_piece_pair(
    segment: str, row: bytearray, start: int, end: int
) -> tuple[str, str]:
    """Return the last piece of the prefix ending at ``start``, and the text from ``start`` to ``end``."""
    return segment[start - row[2 * start - 2] : start] if start else "", segment[
        start:end
    ]
