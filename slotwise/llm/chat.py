"""Encode conversations as token ids with a loss mask, assembled at the token level.

Roles and texts are encoded separately with special tokens disabled, and the marker ids are inserted between them.
Content can therefore never be encoded as a marker, and no token crosses a mask boundary. Marker strings in the content
are also escaped, so a conversation can be rendered as text and parsed back unambiguously.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from slotwise.llm.arrays import rows_of
from slotwise.llm.frames import null_to_empty, read_vocabulary_bytes

# Pre-tokenization pattern for the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTERS_PER_CHUNK = 2**16
_ROWS_PER_BATCH = 64
_SEQUENCE_METADATA_FIELDS = [
    ("conv_id", pa.int64()),
    ("section", pa.int64()),
    ("part", pa.int32()),
    ("is_whole", pa.bool_()),
]
_SEQUENCE_SCHEMA = pa.schema(
    [
        *_SEQUENCE_METADATA_FIELDS,
        ("input_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
    ]
)
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_DECODED_SCHEMA = pa.schema(
    [
        *_SEQUENCE_METADATA_FIELDS,
        ("turns", _TURNS_TYPE),
        ("loss_text", pa.string()),
        ("formatted", pa.string()),
    ]
)
_DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format: ``begin role_open ROLE role_close TEXT end``. Marker ids follow the last vocabulary id.

    The loss covers the texts of ``trained_roles``, and their end markers if ``train_on_end`` is set.
    """

    vocabulary: str = "byte_bpe_multi_50k.tiktoken"
    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    end: str = "</s>"
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self) -> None:
        if len(set(self.markers)) < 4 or any(
            len(marker) < 2 or "\\" in marker for marker in self.markers
        ):
            raise ValueError(
                "markers must differ, and have two characters or more and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str, str]:
        return self.begin, self.role_open, self.role_close, self.end


class ChatTokenizer:
    """Encodes and decodes turns, given a template and the contents of its rank file."""

    def __init__(self, template: ChatTemplate, rank_file: bytes) -> None:
        lines = (line.rpartition(b" ") for line in rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        self.template = template
        self.reserved = {
            marker: token_id
            for token_id, marker in enumerate(template.markers, max(ranks.values()) + 1)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in template.markers
        )
        self._needs_escape = re.compile("|".join([r"\\", *marker_patterns]))

    def escape(self, text: str) -> str:
        """Insert a backslash after each backslash and after the first character of each marker string."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[list[int], bool]]:
        """Encode a turn as segments of token ids, each flagged with whether it counts towards the loss."""
        begin, role_open, role_close, end = self.reserved.values()
        is_trained = role in self.template.trained_roles
        header = [begin, role_open, *self._content(role), role_close]
        return [
            (header, False),
            (self._content(text), is_trained),
            ([end], is_trained and self.template.train_on_end),
        ]

    def _content(self, text: str) -> list[int]:
        """Escape the text and encode it in chunks, since a very long word would overflow the tokenizer's stack."""
        escaped = self.escape(text)
        chunk_size = _CHARACTERS_PER_CHUNK
        chunks = (
            escaped[start : start + chunk_size]
            for start in range(0, len(escaped), chunk_size)
        )
        return list(chain.from_iterable(map(self.encoding.encode_ordinary, chunks)))

    @staticmethod
    def splice(
        segments: Sequence[tuple[list[int], bool]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the token ids and build the loss mask as a prefix sum of the deltas at segment boundaries."""
        ids, loss_flags = zip(*segments)
        offsets = np.cumsum([0, *map(len, ids)])
        mask_deltas = np.zeros(offsets[-1] + 1, np.int32)
        np.add.at(mask_deltas, offsets, np.diff([0, *loss_flags, 0]))
        return (
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def read(
        self, ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str, str]:
        """Decode a sequence into its turns, the text selected by the loss mask, and the full formatted text."""

        def decode_content(tokens: np.ndarray) -> str:
            return self.unescape(self.encoding.decode(tokens.tolist()))

        is_marker = ids >= self.reserved[self.template.begin]
        turns = [
            (
                decode_content(ids[role_open + 1 : role_close]),
                decode_content(ids[role_close + 1 : end]),
            )
            for _, role_open, role_close, end in np.flatnonzero(is_marker).reshape(
                -1, 4
            )
        ]
        return (
            turns,
            decode_content(ids[mask & ~is_marker]),
            self.encoding.decode(ids.tolist()),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    part_tokens: int = 2**16,
) -> DataFrame:
    """Encode ``conv_id, turn, role, text`` rows as ``conv_id``, ``section``, ``part``, ``input_ids`` and ``loss_mask``.

    A typical conversation produces one row, in section 0, with ``is_whole`` set. A very long one is partitioned into
    sections of ``section_turns`` turn numbers, and a new part begins after the turn that reaches ``part_tokens``.
    Ordering its rows by section and part reconstructs the conversation.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows produce duplicate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    rank_file = read_vocabulary_bytes(template.vocabulary)

    def split_into_parts(
        tokenizer: ChatTokenizer, rows: Iterable[tuple], is_whole: bool
    ) -> Iterator[tuple[list, bool]]:
        segments, token_count = [], 0
        for *_, role, text in rows:
            if role is None:
                is_whole = False
                continue
            if segments and token_count >= part_tokens:
                yield segments, False
                segments, token_count, is_whole = [], 0, False
            segments += (turn_segments := tokenizer.segments(role, text))
            token_count += sum(len(ids) for ids, _ in turn_segments)
        if segments:
            yield segments, is_whole

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = ChatTokenizer(template, rank_file)
        for (conv_id, section), rows in groupby(rows_of(batches), itemgetter(0, 1)):
            for part, (segments, is_whole) in enumerate(
                split_into_parts(tokenizer, rows, is_whole=section == 0)
            ):
                yield conv_id, section, part, is_whole, *tokenizer.splice(segments)

    # Null turn numbers sort last, so assign them to the last section.
    section = F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(2**63 - 1))
    sectioned_turns = turns.select(
        F.col("conv_id").cast("long"),
        section.alias("section"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    # A sentinel row with a null role in section 0 signals that the conversation has other sections.
    sentinels = (
        sectioned_turns.where(F.col("section") != 0)
        .select("conv_id")
        .distinct()
        .withColumn("section", F.lit(0))
    )
    partitioned = sectioned_turns.unionByName(
        sentinels, allowMissingColumns=True
    ).repartition("conv_id", "section")
    return _map_rows(
        partitioned.sortWithinPartitions(*sectioned_turns.columns),
        encode_partition,
        _SEQUENCE_SCHEMA,
    )


def decode_sequences(
    sequences: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode each row into ``turns``, ``loss_text`` and ``formatted`` using only its token ids and loss mask."""
    rank_file = read_vocabulary_bytes(template.vocabulary)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = ChatTokenizer(template, rank_file)
        for batch in batches:
            for *metadata, ids, mask in zip(*batch.columns):
                decoded = tokenizer.read(
                    ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                )
                yield *(value.as_py() for value in metadata), *decoded

    return _map_rows(
        sequences.select(*_SEQUENCE_SCHEMA.names), decode_partition, _DECODED_SCHEMA
    )


def compute_conversation_digests(decoded_sequences: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation, to validate ``decode_sequences`` against the source.

    An unsplit conversation is hashed before repartitioning, so its text is not shuffled. Hashing is sequential, so the
    parts of a split conversation are streamed through a single task, one at a time.
    """

    def digest_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    def digest_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows_of(batches), itemgetter(0)):
            turns_hasher = hashlib.sha256()
            loss_hasher = hashlib.sha256()
            totals = (0, 0, 0)
            for _, _, _, is_whole, transcript, loss, *counts in parts:
                turns_hasher.update(transcript)
                loss_hasher.update(loss)
                totals = tuple(map(add, totals, counts))
            if not is_whole:
                transcript = turns_hasher.digest()
                loss = loss_hasher.digest()
            n_turns, loss_chars, formatted_chars = totals
            yield conv_id, n_turns, transcript.hex(), loss_chars, loss.hex(), formatted_chars

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = decoded_sequences.select(
        *(name for name, _ in _SEQUENCE_METADATA_FIELDS),
        digest_if_whole(F.array_join(lines, "")).alias("transcript"),
        digest_if_whole(F.col("loss_text")).alias("loss"),
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    return _map_rows(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "section", "part"),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _map_rows(df: DataFrame, func, schema: pa.Schema) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields tuples instead of record batches."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))
