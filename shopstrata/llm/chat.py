"""Format multimodal conversations as training text with loss masks and attachments."""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, floor, lit, struct
from sentencepiece import SentencePieceProcessor

from shopstrata.llm.chat_template import (
    PlaceholderExpansion,
    ChatRenderer,
    part_from,
    parse_turns,
    unescape,
)
from shopstrata.llm.columns import column
from shopstrata.llm.tasks import Batches, map_batches, broadcast_tokenizer

_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = (
    "section long, piece int, formatted string, n_turns long, n_tokens long, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<kind: string, uri: string, offset: long, n_tokens: long>>"
)
_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_tokens long, n_attachments long"
)


def to_text_parts(text: str | Column) -> Column:
    """Wrap plain text in a single-element array of content parts."""
    text_col = column(text) if isinstance(text, str) else text
    return array(struct(lit("text").alias("type"), text_col.alias("text")))


def format_chats(
    turns_df: DataFrame,
    parts: Column,
    model_file: str,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    section_turns: int = 128,
    piece_chars: int = 1 << 18,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
) -> DataFrame:
    """Apply the template defined in ``chat_template`` to a DataFrame with one row per turn.

    Each output row has ``conv_id``, ``section``, ``piece``, the ``formatted`` text, ``n_turns``,
    ``n_tokens`` after placeholder expansion, ``loss_spans`` and ``attachments``. Most conversations
    produce one row. Long ones are partitioned into sections by turn number, then split into pieces
    at turn boundaries. Concatenating their rows in (``section``, ``piece``) order, nulls last,
    reconstructs the full conversation.

    Turns are sorted by number, nulls last, with ties broken by role and content. Duplicate rows
    are preserved. Null roles, parts and texts are treated as empty, and null IDs are grouped into
    one conversation. Empty input produces no rows. Other columns are not read.

    Args:
        parts: An array of structs with a ``type`` (text, image, audio or document) and any of
            ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``.
        model_file: The SentencePiece model used to count text tokens.
    """
    tokenizer_bc = broadcast_tokenizer(turns_df.sparkSession, model_file)

    def render_pieces(batches: Batches) -> Iterator[tuple]:
        processor = SentencePieceProcessor(model_proto=tokenizer_bc.value)
        for key, rows in groupby(_rows(batches), itemgetter("conv_id", "section")):
            row, piece_index = next(rows), 0
            while row:
                renderer = ChatRenderer(
                    lambda text: len(processor.encode(text)), expansion
                )
                while row and (not renderer.turns or renderer.length < piece_chars):
                    renderer.add_turn(
                        row["role"], map(part_from, filter(None, row["parts"] or ()))
                    )
                    row = next(rows, None)
                yield *key, piece_index, renderer.text, renderer.turns, renderer.tokens, renderer.loss_spans, renderer.attachments
                piece_index += 1

    sorted_df = (
        turns_df.select(
            column(conv_id).alias("conv_id"),
            floor(column(turn) / section_turns).alias("section"),
            column(turn).alias("turn"),
            coalesce(column(role), lit("")).alias("role"),
            parts.alias("parts"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )
    return map_batches(
        sorted_df,
        lambda batches: _iter_column_batches(render_pieces(batches)),
        _schema_with_conv_id(sorted_df, _FORMATTED_SCHEMA),
    )


def compute_chat_checksums(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` and return one row of checksums per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text within the loss spans. SHA-256 is sequential, so
    pieces are hashed incrementally in order without buffering the whole conversation.
    """

    def compute_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            n_turns = loss_chars = formatted_chars = n_tokens = n_attachments = 0
            for row in rows:
                for role, text in parse_turns(row["formatted"]):
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in row["loss_spans"]:
                    text = unescape(row["formatted"][span["start"] : span["end"]])
                    loss_hash.update(text.encode())
                    loss_chars += len(text)
                formatted_chars += len(row["formatted"])
                n_tokens += row["n_tokens"]
                n_attachments += len(row["attachments"])
            totals = formatted_chars, n_tokens, n_attachments
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), *totals

    sort_keys = "conv_id", col("section").asc_nulls_last(), "piece"
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_df,
        lambda batches: _iter_column_batches(compute_digests(batches)),
        _schema_with_conv_id(sorted_df, _DIGEST_SCHEMA),
    )


def _schema_with_conv_id(df: DataFrame, schema: str) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {schema}"


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_column_batches(rows: Iterable[tuple]) -> Iterator[Sequence]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(values) for values in zip(*batch, strict=True)]
