"""SentencePiece N-best encoding and decoding, without a shuffle.

With a unigram model the paths match SentencePiece's own, except that each unknown character remains
a separate piece. With a BPE model, paths are scored with probabilities derived from piece ranks, so
they may differ from greedy merging; each is still a valid encoding.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    concat,
    inline,
    reverse,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from shopstrata.llm.columns import column, exclude_columns
from shopstrata.llm.piece_lattice import Lattices
from shopstrata.llm.piece_model import NO_PIECE, piece_model
from shopstrata.llm.ragged import lists, lengths_to_offsets, split_by_budget
from shopstrata.llm.tasks import (
    Batches,
    compute_columns,
    map_batches,
    broadcast_tokenizer,
)

_SLICE_BYTES = 3 << 20
_SLICE_IDS = 1 << 20
_EDIT_TYPE = "struct<start: int, length: int, ids: array<int>>"
_RESULT_SCHEMA = (
    "ids array<int>, score double, lossless boolean, "
    f"runners_up array<struct<score: double, edits: array<{_EDIT_TYPE}>>>"
)


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    n_best: int = 4,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the N-best segmentations of its full text.

    ``ids`` and ``score`` are the best path and its log probability. ``runners_up`` holds up to
    ``n_best - 1`` further paths, best first. They differ in only a few pieces, so they are stored
    as edits of ``ids``; ``explode_segmentations`` expands them. ``lossless`` indicates whether
    ``ids`` decode back to the text, which fails only where the model's normalization changes it.

    A null or empty text has one segmentation, with no ids and score 0. Tie-breaking depends only on
    the text, so duplicate rows get identical results. Result columns overwrite ``keep`` columns of
    the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model_broadcast = broadcast_tokenizer(docs.sparkSession, model_file)

    def encode(values: pa.Array) -> Sequence:
        model = piece_model(model_broadcast.value)
        texts = values.fill_null("").to_pylist()
        lattices = Lattices(texts, model)
        decoded = model.decode(lattices.ids, lattices.offsets)
        return (
            lists(lattices.offsets, lattices.ids),
            lattices.scores,
            [
                original == restored
                for original, restored in zip(texts, decoded, strict=True)
            ],
            [lattices.runners_up(index, n_best - 1) for index in range(len(texts))],
        )

    return compute_columns(docs, text, keep, encode, _RESULT_SCHEMA, _SLICE_BYTES)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output to a row per path, with ``rank``, ``score`` and ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_path(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("ids"), apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("ids"))

    def add_rank(path: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("rank"), *(path[n].alias(n) for n in ("score", "ids"))
        )

    paths = array_prepend(transform("runners_up", expand_path), struct("score", "ids"))
    passthrough_cols = exclude_columns(
        encoded.columns, ["rank", "score", "ids", "runners_up"]
    )
    return encoded.select(
        *map(column, passthrough_cols), inline(transform(paths, add_rank))
    )


def decode_pieces(
    encoded: DataFrame,
    model_file: str,
    ids: str = "ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``text`` decoded from its ids.

    Null arrays, empty arrays and control pieces decode to an empty string, null and out-of-range
    ids to the unknown marker, and byte pieces that are not valid UTF-8 to U+FFFD.
    """
    model_broadcast = broadcast_tokenizer(encoded.sparkSession, model_file)
    keep = exclude_columns(keep, ["text"])
    input_df = encoded.select(*map(column, dict.fromkeys([*keep, ids])))

    def decode(batches: Batches) -> Iterator[Sequence]:
        model = piece_model(model_broadcast.value)
        for batch in batches:
            lengths = pc.list_value_length(batch[ids]).fill_null(0).to_numpy()
            for chunk in split_by_budget(lengths, _SLICE_IDS):
                flat_ids = np.asarray(
                    pc.list_flatten(batch[chunk][ids]).fill_null(NO_PIECE)
                )
                yield *batch[chunk].columns[: len(keep)], model.decode(
                    flat_ids, lengths_to_offsets(lengths[chunk])
                )

    schema = StructType(input_df.schema.fields[: len(keep)]).add("text", "string")
    return map_batches(input_df, decode, schema)
