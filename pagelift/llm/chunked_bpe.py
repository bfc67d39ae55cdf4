"""BPE encoding with chunk-level deduplication, so text repeated across the corpus is encoded once.

Texts are split into content-defined chunks, which are counted by digest. Each chunk that occurs at least twice is
encoded once, and its token ids are joined to every occurrence. Each document then encodes only the gaps between its
shared chunks and re-encodes the chunk boundaries. A text is shuffled only if it has a shared chunk and the shared token
ids are too large to broadcast.
"""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, sort_array, struct

from pagelift.llm.batches import (
    SLICE_SIZE,
    ddl_to_arrow_schema,
    to_list_array,
    to_string_array,
    flat_bytes,
    iter_text_chunks,
    lengths,
    start_offsets,
    with_arrow_columns,
)
from pagelift.llm.chunks import split_into_chunks, reencode_boundaries
from pagelift.llm.documents import (
    DOCUMENT_KEY,
    key_columns,
    pack_documents,
    text_or_empty,
)
from pagelift.llm.sparse_join import attach_sparse
from pagelift.llm.word_bpe import WordBpe
from pagelift.operators.joins import salted_shuffle_join
from pagelift.storage import releasing_shuffles, stage

#: Mean distance between candidate chunk boundaries.
CHUNK_BYTES = 512
#: Longer texts are processed in sections of about this size. Sections end at whitespace, which no token spans.
SECTION_BYTES = 2 * SLICE_SIZE
# Larger slices have a higher share of duplicate words, which need no extra encoding.
_SLICE_SIZE = 4 * SLICE_SIZE


def encode(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add ``token_ids``, matching the ``tokenizers`` library's encoding of ``text`` without adding special tokens.

    A special token's string in the text encodes to that token. Null and empty texts produce no ids, and texts and words
    are never truncated. Duplicate rows are each encoded, and ``doc_id`` may be null or duplicated. An existing
    ``token_ids`` column is replaced, all other columns pass through, and empty input returns no rows. ``chunk_bytes``
    affects how much is reused, never the result.
    """
    return _with_encoded_columns(
        docs,
        WordBpe(tokenizer_path),
        chunk_bytes,
        "token_ids array<int>",
        lambda ids: [ids],
    )


def decode(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, matching the ``tokenizers`` library's decoding of ``token_ids`` with special tokens kept.

    Tokens appear as written in the tokenizer file, separated by spaces. Unknown and null ids are skipped, and a null
    list decodes to null. Does not shuffle.
    """
    model = WordBpe(tokenizer_path)
    return with_arrow_columns(
        rows, [col("token_ids")], "decoded string", lambda ids: [model.decode(ids)]
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass, adding ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, the format that training jobs load.
    """
    model = WordBpe(tokenizer_path)

    def pack_and_decode(ids: pa.ListArray) -> list:
        return [_pack_ids(ids, np.dtype("<u4")), model.decode(ids)]

    return _with_encoded_columns(
        docs, model, chunk_bytes, "packed_ids binary, decoded string", pack_and_decode
    )


def find_shared_chunks(
    docs: DataFrame, model: WordBpe, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return the key and a sorted ``reused`` array (``start``, ``size``, ``ids``) per document with shared chunks.

    To limit skew from very common chunks, counts are partially aggregated before the shuffle and the join is salted.
    """

    def locate_chunks(batch: pa.Array) -> list:
        return [
            _map_sections(
                model,
                batch,
                lambda normalized, _, before: _hash_chunks(
                    normalized, before, chunk_bytes
                ),
            )
        ]

    def encode_chunks(batch: pa.Array, wanted: pa.ListArray) -> list:
        return [_map_sections_with_chunks(_encode_chunks, model, batch, wanted)]

    texts = docs.select(*key_columns(), text_or_empty().alias("text"))
    chunked = with_arrow_columns(
        texts,
        [col("text")],
        "chunks array<struct<digest binary, start int, size int>>",
        locate_chunks,
    )
    occurrences = stage(chunked.select(*DOCUMENT_KEY, inline("chunks")))

    digest_counts = occurrences.groupBy("digest").agg(
        count("*").alias("uses"),
        F.min(struct(*DOCUMENT_KEY, "start", "size")).alias("at"),
    )
    canonical_chunks = digest_counts.where("uses > 1").select("at.*", "digest")
    source_texts = attach_sparse(
        texts, _group_by_document(canonical_chunks, "digest", "wanted"), DOCUMENT_KEY
    )
    encoded = with_arrow_columns(
        source_texts,
        [col("text"), col("wanted")],
        "ids array<binary>",
        encode_chunks,
        _SLICE_SIZE,
    )
    ids_by_digest = encoded.selectExpr(
        "inline(arrays_zip(wanted.digest, ids)) AS (digest, ids)"
    )
    return _group_by_document(
        salted_shuffle_join(occurrences, ids_by_digest, ["digest"]), "ids", "reused"
    )


def encode_around(
    model: WordBpe, texts: pa.Array, reused: pa.ListArray
) -> pa.ListArray:
    """Return the token ids of normalized texts, encoding only the gaps and boundaries between ``reused`` chunks."""
    segments = _split_at_chunk_boundaries(texts, reused)
    chunk_ids = reused.flatten().field("ids")
    id_dtype = _token_id_dtype(model)
    reused_ids = to_list_array(
        flat_bytes(chunk_ids).view(id_dtype).astype(np.int32),
        lengths(chunk_ids) // id_dtype.itemsize,
    )
    gap_ids = model.encode(segments.take(np.arange(0, len(segments), 2)))
    indices = np.arange(len(segments))
    ids_by_segment = pa.concat_arrays([gap_ids, reused_ids]).take(
        indices // 2 + indices % 2 * len(gap_ids)
    )

    data = flat_bytes(texts)
    ids = ids_by_segment.values.to_numpy()
    if len(reused_ids):
        ids = reencode_boundaries(
            model, data, ids, ids_by_segment.offsets.to_numpy()[1:-1]
        )
    # Each text ends in a space, so no token spans two texts. Split the ids by each text's count of non-space bytes.
    text_ends = np.cumsum(lengths(texts))
    text_ends -= np.searchsorted(np.flatnonzero(data == ord(" ")), text_ends)
    return to_list_array(
        ids,
        np.diff(
            np.searchsorted(np.cumsum(model.token_bytes[ids]), text_ends, "right"),
            prepend=0,
        ),
    )


def _with_encoded_columns(
    docs: DataFrame,
    model: WordBpe,
    chunk_bytes: int,
    schema: str,
    build_columns: Callable[[pa.ListArray], list],
) -> DataFrame:
    """Encode the documents and add the ``schema`` columns that ``build_columns`` derives from the token ids."""

    def encode_batch(batch: pa.Array, reused: pa.ListArray) -> list:
        return build_columns(
            _map_sections_with_chunks(encode_around, model, batch, reused)
        )

    output_columns = ddl_to_arrow_schema(schema).names
    with releasing_shuffles(docs.sparkSession):
        rows = attach_sparse(
            pack_documents(docs, *output_columns),
            find_shared_chunks(docs, model, chunk_bytes),
            DOCUMENT_KEY,
            "left",
        )
    inputs = [text_or_empty("document.text"), col("reused")]
    return with_arrow_columns(rows, inputs, schema, encode_batch, _SLICE_SIZE).select(
        "document.*", *output_columns
    )


def _map_sections(
    model: WordBpe,
    texts: pa.Array,
    func: Callable[[pa.Array, slice, int], pa.ListArray],
) -> pa.ListArray:
    """Apply ``func`` to the sections of each text and concatenate the resulting lists per text.

    ``func`` receives the normalized sections, their row slice, and the section's byte offset in its normalized text.
    """
    byte_offsets, list_sizes = np.zeros((2, len(texts)), np.int64)
    values = []
    for rows, sections in iter_text_chunks(texts, SECTION_BYTES):
        normalized = model.normalize(sections)
        results = func(normalized, rows, byte_offsets[rows.start])
        values.append(results.flatten())
        list_sizes[rows] += lengths(results)
        byte_offsets[rows] += lengths(normalized)
    return to_list_array(pa.concat_arrays(values), list_sizes)


def _map_sections_with_chunks(
    func: Callable, model: WordBpe, texts: pa.Array, chunks: pa.ListArray
) -> pa.ListArray:
    """Apply ``func(model, sections, chunks)`` via :func:`_map_sections`, with section-relative ``start`` offsets."""

    def process_sections(
        normalized: pa.Array, rows: slice, before: int
    ) -> pa.ListArray:
        flat_chunks = chunks[rows].flatten()
        section_indices = np.repeat(np.arange(len(normalized)), lengths(chunks[rows]))
        fields = {
            field.name: flat_chunks.field(field.name) for field in flat_chunks.type
        }
        starts = fields["start"] = fields["start"].to_numpy() - before
        in_section = (starts >= 0) & (starts < lengths(normalized)[section_indices])
        section_chunks = pa.StructArray.from_arrays(
            list(fields.values()), list(fields)
        ).filter(in_section)
        return func(
            model,
            normalized,
            to_list_array(
                section_chunks,
                np.bincount(section_indices[in_section], minlength=len(normalized)),
            ),
        )

    return _map_sections(model, texts, process_sections)


def _hash_chunks(texts: pa.Array, before: int, chunk_bytes: int) -> pa.ListArray:
    """Chunk normalized texts and return each chunk's ``digest``, ``start`` (offset by ``before``) and ``size``."""
    chunks = split_into_chunks(texts, chunk_bytes)
    data = memoryview(flat_bytes(texts))
    starts = start_offsets(lengths(texts))[chunks.rows] + chunks.starts
    spans = map(slice, starts.tolist(), (starts + chunks.sizes).tolist())
    digests = pa.array(
        [blake2b(data[span], digest_size=16).digest() for span in spans], pa.binary()
    )
    fields = [
        digests,
        (before + chunks.starts).astype(np.int32),
        chunks.sizes.astype(np.int32),
    ]
    flat_chunks = pa.StructArray.from_arrays(fields, ["digest", "start", "size"])
    return to_list_array(flat_chunks, np.bincount(chunks.rows, minlength=len(texts)))


def _encode_chunks(
    model: WordBpe, texts: pa.Array, wanted: pa.ListArray
) -> pa.ListArray:
    segments = _split_at_chunk_boundaries(texts, wanted)
    ids = model.encode(segments.take(np.arange(1, len(segments), 2)))
    return to_list_array(_pack_ids(ids, _token_id_dtype(model)), lengths(wanted))


def _group_by_document(chunks: DataFrame, field: str, name: str) -> DataFrame:
    return chunks.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "size", field))).alias(name)
    )


def _split_at_chunk_boundaries(texts: pa.Array, chunks: pa.ListArray) -> pa.Array:
    """Concatenate the texts and split at chunk boundaries, so that the odd-indexed segments are the chunks."""
    data = flat_bytes(texts)
    flat_chunks = chunks.flatten()
    starts = (
        np.repeat(start_offsets(lengths(texts)), lengths(chunks))
        + flat_chunks.field("start").to_numpy()
    )
    boundaries = np.column_stack(
        [starts, starts + flat_chunks.field("size").to_numpy()]
    ).ravel()
    return to_string_array(data, np.diff(boundaries, prepend=0, append=len(data)))


def _token_id_dtype(model: WordBpe) -> np.dtype:
    return np.min_scalar_type(len(model.tokens)).newbyteorder("<")


def _pack_ids(id_lists: pa.ListArray, kind: np.dtype) -> pa.Array:
    return pa.array(
        [ids.astype(kind).tobytes() for ids in id_lists.to_numpy(zero_copy_only=False)],
        pa.binary(),
    )
