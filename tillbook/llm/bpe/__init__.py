"""Byte-level BPE encoding and decoding with a compiled lexicon.

`compile_tokenizer` counts the words in a corpus and compiles the most frequent ones, with their token ids, into a
finite-state transducer. It is stored in a single file that each executor fetches once and its workers memory-map.
Words missing from the lexicon fall back to exact BPE merging, so the corpus affects speed but never the token ids.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    split_by_weight,
    to_list_array,
)
from tillbook.llm.bpe.lexicon import Lexicon, compile_lexicon
from tillbook.llm.bpe.splitting import split_words
from tillbook.llm.bpe.vocabulary import Tokens, Vocabulary, parse_tokenizer
from tillbook.llm.documents import (
    SLICE_BYTES,
    map_texts,
    configure_arrow_batch_size,
    sanitize_text,
    iter_text_slices,
)
from tillbook.storage import (
    create_file,
    join_path,
    qualify_path,
    read_file,
    create_scratch_folder,
)

MAX_LEXICON_WORDS = 2**16
MAX_LEXICON_WORD_BYTES = 64

_SLICES_PER_COUNT_BATCH = 16


def _group_ids_by_word(tokens: list[Tokens], num_words: int) -> pa.ListArray:
    word_indices, ids = np.concatenate([np.zeros((2, 0), np.int64), *tokens], axis=1)
    sorted_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    return to_list_array(
        sorted_ids, lengths_to_offsets(np.bincount(word_indices, minlength=num_words))
    )


@dataclass
class _Codec:
    """Executor-side encoder and decoder backed by the memory-mapped tokenizer file."""

    file_name: str
    added_tokens: tuple[bytes, ...]

    @cached_property
    def _mapped(self) -> tuple[Vocabulary, Lexicon]:
        batch = pa.ipc.open_file(
            pa.memory_map(SparkFiles.get(self.file_name))
        ).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.column_names}
        return tuple(
            cls(*(arrays[field.name] for field in fields(cls)))
            for cls in (Vocabulary, Lexicon)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        vocabulary, lexicon = self._mapped
        words, offsets = split_words(texts, self.added_tokens)
        words = words.dictionary_encode()
        hits, misses = lexicon.look_up(words.dictionary)
        ids = _group_ids_by_word(
            [hits, *vocabulary.merge(words.dictionary, misses)], len(words.dictionary)
        )
        ids = ids.take(words.indices)
        return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        return self._mapped[0].decode(ids)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


class Tokenizer:
    """Column functions for a compiled tokenizer. They are row-wise, so they work on any DataFrame, even if empty."""

    def __init__(self, codec: _Codec) -> None:
        self._codec = codec

    def encode(self, text: ColumnOrName = "text") -> Column:
        """Encode text to token ids without truncation. Null gives an empty array; added tokens get their own ids."""
        return map_texts(self._codec.encode, "array<int>", text)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids. Null gives an empty string, unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        codec = self._codec

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from map(
                    codec.decode,
                    split_by_weight(id_lists, 4 * list_lengths(id_lists), SLICE_BYTES),
                )

        return F.arrow_udf(decode_batches, "string")(as_column(ids).cast("array<int>"))

    def round_trip(self, text: ColumnOrName = "text") -> Column:
        """Encode and decode text in a single Python UDF, returning a struct of `ids` and `decoded`."""
        return map_texts(self._codec.round_trip, "ids array<int>, decoded string", text)


def count_words(docs: DataFrame, added_tokens: tuple[bytes, ...] = ()) -> DataFrame:
    """Return the corpus-wide `count` of each `word` of at most `MAX_LEXICON_WORD_BYTES` bytes."""

    def count_slice(texts: pa.Array) -> pa.Table:
        counts = pc.value_counts(split_words(texts, added_tokens)[0])
        return pa.Table.from_struct_array(counts).filter(
            pc.binary_length(pc.field("values")) <= MAX_LEXICON_WORD_BYTES
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_counts = (
            count_slice(texts)
            for batch in batches
            for texts in iter_text_slices(batch["text"])
        )
        while tables := list(islice(slice_counts, _SLICES_PER_COUNT_BATCH)):
            totals = (
                pa.concat_tables(tables)
                .group_by("values", use_threads=False)
                .aggregate([("counts", "sum")])
            )
            yield from totals.rename_columns(["word", "count"]).to_batches()

    configure_arrow_batch_size(docs.sparkSession)
    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "word binary, count long"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def _serialize(*parts: Vocabulary | Lexicon) -> bytes:
    arrays = {name: array for part in parts for name, array in asdict(part).items()}
    batch = pa.record_batch(
        {
            name: to_list_array(array, np.array([0, len(array)]))
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def compile_tokenizer(
    docs: DataFrame, tokenizer_file: str, max_words: int = MAX_LEXICON_WORDS
) -> Tokenizer:
    """Compile a `tokenizers` JSON file with a lexicon of the `max_words` most frequent words in `docs`.

    Encoding matches that library for any text, with special tokens, truncation and padding disabled. Only the
    `text` column is read. Null texts and empty DataFrames add no words, and frequency ties are broken by byte order.
    """
    spark = docs.sparkSession
    vocabulary, added_tokens = parse_tokenizer(read_file(spark, tokenizer_file))
    counts = count_words(docs, tuple(added_tokens)).filter("count > 1")
    words = (
        counts.orderBy(F.desc("count"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )
    ids = _group_ids_by_word(vocabulary.merge(words, np.arange(len(words))), len(words))
    entries = dict(zip(words.to_pylist(), map(tuple, ids.to_pylist())))
    lexicon = compile_lexicon(
        entries | {token: (token_id,) for token, token_id in added_tokens.items()}
    )

    file_name = f"tokenizer-{uuid.uuid4().hex}.arrow"
    path = join_path(create_scratch_folder(spark), file_name)
    create_file(spark, path, _serialize(vocabulary, lexicon))
    spark.sparkContext.addFile(qualify_path(spark, path))
    return Tokenizer(_Codec(file_name, tuple(added_tokens)))
