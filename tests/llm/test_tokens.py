"""Test token files and sequence packing against reference tokenizer output for each full document."""

import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from linetally.llm import queries
from linetally.llm.packing import PackingLimits, assemble_sequences, place
from linetally.llm.support.tokens import TextEncoder, get_tokenizer_path
from linetally.llm.tables import read_documents
from linetally.llm.token_files.dataset import read_token_files, write_token_files
from tests.helpers import assert_same_rows, make_df, rows
from tests.llm.corpus import DOCUMENTS, generate_prose


def encode_documents(tokenizer_file, eos_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in DOCUMENTS
    ]


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files_round_trip_all_ids_in_order(spark, corpus_dir, either_route):
    expected, start = [], 0
    for doc_id, ids in encode_documents("byte_bpe_50k.json", 2):
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert_same_rows(rows(queries.token_file_digests(spark, corpus_dir)), expected)


def test_reading_corrupt_token_file_raises(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    docs_df = make_df(
        spark, [(1, generate_prose(1, 500))], "doc_id bigint, text string"
    )
    write_token_files(
        docs_df, str(output_dir), get_tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    largest_file = max(
        (path for path in output_dir.iterdir() if path.is_file()),
        key=lambda path: path.stat().st_size,
    )
    # Flip one bit to simulate file corruption.
    data = bytearray(largest_file.read_bytes())
    data[len(data) // 2] ^= 1
    largest_file.write_bytes(data)
    with pytest.raises(PythonException):
        read_token_files(spark, str(output_dir)).collect()


def test_encoding_short_text_does_not_scan_entire_word_cache(monkeypatch):
    path = get_tokenizer_path("byte_bpe_50k.json")
    encoder = TextEncoder(path)
    original_index_in = pc.index_in
    lookup_sizes = []
    # Warm the cache with many distinct synthetic words, including some that differ only in the middle.
    similar_words = [
        f"beginning{middle}andtheending" for middle in ("one", "two", "six")
    ]
    encoder.encode(
        pa.array([" ".join([*(f"w{i}" for i in range(5000)), *similar_words[:2]])])
    )

    def counting_index_in(values, value_set):
        lookup_sizes.append(len(values))
        return original_index_in(values, value_set=value_set)

    monkeypatch.setattr(pc, "index_in", counting_index_in)
    text = " ".join(["w7", "w4999", *reversed(similar_words)])
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text]))[0].tolist() == expected
    assert sum(lookup_sizes) < 10


def test_packs_each_token_exactly_once_without_gaps(spark, corpus_dir, either_route):
    documents = encode_documents("word_bpe_49k.json", 1)
    ids_by_doc = dict(documents)
    position_counts = Counter()
    sequence_lengths = defaultdict(int)
    for segment in queries.packed_pieces(spark, corpus_dir).orderBy("offset").collect():
        ids = ids_by_doc[segment.doc_id]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            crc32(ids[segment.start : segment.start + segment.length]),
            len(ids),
        )
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
        position_counts.update(
            (segment.doc_id, segment.start + offset) for offset in range(segment.length)
        )
    assert position_counts == Counter(
        (doc_id, i) for doc_id, ids in documents for i in range(len(ids))
    )
    assert max(sequence_lengths.values()) <= 2048


def test_sequences_are_padded_to_fixed_length(spark, corpus_dir):
    for sequence in assemble_sequences(
        queries.pack_documents(read_documents(spark, corpus_dir)), 99_999
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert (len(ids), np.count_nonzero(ids != 99_999)) == (
            2048,
            sum(sequence.segment_lengths),
        )


@pytest.mark.parametrize(
    "limits", [PackingLimits(256, 4, 100), PackingLimits(256, 3, 256, gap=None)]
)
def test_packing_respects_token_loss_token_and_segment_limits(limits):
    lengths = np.random.default_rng(0).integers(1, 400, 300)
    segments = place(lengths, lengths // 2, limits)
    assert (
        np.bincount(segments["example"], segments["length"]).tolist()
        == lengths.tolist()
    )
    assert segments["loss_tokens"].sum() == (lengths - lengths // 2).sum()
    assert np.bincount(segments["sequence"], segments["length"]).max() <= limits.tokens
    assert (
        np.bincount(segments["sequence"], segments["loss_tokens"]).max()
        <= limits.loss_tokens
    )
    assert np.bincount(segments["sequence"]).max() <= limits.segments


def test_padding_is_at_most_one_percent():
    lengths = np.random.default_rng(0).integers(1, 3000, 1000)
    num_sequences = (
        place(lengths, np.zeros_like(lengths), PackingLimits())["sequence"].max() + 1
    )
    assert lengths.sum() >= 0.99 * 2048 * num_sequences
