"""Token file format: a sequence of independently decodable blocks, each containing whole documents.

Block layout (little-endian):

    header      ``LTID``, version, vocabulary size, document count, word count, crc32 of the uncompressed ids
    checksum    crc32 of the header
    documents   per document: doc_id (8 bytes), null flag for doc_id (1), token count (4)
    words       range coder output, 4 bytes per word
    checksum    crc32 of the documents and words
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

from linetally.llm.token_files.model import compress, decompress
from linetally.llm.token_files.range_coder import WORD_DTYPE

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("length", "<u4")])

_MAGIC, _VERSION = b"LTID", 2
_HEADER = struct.Struct("<4sIIIQI")
_CHECKSUM = struct.Struct("<I")


class CorruptBlockError(ValueError):
    """Raised when a block is truncated, fails its checksum, or has an unsupported format."""


class Block(NamedTuple):
    documents: np.ndarray
    ids: np.ndarray


def write_block(file: BinaryIO, block: Block, vocabulary_size: int) -> None:
    words = compress(block.ids, vocabulary_size)
    header = _HEADER.pack(
        _MAGIC,
        _VERSION,
        vocabulary_size,
        len(block.documents),
        len(words),
        zlib.crc32(block.ids),
    )
    for section in (header, block.documents.tobytes() + words.tobytes()):
        file.write(section)
        file.write(_CHECKSUM.pack(zlib.crc32(section)))


def read_blocks(file: BinaryIO, count: int) -> Iterator[Block]:
    """Read the next ``count`` blocks, verifying each block's checksums before yielding it."""
    for _ in range(count):
        magic, version, vocabulary_size, n_documents, n_words, ids_crc = _HEADER.unpack(
            _read_checked(file, _HEADER.size)
        )
        if (magic, version) != (_MAGIC, _VERSION):
            raise CorruptBlockError(f"not a token file of version {_VERSION}")
        body = _read_checked(
            file, n_documents * DOCUMENT_DTYPE.itemsize + n_words * WORD_DTYPE.itemsize
        )
        documents = np.frombuffer(body, DOCUMENT_DTYPE, n_documents)
        ids = decompress(
            np.frombuffer(body[documents.nbytes :], WORD_DTYPE),
            int(documents["length"].sum()),
            vocabulary_size,
        )
        if zlib.crc32(ids) != ids_crc:
            raise CorruptBlockError("the decoded ids do not match their checksum")
        yield Block(documents, ids)


def _read_checked(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if file.read(_CHECKSUM.size) != _CHECKSUM.pack(zlib.crc32(data)):
        raise CorruptBlockError("a block is cut short or does not match its checksum")
    return data
