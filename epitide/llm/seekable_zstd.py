"""Reader and writer for the Zstandard seekable format.

A file holds independent frames followed by a seek table, a skippable frame that lists their sizes.
Any Zstandard decoder can read it sequentially; decoders that support the table get random access.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_PAIR = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Appends frames to a stream; `finish` appends the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_PAIR, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(struct.pack(_PAIR, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads frames by index, decompressing and verifying each one independently."""

    def __init__(self, file: pa.NativeFile):
        footer_start = max(file.size() - _FOOTER_BYTES, 0)
        footer = file.read_at(_FOOTER_BYTES, footer_start).ljust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        entry_format = "<III" if flags & _HAS_CHECKSUMS else "<II"
        table_size = n_frames * struct.calcsize(entry_format)
        table = file.read_at(table_size, footer_start - table_size)
        self._sizes = [fields[0] for fields in struct.iter_unpack(entry_format, table)]
        self._starts = [0, *accumulate(self._sizes)]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._sizes)

    def __getitem__(self, frame: int) -> bytes:
        compressed = self._file.read_at(self._sizes[frame], self._starts[frame])
        return self._decompressor.decompress(compressed)
