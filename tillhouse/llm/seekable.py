"""Read and write the Zstandard seekable format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any zstd tool can decompress the file to the concatenated frame contents.
"""

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tillhouse.llm.tasks import lengths_to_offsets

# Magic numbers and struct layouts from the Zstandard Seekable Format, version 0.1.0.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
HEADER, ENTRY, FOOTER = "<II", "<III", "<IBI"


class CorruptFileError(OSError):
    """Raised when a seek table or frame is corrupt or truncated."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream. The file is readable once `finish` has written the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = []

    def add(self, content: bytes) -> int:
        """Write `content` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(
            struct.pack(ENTRY, len(frame), len(content), _checksum(content))
        )
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        table = b"".join(self._entries) + struct.pack(
            FOOTER, len(self._entries), CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(HEADER, SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._bounds = lengths_to_offsets(compressed_sizes)
        self.content_bounds = lengths_to_offsets(decompressed_sizes)

    def read(self, frame_index: int) -> bytes:
        """Decompress a frame, verify its checksum and return its content."""
        start, stop = self._bounds[frame_index : frame_index + 2].tolist()
        try:
            content = self._decompressor.decompressobj().decompress(
                self._file.read_at(stop - start, start)
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} of {self._name} cannot be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(
                f"frame {frame_index} of {self._name} fails its checksum"
            )
        return content

    def _seek_table(self) -> np.ndarray:
        header_size, entry_size, footer_size = map(
            struct.calcsize, (HEADER, ENTRY, FOOTER)
        )
        n_frames, flags, magic = struct.unpack(FOOTER, self._tail(footer_size))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUM_FLAG:
            raise CorruptFileError(
                f"{self._name} does not end in a seek table with checksums"
            )
        table = self._tail(header_size + n_frames * entry_size + footer_size)
        entries = np.frombuffer(table, "<u4", 3 * n_frames, header_size).reshape(
            n_frames, 3
        )
        size_matches = entries[:, 0].sum() + len(table) == self._file.size()
        if not size_matches or struct.unpack_from(HEADER, table) != (
            SKIPPABLE_MAGIC,
            len(table) - header_size,
        ):
            raise CorruptFileError(
                f"the seek table of {self._name} does not describe the file"
            )
        return entries

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise CorruptFileError(f"{self._name} is cut off")
        return self._file.read_at(size, self._file.size() - size)
