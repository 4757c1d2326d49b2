"""Split byte streams at line boundaries. Runs on the executors; decoding is left to Spark."""

import codecs
import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CHUNK_BYTES = 1 << 18
CHUNKS_PER_BATCH = 128


def detect_gzip_corruption(stream: BinaryIO) -> str | None:
    """Return the error message if a gzip stream is corrupt, or ``None`` if it fully decompresses.

    Storage errors are not treated as corruption. They propagate so that Spark retries the task.
    """
    try:
        with gzip.open(stream) as content:
            while content.read(CHUNK_BYTES):
                pass
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        return str(error)
    return None


def iter_line_chunks(
    stream: BinaryIO, *, verbatim: bool = False, at_file_start: bool = True
) -> Iterator[bytes]:
    """Yield chunks of complete lines, joined by LF and without a trailing line terminator.

    Lines end at LF, CRLF or CR, and a byte-order mark (BOM) at the start of a file is stripped.
    With ``verbatim``, only LF ends a line and all other bytes are preserved.
    """
    # Latin-1 maps bytes to characters one to one, so only line terminators are interpreted.
    with io.TextIOWrapper(
        stream, "latin-1", newline="\n" if verbatim else None
    ) as reader:
        bom = codecs.BOM_UTF8 if at_file_start and not verbatim else b""
        while text := reader.read(CHUNK_BYTES) + reader.readline():
            if chunk := text.encode("latin-1").removeprefix(bom):
                yield chunk.removesuffix(b"\n")
            bom = b""


def first_line_length(stream: BinaryIO, *, verbatim: bool = False) -> int:
    """Return the length of the first line in bytes, including its terminator."""
    with io.TextIOWrapper(
        stream, "latin-1", newline="\n" if verbatim else ""
    ) as reader:
        return len(reader.readline())
