"""Optional header and footer lines for output files."""

from dataclasses import dataclass

from pyarrow import NativeFile


@dataclass(frozen=True)
class FileFraming:
    """A file header and footer. ``None`` omits the line; an empty string writes a blank line."""

    header: str | None = None
    footer: str | None = None

    @property
    def head(self) -> bytes:
        """The encoded header line, or empty bytes if there is no header."""
        return b"" if self.header is None else f"{self.header}\n".encode()

    @property
    def tail(self) -> bytes:
        """The encoded footer line, or empty bytes if there is no footer."""
        return b"" if self.footer is None else f"{self.footer}\n".encode()

    @property
    def n_lines(self) -> int:
        """The combined line count of the header and footer."""
        return (self.head + self.tail).count(b"\n")

    @property
    def n_bytes(self) -> int:
        """The combined size of the header and footer in bytes."""
        return len(self.head + self.tail)

    def encloses(self, file: NativeFile) -> bool:
        """Return whether a file consists of this header, LF-terminated lines and this footer."""
        size = file.size()
        suffix = self.tail if size == self.n_bytes else b"\n" + self.tail
        return (
            size >= self.n_bytes
            and file.read_at(len(self.head), 0) == self.head
            and file.read_at(len(suffix), size - len(suffix)) == suffix
        )


NO_FRAMING = FileFraming()
