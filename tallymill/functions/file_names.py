"""Build and parse file names that encode keys, uids and shard numbers."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from tallymill.functions.text import as_column

# Runs of S and N are placeholders for the zero-padded shard index and shard count.
SHARD_TEMPLATE = "SSSSS-of-NNNNN"
# Escaping can triple a key's length, and most file systems limit names to 255 bytes.
MAX_KEY_BYTES = 64
# Uid suffix of a compacted file, which supersedes all of a key's exports up to that uid.
MERGED_SUFFIX = "+merged"

_KEY_PATTERN = "(?:[A-Za-z0-9._-]|%[0-9A-Fa-f]{2})+"
_UID_PATTERN = f"[A-Za-z0-9_]+(?:{re.escape(MERGED_SUFFIX)})?"
_TEMPLATE_TOKEN_PATTERN = re.compile("S+|N+|[^SN]+")


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def is_hidden(path: Column | str) -> Column:
    """Check whether a file name starts with ``_`` or ``.``, which marks a non-data file."""
    return left(base_name(path), lit(1)).isin("_", ".")


def is_gzip(path: Column | str) -> Column:
    """Check whether a path has the gzip extension."""
    return as_column(path).endswith(".gz")


def normalize_extension(extension: Column | str) -> Column:
    """Add a leading dot if missing; return an empty string for a null or empty extension."""
    extension = coalesce(extension, lit(""))
    is_normalized = (extension == "") | extension.startswith(".")
    return when(is_normalized, extension).otherwise(concat(lit("."), extension))


def escape_key(key: Column | str) -> Column:
    """Percent-encode every UTF-8 byte other than ASCII letters, digits, ``.``, ``_`` and ``-``."""
    spaces_escaped = replace(url_encode(key), lit("+"), lit("%20"))
    return replace(spaces_escaped, lit("*"), lit("%2A"))


@dataclass(frozen=True, kw_only=True)
class FileNames:
    """The prefix and extension shared by all files in an export."""

    prefix: str = ""
    extension: str | None = "txt"

    def __post_init__(self) -> None:
        if "/" in self.prefix + self.suffix:
            raise ValueError("a prefix or extension cannot hold a slash")
        if self.prefix.startswith(("_", ".")):
            raise ValueError(
                f"readers would skip files that start with {self.prefix!r}"
            )

    @property
    def suffix(self) -> str:
        """The extension with its leading dot, or an empty string if there is none."""
        return "." + self.extension.removeprefix(".") if self.extension else ""

    def _name(self, *parts: Column) -> Column:
        return concat(lit(self.prefix), *parts, lit(self.suffix))

    def _pattern(self, inner_pattern: str) -> str:
        return f"^{re.escape(self.prefix)}{inner_pattern}{re.escape(self.suffix)}$"

    def _escaped(self, key: Column | str) -> Column:
        escaped = escape_key(key)
        if self.prefix:
            return escaped
        # Without a prefix, a leading dot or underscore in the key would make the file hidden.
        return regexp_replace(regexp_replace(escaped, r"^\.", "%2E"), "^_", "%5F")


@dataclass(frozen=True, kw_only=True)
class KeyedNames(FileNames):
    """File names of the form ``<prefix><escaped key>-<uid><extension>``.

    A uid cannot contain a hyphen, so distinct keys never collide and the key is always recoverable.
    """

    prefix: str = "key-"
    uid: str = "r1"

    def __post_init__(self) -> None:
        super().__post_init__()
        if not re.fullmatch(r"\w+", self.uid, re.ASCII):
            raise ValueError(
                f"a uid consists of letters, digits and underscores: {self.uid!r}"
            )

    @property
    def pattern(self) -> str:
        """A regex that matches these file names with any uid."""
        return self._pattern(f"({_KEY_PATTERN})-({_UID_PATTERN})")

    def name(self, key: Column | str, uid: Column | None = None) -> Column:
        """Build the file name for a key. ``uid`` defaults to this export's uid."""
        return self._name(
            self._escaped(key), lit("-"), lit(self.uid) if uid is None else uid
        )

    def key_of(self, file_name: Column | str) -> Column:
        """Extract and decode the key from a file name."""
        return url_decode(regexp_extract(file_name, self.pattern, 1))

    def uid_of(self, file_name: Column | str) -> Column:
        """Extract the uid from a file name."""
        return regexp_extract(file_name, self.pattern, 2)


@dataclass(frozen=True, kw_only=True)
class ShardNames(FileNames):
    """File names of the form ``<prefix><template><extension>``, e.g. ``part-00003-of-00016.txt``."""

    prefix: str = "part-"
    template: str = SHARD_TEMPLATE

    def __post_init__(self) -> None:
        super().__post_init__()
        hidden = (self.prefix + self.template).startswith(("_", "."))
        if hidden or "S" not in self.template or "/" in self.template:
            raise ValueError(
                f"{self.template!r} must give each shard a visible name of its own"
            )

    @property
    def pattern(self) -> str:
        """A regex that matches these file names, with one group per S or N placeholder."""
        return self._pattern(self._template_pattern())

    @property
    def keyed_pattern(self) -> str:
        """Like :attr:`pattern`, for :meth:`keyed_name`. The first group is the escaped key."""
        return self._pattern(f"({_KEY_PATTERN})-{self._template_pattern()}")

    def name(self, index: Column, count: Column) -> Column:
        """Build the file name for the zero-based shard ``index`` out of ``count`` shards."""
        return self._name(*self._filled(index, count))

    def keyed_name(self, key: Column | str, index: Column, count: Column) -> Column:
        """Build a per-key shard file name, with the key and a hyphen before the template."""
        return self._name(self._escaped(key), lit("-"), *self._filled(index, count))

    def index_of(self, file_name: Column | str) -> Column:
        """Extract the shard index from a file name built by :meth:`name`."""
        group = self._runs().index("S") + 1
        return regexp_extract(file_name, self.pattern, group).try_cast("int")

    def _runs(self) -> list[str]:
        return [
            token[0]
            for token in _TEMPLATE_TOKEN_PATTERN.findall(self.template)
            if token[0] in "SN"
        ]

    def _filled(self, index: Column, count: Column) -> list[Column]:
        substitutions = {"S": index, "N": count}
        return [
            (
                format_string(f"%0{len(token)}d", substitutions[token[0]])
                if token[0] in substitutions
                else lit(token)
            )
            for token in _TEMPLATE_TOKEN_PATTERN.findall(self.template)
        ]

    def _template_pattern(self) -> str:
        return "".join(
            f"([0-9]{{{len(token)},}})" if token[0] in "SN" else re.escape(token)
            for token in _TEMPLATE_TOKEN_PATTERN.findall(self.template)
        )
