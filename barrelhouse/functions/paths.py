"""Column expressions for decoding and sanitizing file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    md5,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    sha2,
    split,
    substring,
    transform,
    url_decode,
    when,
)


def decode_path(uri: Column | str) -> Column:
    """The plain spelling of a percent-encoded ``_metadata.file_path``; a plus sign stays one."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def safe_relative_path(name: Column) -> Column:
    """Build a safe path relative to the landing directory from a source file name.

    The source directories and file extension stay recognizable, but only letters, digits, ``-``
    and ``_`` are kept, to prevent path traversal, hidden files and overlong names. A hash of the
    full name prevents collisions.
    """
    extension = regexp_extract(name, r"\.[A-Za-z0-9]{1,10}\z", 0)
    stem = regexp_replace(
        name, r"\A[A-Za-z][A-Za-z0-9+.-]*://|\.[A-Za-z0-9]{1,10}\z", ""
    )
    sanitized_stem = substring(regexp_replace(stem, r"[^A-Za-z0-9_/-]", "-"), 1, 200)
    visible_stem = regexp_replace(sanitized_stem, r"(?:\A|(?<=/))[_/]+", "")
    return concat(visible_stem, lit("-"), substring(sha2(name, 256), 1, 32), extension)


def sanitize_relative_path(name: Column) -> Column:
    """Convert a source file name to a path under the landing directory with minimal changes.

    A URI scheme becomes a directory. Segments that are invalid on a file system or allow path
    traversal are prefixed with a hash, and overlong segments keep only their trailing characters.
    """

    def sanitize_segment(segment: Column) -> Column:
        suffix = right(replace(segment, lit("\0")), lit(40))
        replacement = concat_ws("-", md5(segment), suffix)
        is_invalid = (
            segment.isin("", ".", "..")
            | segment.contains("\0")
            | (octet_length(segment) > 255)
        )
        return when(is_invalid, replacement).otherwise(segment)

    # In an object store, a.csv can be both an object and a prefix. File systems do not allow this.
    path = regexp_replace(
        regexp_replace(name, r"\A(\w+)://", "$1/"), r"\.csv/", ".csv.d/"
    )
    return array_join(transform(split(path, "/"), sanitize_segment), "/")
