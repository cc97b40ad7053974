"""Check whether Spark can parse a CSV file correctly, and provide a fallback parser. Both stream in bounded memory.

The header line is skipped. Fields are comma-delimited and records end with LF or CRLF. A field that starts with a
double quote may contain commas, line breaks and doubled quotes; any other quote is a literal character.
"""

import re
from collections.abc import Callable, Iterator

Read = Callable[[int], bytes]

# Spark's reader has a fixed column limit and buffers whole records. Records beyond these limits are irregular.
MAX_REGULAR_FIELDS = 1000
CHUNK_BYTES = 1 << 20
# A quote that is still unclosed after this many bytes is considered malformed and treated as a literal character.
_OPEN_QUOTE_BYTES = 1 << 28

_FIELD = re.compile(rb'(?:"([^"]*(?:""[^"]*)*)"?)?([^,\n]*)([,\n]?)')
_UNQUOTED_FIELD = re.compile(rb"()([^,\n]*)([,\n]?)")


def _build_record_pattern(excluded_in_quotes: bytes) -> bytes:
    """Build a regex for a well-formed record with no NUL, no lone CR and no ``excluded_in_quotes`` bytes in quotes."""
    quoted_chars = rb'[^"\r\x00%s]*' % excluded_in_quotes
    field = rb'(?:"%s(?:(?:""|\r(?=\n))%s)*"|(?!")[^,\r\n\x00]*)' % (
        quoted_chars,
        quoted_chars,
    )
    return rb"%s(?:,%s){0,%d}\r?\n" % (field, field, MAX_REGULAR_FIELDS - 1)


_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?(?=[!-~])" + _build_record_pattern(rb"\n"))
_RECORD = {
    True: re.compile(_build_record_pattern(b"")),
    False: re.compile(
        rb"(?:\r?\n|(?![^\n!-\xff]*\n)%s)" % _build_record_pattern(rb"\n")
    ),
}


def is_regular(read: Read, multi_line: bool) -> bool:
    """Return whether Spark's CSV reader parses this file correctly with the given ``multi_line`` setting."""
    pattern, remainder = _HEADER, b""
    while len(remainder) <= CHUNK_BYTES:
        chunk = read(CHUNK_BYTES)
        buffer, pos = remainder + (chunk or b"\r\n"), 0
        while match := pattern.match(buffer, pos):
            pattern, pos = _RECORD[multi_line], match.end()
        remainder = buffer[pos:]
        if not chunk:
            break
    return not remainder


def parse_records(read: Read, num_fields: int) -> Iterator[list[str | None]]:
    """Yield the first ``num_fields`` fields of each record, with None for missing or empty fields."""
    record: list[str | None] = []
    for quoted, unquoted, delimiter in _parse_fields(read):
        unquoted = unquoted.removesuffix(b"\r") if delimiter == b"\n" else unquoted
        is_empty_line = (
            not record and quoted is None and not unquoted and delimiter != b","
        )
        if len(record) < num_fields and not is_empty_line:
            record.append(
                ((quoted or b"").replace(b'""', b'"') + unquoted).decode(
                    errors="replace"
                )
                or None
            )
        if record and delimiter != b",":
            yield record + [None] * (num_fields - len(record))
            record = []


def _parse_fields(read: Read) -> Iterator[tuple[bytes | None, bytes, bytes]]:
    """Skip the header line, then yield each field's quoted part, unquoted part and trailing delimiter."""
    while (buffer := read(CHUNK_BYTES)) and b"\n" not in buffer:
        pass
    pos, more_to_read = buffer.find(b"\n") + 1, True
    while True:
        match = _FIELD.match(buffer, pos)
        if not match[3] and len(buffer) - pos > _OPEN_QUOTE_BYTES:
            match = _UNQUOTED_FIELD.match(buffer, pos)
        if more_to_read and not match[3]:
            chunk = read(max(CHUNK_BYTES, len(buffer) - pos))
            buffer = buffer[pos:] + chunk
            pos = 0
            more_to_read = bool(chunk)
            continue
        yield match.groups()
        if not match[3]:
            return
        pos = match.end()
