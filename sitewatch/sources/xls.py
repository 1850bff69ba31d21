"""Read cells from the first sheet of a binary xls workbook (BIFF8; see [MS-XLS] and [MS-CFB])."""

from collections.abc import Iterator
from io import BytesIO
from struct import iter_unpack, pack, unpack, unpack_from

from sitewatch.sources.cells import (
    EPOCH_1900,
    EPOCH_1904,
    Cell,
    format_numeric_cell,
    is_date_format,
)

# Record types.
FORMULA = 0x0006
EOF = 0x000A
DATE_MODE = 0x0022
FILEPASS = 0x002F
CONTINUE = 0x003C
BOUNDSHEET = 0x0085
MULRK = 0x00BD
RSTRING = 0x00D6
XF = 0x00E0
SST = 0x00FC
LABELSST = 0x00FD
NUMBER = 0x0203
LABEL = 0x0204
BOOLERR = 0x0205
FORMULA_STRING = 0x0207
RK = 0x027E
NUMBER_FORMAT = 0x041E
BOF = 0x0809

# Display text for each cell error code.
ERRORS = {
    0: "#NULL!",
    7: "#DIV/0!",
    15: "#VALUE!",
    23: "#REF!",
    29: "#NAME?",
    36: "#NUM!",
    42: "#N/A",
}

_BIFF8 = b"\x00\x06"
_LAST_SECTOR_NUMBER = 0xFFFFFFFA


def xls_cells(content: bytes) -> Iterator[Cell]:
    """Yield the first worksheet's cells. Raises if the file is corrupt, encrypted or pre-BIFF8."""
    stream = _extract_workbook_stream(content)
    epoch, sheet_offsets, shared_strings, formats, styles = EPOCH_1900, [], [], {}, []
    for record_type, data, continuations in _iter_records(stream, 0):
        if record_type == FILEPASS or (record_type == BOF and data[:2] != _BIFF8):
            raise ValueError("not an unencrypted BIFF8 workbook")
        if record_type == DATE_MODE and data[0]:
            epoch = EPOCH_1904
        elif record_type == BOUNDSHEET and data[5] == 0:
            sheet_offsets.append(_read_uint(data[:4]))
        elif record_type == SST:
            shared_strings = _read_strings(
                [data[8:], *continuations], _read_uint(data[4:8])
            )
        elif record_type == NUMBER_FORMAT:
            formats[_read_uint(data[:2])] = _read_strings([data[2:], *continuations])[0]
        elif record_type == XF:
            styles.append(_read_uint(data[2:4]))
    epochs = {
        style: epoch
        for style, format_id in enumerate(styles)
        if is_date_format(format_id, formats)
    }

    formula_cell = None
    for record_type, data, continuations in _iter_records(stream, sheet_offsets[0]):
        row = _read_uint(data[:2]) + 1
        column = _read_uint(data[2:4]) + 1
        value = data[6:]
        if record_type == LABELSST:
            yield row, column, shared_strings[_read_uint(value[:4])]
        elif record_type in (LABEL, RSTRING):
            yield row, column, _read_strings([value, *continuations])[0]
        elif record_type in (RK, MULRK):
            packed = data[4:10] if record_type == RK else data[4:-2]
            for offset, (style, bits) in enumerate(iter_unpack("<Hi", packed)):
                yield row, column + offset, format_numeric_cell(
                    _decode_rk(bits), epochs.get(style)
                )
        elif record_type == NUMBER or (
            record_type == FORMULA and value[6:8] != b"\xff\xff"
        ):
            style, number = unpack_from("<Hd", data, 4)
            yield row, column, format_numeric_cell(number, epochs.get(style))
        elif record_type == BOOLERR:
            yield row, column, _format_boolerr(value[0], is_error=bool(value[1]))
        elif record_type == FORMULA and value[0] in (1, 2):
            yield row, column, _format_boolerr(value[2], is_error=value[0] == 2)
        elif record_type == FORMULA:
            formula_cell = row, column
        elif record_type == FORMULA_STRING:
            yield *formula_cell, _read_strings([data, *continuations])[0]


def _read_uint(data: bytes) -> int:
    return int.from_bytes(data, "little")


def _read_uint32_array(data: bytes) -> list[int]:
    return [number for (number,) in iter_unpack("<I", data)]


def _format_boolerr(code: int, is_error: bool) -> str | None:
    return ERRORS.get(code) if is_error else str(bool(code)).upper()


def _decode_rk(bits: int) -> float:
    """Decode an RK value: a 30-bit integer or truncated double, divided by 100 if bit 0 is set."""
    number = bits >> 2 if bits & 2 else unpack("<d", pack("<ii", 0, bits & ~3))[0]
    return number / 100 if bits & 1 else number


def _extract_workbook_stream(content: bytes) -> bytes:
    """Extract the Workbook stream from the compound file by following its sector chain."""
    sector_size = 1 << _read_uint(content[30:32])
    (
        directory_start,
        _,
        mini_stream_cutoff,
        mini_fat_start,
        _,
        next_difat,
        difat_count,
    ) = _read_uint32_array(content[48:76])
    sectors = content[sector_size:]

    fat_sectors = _read_uint32_array(content[76:512])
    for _ in range(min(difat_count, len(sectors) // sector_size)):
        *difat_entries, next_difat = _read_uint32_array(
            sectors[next_difat * sector_size : (next_difat + 1) * sector_size]
        )
        fat_sectors += difat_entries
    fat = _read_uint32_array(
        b"".join(sectors[n * sector_size : (n + 1) * sector_size] for n in fat_sectors)
    )

    directory = _read_sector_chain(sectors, sector_size, fat, directory_start)
    entries = [
        (name[: length - 2].decode("utf-16-le", "replace").lower(), start, stream_size)
        for name, length, start, stream_size in iter_unpack("<64sH50xII4x", directory)
    ]
    start, length = [entry[1:] for entry in entries if entry[0] == "workbook"][0]
    if length < mini_stream_cutoff:
        mini_fat = _read_uint32_array(
            _read_sector_chain(sectors, sector_size, fat, mini_fat_start)
        )
        stream = _read_sector_chain(
            _read_sector_chain(sectors, sector_size, fat, entries[0][1]),
            64,
            mini_fat,
            start,
        )
    else:
        stream = _read_sector_chain(sectors, sector_size, fat, start)
    if len(stream) < length:
        raise ValueError("the workbook is cut off")
    return stream[:length]


def _read_sector_chain(
    sectors: bytes, sector_size: int, fat: list[int], sector_id: int
) -> bytes:
    chunks = []
    while sector_id <= _LAST_SECTOR_NUMBER:
        if len(chunks) > len(fat):
            raise ValueError("a chain of sectors loops")
        chunks.append(sectors[sector_id * sector_size : (sector_id + 1) * sector_size])
        sector_id = fat[sector_id]
    return b"".join(chunks)


def _iter_records(
    stream: bytes, offset: int
) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """Yield one substream's records with their CONTINUE payloads, skipping embedded charts."""
    if _read_uint(stream[offset : offset + 2]) != BOF:
        raise ValueError("a section does not start where the workbook says")
    depth = 0
    while True:
        record_type = _read_uint(stream[offset : offset + 2])
        payloads = []
        while not payloads or _read_uint(stream[offset : offset + 2]) == CONTINUE:
            (length,) = unpack_from("<H", stream, offset + 2)
            payloads.append(stream[offset + 4 : offset + 4 + length])
            offset += 4 + length
        depth += (record_type == BOF) - (record_type == EOF)
        if depth == 0:
            return
        if depth == 1:
            yield record_type, payloads[0], payloads[1:]


def _read_strings(payloads: list[bytes], count: int = 1) -> list[str]:
    """Read consecutive strings. A string split across records restates its character width."""
    buffer, strings = BytesIO(b"".join(payloads)), []
    payload_index, payload_end = 0, len(payloads[0])
    for _ in range(count):
        char_count, flags = unpack("<HB", buffer.read(3))
        formatting_size = 4 * _read_uint(buffer.read(2 if flags & 8 else 0))
        formatting_size += _read_uint(buffer.read(4 if flags & 4 else 0))
        text = b""
        while remaining := char_count - len(text) // 2:
            while buffer.tell() >= payload_end:
                if buffer.tell() == payload_end:
                    flags = buffer.read(1)[0]
                payload_index += 1
                payload_end += len(payloads[payload_index])
            chunk = buffer.read(
                min(remaining << (flags & 1), payload_end - buffer.tell())
            )
            text += chunk if flags & 1 else chunk.decode("latin-1").encode("utf-16-le")
        buffer.seek(formatting_size, 1)
        strings.append(text.decode("utf-16-le", "replace"))
    return strings
