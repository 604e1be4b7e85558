"""Topic values read byte by byte, to hold the decoder's results against."""

from __future__ import annotations

import struct

# Column and wire type (0 varint, 1 eight bytes, 2 length and bytes) by field number.
FIELDS = {
    "impression": {1: ("request_id", 2), 2: ("ad_id", 2), 3: ("ad_title", 2), 4: ("advertiser_cost", 1),
                   5: ("app_id", 2), 6: ("app_title", 2), 7: ("impression_time", 0)},
    "click": {1: ("request_id", 2), 2: ("click_time", 0)},
}
COLUMNS = ["request_id", "ad_id", "ad_title", "advertiser_cost", "app_id", "app_title", "impression_time", "click_time"]
DEFAULTS = {0: 0, 1: 0.0, 2: ""}


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = 0
    for i in range(10):
        value |= (data[at + i] & 127) << 7 * i
        if data[at + i] < 128:
            return value % 2**64, at + i + 1
    raise ValueError("varint of more than ten bytes")


def _fields(data: bytes):
    """Field number, wire type and raw value of each field."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        number, wire = tag >> 3, tag & 7
        if number == 0 or wire not in (0, 1, 2, 5):
            raise ValueError("no such field")
        if wire == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if wire == 2 else ({1: 8, 5: 4}[wire], at)
            value, at = data[at : at + size], at + size
            if at > len(data):
                raise ValueError("cut short")
        yield number, wire, value


def read_event(topic: str, data: bytes | None) -> tuple:
    """Status, then COLUMNS; all null unless accepted."""
    nothing = (None,) * len(COLUMNS)
    event = {name: DEFAULTS[wire] for name, wire in FIELDS[topic].values()}
    try:
        for number, wire, value in _fields(data or b""):
            name, expected = FIELDS[topic].get(number, (None, None))
            if wire == expected:
                event[name] = {0: int, 1: lambda v: struct.unpack("<d", v)[0], 2: bytes.decode}[wire](value)
    except (ValueError, IndexError):
        return ("malformed", *nothing)
    if event[f"{topic}_time"] >= 2**63:
        return ("bad_value", *nothing)
    if event["request_id"] == "":
        return ("empty_key", *nothing)
    return ("accepted", *map(event.get, COLUMNS))
