"""Find members of a ZIP archive and read byte ranges of them without extracting anything.

Only the directory at the end of the archive is parsed, with its ZIP64 form for archives over 4 GB or
65,535 members. A stored (uncompressed) member is then a plain range of the archive's bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable
from dataclasses import dataclass

_END, _END64, _LOCATOR64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


@dataclass(frozen=True)
class Member:
    """A member as the directory lists it; method 0 is stored, 8 is deflated."""

    name: str
    method: int
    packed: int
    size: int
    header: int


class RangedZip:
    """An archive of size bytes, of which read(offset, length) returns any part."""

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        self._read = read
        self.members = {m.name: m for m in self._directory(size)}

    def _directory(self, size: int) -> list[Member]:
        tail_at = max(0, size - 22 - _FULL16 - 20)
        tail = self._read(tail_at, size - tail_at)
        end = tail.rfind(_END)
        if end < 0:
            raise ValueError("not a ZIP archive: it has no end record")
        count, length, start = struct.unpack_from("<HLL", tail, end + 10)
        if end >= 20 and tail[end - 20 : end - 16] == _LOCATOR64:
            (end64,) = struct.unpack_from("<Q", tail, end - 12)
            record = self._read(end64, 56)
            if record[:4] != _END64:
                raise ValueError("damaged ZIP archive: its ZIP64 end record is missing")
            count, length, start = struct.unpack_from("<QQQ", record, 32)
        listing, at, members = self._read(start, length), 0, []
        for _ in range(count):
            if listing[at : at + 4] != _ENTRY:
                raise ValueError("damaged ZIP archive: its directory is cut off")
            flags, method = struct.unpack_from("<HH", listing, at + 8)
            packed, full, name_length, extra, comment = struct.unpack_from("<LLHHH", listing, at + 20)
            (header,) = struct.unpack_from("<L", listing, at + 42)
            name = listing[at + 46 : at + 46 + name_length].decode("utf-8" if flags & 0x800 else "cp437")
            at += 46 + name_length
            full, packed, header = _with_zip64(listing[at : at + extra], full, packed, header)
            members.append(Member(name, method, packed, full, header))
            at += extra + comment
        return members

    def range_of(self, name: str) -> tuple[int, int]:
        """Where the packed bytes of a member start in the archive, and their number."""
        member = self.members[name]
        local = self._read(member.header, 30)
        if local[:4] != _LOCAL:
            raise ValueError(f"damaged ZIP archive: {name} has no header")
        return member.header + 30 + sum(struct.unpack_from("<HH", local, 26)), member.packed

    def read(self, name: str) -> bytes:
        """A whole member, for small ones such as indexes."""
        packed = self._read(*self.range_of(name))
        return packed if self.members[name].method == 0 else zlib.decompress(packed, -15)

    def read_range(self, name: str, offset: int, length: int) -> bytes:
        """Part of a stored member."""
        if self.members[name].method != 0:
            raise ValueError(f"{name} is compressed as a whole and has no ranges")
        return self._read(self.range_of(name)[0] + offset, length)


def _with_zip64(extra: bytes, *fields: int) -> list[int]:
    """Fields that are full in the entry, from the ZIP64 part of its extra data."""
    values, at = list(fields), 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(wide) if v == _FULL32 else v for v in values]
        at += 4 + length
    return values
