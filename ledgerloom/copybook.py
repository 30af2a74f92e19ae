"""Record layouts from COBOL copybook text.

A copybook is the schema of a fixed-length extract: names, storage formats,
sizes and nesting.  This module understands the subset the extracts use and
turns it into a small tree of :class:`Item` and :class:`Group` nodes with byte
offsets, computed once on the driver.  Decoding and encoding happen elsewhere,
as Spark expressions built from this tree.

Supported: levels 01-49, ``PIC``/``PICTURE`` with ``X``, ``9``, ``S`` and
``V`` (with repeat counts), ``USAGE`` ``DISPLAY``, ``COMP``/``BINARY`` and
``COMP-3``/``PACKED-DECIMAL``, ``OCCURS n [TIMES]``, ``REDEFINES`` and
``FILLER``.  Fixed source format is assumed: columns 1-6 and 73-80 are
ignored and a ``*`` or ``/`` in column 7 marks a comment line; ``*>`` starts an
inline comment.  Anything else is rejected, because skipping an unknown clause
would silently shift every later offset.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import types as T


class CopybookError(ValueError):
    """The copybook uses a clause or form this reader does not support."""


@dataclass(frozen=True)
class Item:
    """An elementary field."""

    name: str
    kind: str  # "text", "display", "packed" or "binary"
    offset: int
    size: int
    digits: int = 0
    scale: int = 0
    signed: bool = False
    occurs: int | None = None
    redefines: str | None = None

    @property
    def filler(self) -> bool:
        return self.name == "filler"

    def spark_type(self) -> T.DataType:
        if self.kind == "text":
            return T.StringType()
        if self.scale > 0:
            return T.DecimalType(self.digits, self.scale)
        if self.kind == "binary":
            return T.IntegerType() if self.size <= 2 else T.LongType() if self.size <= 8 else T.DecimalType(38, 0)
        digits = self.digits
        if self.kind == "packed":
            digits = max(digits, 2 * self.size - 1)
        if digits <= 9:
            return T.IntegerType()
        if digits <= 18:
            return T.LongType()
        return T.DecimalType(min(digits, 38), 0)


@dataclass(frozen=True)
class Group:
    """A group item: containment only, its bytes are its children's."""

    name: str
    offset: int
    size: int
    children: tuple = field(default_factory=tuple)
    occurs: int | None = None
    redefines: str | None = None

    @property
    def filler(self) -> bool:
        return self.name == "filler"


@dataclass(frozen=True)
class Layout:
    """A level-01 record: its top-level children and its length in bytes."""

    name: str
    children: tuple
    length: int

    def find(self, name: str):
        """Return the node called ``name`` (snake case) anywhere in the tree."""
        stack = list(self.children)
        while stack:
            node = stack.pop(0)
            if node.name == name:
                return node
            if isinstance(node, Group):
                stack.extend(node.children)
        raise KeyError(name)


def _snake(name: str) -> str:
    return name.strip().lower().replace("-", "_")


_PIC_TOKEN = re.compile(r"([SXV9AP])(?:\((\d+)\))?")


def _parse_picture(pic: str, usage: str) -> tuple[str, int, int, int, bool]:
    """Return (kind, size, digits, scale, signed) for a PIC string and usage."""
    text = pic.upper()
    pos = 0
    symbols: list[tuple[str, int]] = []
    while pos < len(text):
        m = _PIC_TOKEN.match(text, pos)
        if not m:
            raise CopybookError(f"unsupported PIC {pic!r}")
        symbols.append((m.group(1), int(m.group(2) or 1)))
        pos = m.end()
    kinds = {s for s, _ in symbols}
    if kinds & {"A", "P"}:
        raise CopybookError(f"unsupported PIC symbol in {pic!r}")
    if "X" in kinds:
        if kinds - {"X"}:
            raise CopybookError(f"mixed alphanumeric PIC {pic!r}")
        if usage != "display":
            raise CopybookError(f"PIC {pic!r} cannot be {usage}")
        n = sum(c for _, c in symbols)
        return "text", n, 0, 0, False
    signed = False
    digits = scale = 0
    after_point = False
    for i, (sym, count) in enumerate(symbols):
        if sym == "S":
            if i != 0 or count != 1:
                raise CopybookError(f"misplaced sign in PIC {pic!r}")
            signed = True
        elif sym == "V":
            if after_point or count != 1:
                raise CopybookError(f"more than one V in PIC {pic!r}")
            after_point = True
        else:
            digits += count
            if after_point:
                scale += count
    if digits == 0 or digits > 38:
        raise CopybookError(f"PIC {pic!r} needs 1 to 38 digits")
    if usage == "display":
        if signed:
            raise CopybookError(f"signed display numbers are not supported: {pic!r}")
        return "display", digits, digits, scale, False
    if usage == "packed":
        return "packed", digits // 2 + 1, digits, scale, signed
    if digits <= 4:
        size = 2
    elif digits <= 9:
        size = 4
    elif digits <= 18:
        size = 8
    else:
        raise CopybookError(f"binary PIC {pic!r} longer than 18 digits")
    return "binary", size, digits, scale, signed


_USAGES = {
    "DISPLAY": "display",
    "COMP": "binary",
    "COMPUTATIONAL": "binary",
    "BINARY": "binary",
    "COMP-4": "binary",
    "COMPUTATIONAL-4": "binary",
    "COMP-3": "packed",
    "COMPUTATIONAL-3": "packed",
    "PACKED-DECIMAL": "packed",
}


def _source_text(text: str) -> str:
    """Keep the code area of fixed-format lines, without comments."""
    out = []
    for raw in text.splitlines():
        line = raw.expandtabs(8).rstrip("\n")
        if len(line) < 7:
            continue
        if line[6] in "*/":
            continue
        code = line[7:72]
        cut = code.find("*>")
        if cut >= 0:
            code = code[:cut]
        out.append(code)
    return "\n".join(out)


@dataclass
class _Entry:
    level: int
    name: str
    pic: str | None
    usage: str
    occurs: int | None
    redefines: str | None
    children: list = field(default_factory=list)


def _statements(text: str) -> list[list[str]]:
    body = _source_text(text)
    stmts = []
    for chunk in re.split(r"\.(?=\s|$)", body):
        tokens = chunk.split()
        if tokens:
            stmts.append(tokens)
    return stmts


def _parse_entry(tokens: list[str]) -> _Entry:
    if not tokens[0].isdigit():
        raise CopybookError(f"expected a level number, got {' '.join(tokens)!r}")
    level = int(tokens[0])
    if level in (66, 77, 88):
        raise CopybookError(f"level {level} items are not supported")
    if not 1 <= level <= 49:
        raise CopybookError(f"invalid level {level}")
    rest = tokens[1:]
    name = "FILLER"
    if rest and rest[0].upper() not in {"PIC", "PICTURE", "OCCURS", "REDEFINES", "USAGE"} | set(_USAGES):
        name = rest.pop(0)
    pic = None
    usage = "display"
    occurs = None
    redefines = None
    i = 0
    while i < len(rest):
        tok = rest[i].upper()
        if tok in ("PIC", "PICTURE"):
            i += 1
            if i < len(rest) and rest[i].upper() == "IS":
                i += 1
            if i >= len(rest):
                raise CopybookError(f"PIC without a picture in {name}")
            pic = rest[i]
        elif tok == "USAGE":
            i += 1
            if i < len(rest) and rest[i].upper() == "IS":
                i += 1
            if i >= len(rest) or rest[i].upper() not in _USAGES:
                raise CopybookError(f"unsupported USAGE in {name}")
            usage = _USAGES[rest[i].upper()]
        elif tok in _USAGES:
            usage = _USAGES[tok]
        elif tok == "OCCURS":
            i += 1
            if i >= len(rest) or not rest[i].isdigit():
                raise CopybookError(f"OCCURS needs a fixed count in {name}")
            occurs = int(rest[i])
            if occurs < 1:
                raise CopybookError(f"OCCURS count must be positive in {name}")
            if i + 1 < len(rest) and rest[i + 1].upper() == "TIMES":
                i += 1
        elif tok == "REDEFINES":
            i += 1
            if i >= len(rest):
                raise CopybookError(f"REDEFINES without a target in {name}")
            redefines = rest[i]
        else:
            raise CopybookError(f"unsupported clause {rest[i]!r} in {name}")
        i += 1
    return _Entry(level, name, pic, usage, occurs, redefines)


def _tree(entries: list[_Entry]) -> _Entry:
    root = entries[0]
    if root.level != 1:
        raise CopybookError("the first item must be a level 01 record")
    stack = [root]
    for entry in entries[1:]:
        if entry.level == 1:
            raise CopybookError("one copybook must hold one level 01 record")
        while stack and stack[-1].level >= entry.level:
            stack.pop()
        if not stack:
            raise CopybookError(f"{entry.name} has no parent")
        if stack[-1].pic is not None:
            raise CopybookError(f"{stack[-1].name} has a PIC and children")
        stack[-1].children.append(entry)
        stack.append(entry)
    return root


def _place(entry: _Entry, offset: int, usage: str, record: str | None = None):
    name = _snake(entry.name)
    usage = entry.usage if entry.usage != "display" else usage
    if entry.pic is not None:
        kind, size, digits, scale, signed = _parse_picture(entry.pic, usage)
        return Item(name, kind, offset, size, digits, scale, signed, entry.occurs, entry.redefines and _snake(entry.redefines))
    if not entry.children:
        raise CopybookError(f"group {entry.name} has no fields")
    children = []
    pos = offset
    end = offset
    by_name: dict[str, object] = {}
    for child in entry.children:
        if child.redefines:
            target = by_name.get(_snake(child.redefines))
            if target is None and _snake(child.redefines) != record:
                raise CopybookError(f"{child.name} redefines an unknown or non-sibling item {child.redefines}")
            # A view of the whole record starts where the record does.
            node = _place(child, target.offset if target else 0, usage)
        else:
            node = _place(child, pos, usage)
            pos = node.offset + _span(node)
        by_name[node.name] = node
        end = max(end, node.offset + _span(node))
        children.append(node)
    return Group(name, offset, end - offset, tuple(children), entry.occurs, entry.redefines and _snake(entry.redefines))


def _span(node) -> int:
    return node.size * (node.occurs or 1)


def parse_copybook(text: str) -> Layout:
    """Parse copybook text into a :class:`Layout` with byte offsets."""
    stmts = _statements(text)
    if not stmts:
        raise CopybookError("the copybook declares no record")
    entries = [_parse_entry(s) for s in stmts]
    root = _tree(entries)
    if root.occurs or root.redefines:
        raise CopybookError("the level 01 record cannot OCCUR or REDEFINE")
    if root.pic is not None:
        item = _place(root, 0, "display")
        return Layout(item.name, (replace(item, name=item.name),), item.size)
    group = _place(root, 0, "display", _snake(root.name))
    return Layout(group.name, group.children, group.size)
