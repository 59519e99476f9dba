"""Plain-Python statement of the job, used as the expected value in tests."""

from __future__ import annotations

HEADER = "source_address;source_city;target_address;target_city"


def reason(n: int) -> str:
    if n == 1:
        return (
            "__new__() missing 3 required positional arguments: "
            "'source_city', 'target_address', and 'target_city'"
        )
    if n == 2:
        return "__new__() missing 2 required positional arguments: 'target_address' and 'target_city'"
    if n == 3:
        return "__new__() missing 1 required positional argument: 'target_city'"
    return f"__new__() takes 5 positional arguments but {n + 1} were given"


def parse(line: str):
    """('header', None) | ('record', fields) | ('error', reason)."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == HEADER:
        return "header", None
    fields = line.split(";")
    if len(fields) == 4:
        return "record", fields
    return "error", reason(len(fields))


def load_dictionary(entries):
    """entries: (entry_no, entry) pairs; later entry wins."""
    out = {}
    for _, entry in sorted(entries):
        key, value = entry.split("=")
        out[key.strip()] = value.strip()
    return out


def clean(text, mapping=None):
    if text is None:
        return None
    text = text.lower().strip()
    if mapping:
        text = " ".join(mapping.get(w, w) for w in text.split(" "))
    return text
