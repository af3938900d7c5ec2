"""Column-name normalisation."""

from __future__ import annotations

import re

_RUN = re.compile(r"[^0-9a-zA-Z_]+")


def normalize_name(name: str) -> str:
    """Each run of characters other than ASCII letters, digits and ``_``
    becomes one ``_``; outer ``_`` are stripped; the result is lower case.
    ``Purchase Amount (USD)`` becomes ``purchase_amount_usd``."""
    return _RUN.sub("_", name).strip("_").lower()


def normalized_names(names: list[str]) -> list[str]:
    """Normalise every name; two names that collide are an error."""
    out = [normalize_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return out
