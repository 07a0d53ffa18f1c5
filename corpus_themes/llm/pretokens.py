"""Pre-tokens of a byte-level BPE tokenizer, and its files.

A ``tokenizers`` file of the byte-level kind splits a text first at its special
tokens, then into pre-tokens: words with their leading space, numbers, runs of
other signs and white space.  Merges never cross a pre-token, so its pieces do
not depend on the text around it.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import regex

# The split pattern of byte-level BPE; \s is spelled out as Unicode white space.
PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# The same pattern for texts without characters above U+00FF, which the standard
# library matches faster: letters, numbers and white space of that range are listed.
_L, _N, _S = "A-Za-z\\xaa\\xb5\\xba\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff", "0-9\\xb2\\xb3\\xb9\\xbc-\\xbe", "\\t-\\r \\x85\\xa0"
LATIN_PATTERN = re.compile(
    rf" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def _split(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return PATTERN.findall(text)
    return LATIN_PATTERN.findall(text)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, read once on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as source:
        spec = source.read()
    parts = json.loads(spec)
    kind = (parts.get("pre_tokenizer") or {}).get("type")
    if parts["model"]["type"] != "BPE" or kind != "ByteLevel" or parts.get("normalizer"):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalizer")
    return spec


@lru_cache(maxsize=4)
def special_tokens(spec: str) -> tuple[dict[str, int], regex.Pattern | None]:
    """Special strings with their ids, and a pattern that finds them (longest first)."""
    ids = {t["content"]: t["id"] for t in json.loads(spec)["added_tokens"]}
    names = sorted(ids, key=len, reverse=True)
    return ids, regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None


def pretokens(text: str, specials: dict[str, int], finder: regex.Pattern | None) -> list[str]:
    """The pre-tokens of a text in order; special strings stand for themselves."""
    if finder is None or not finder.search(text):
        return _split(text)
    found = []
    for part in finder.split(text):
        found += [part] if part in specials else _split(part)
    return found
