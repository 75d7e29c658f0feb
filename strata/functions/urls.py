"""Web addresses: resolving references against the page that holds them (RFC 3986, section 5.2)."""

from __future__ import annotations

import re

# scheme, authority, path, query; the fragment is not kept
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.DOTALL)


def without_dots(path: str) -> str:
    """``path`` with its ``.`` and ``..`` segments carried out."""
    kept: list[str] = []
    segments = path.split("/")
    for place, segment in enumerate(segments):
        if segment == ".." and kept not in ([], [""]):
            kept.pop()
        if segment not in (".", ".."):
            kept.append(segment)
        elif place == len(segments) - 1:
            kept.append("")
    return "/".join(kept)


def resolve(base: str, reference: str) -> str:
    """The address that ``reference`` means on the page ``base``, without fragment. White space
    around it is dropped; everything else stays as written."""
    scheme, authority, path, query = _PARTS.match(reference.strip()).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query = _PARTS.match(base).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            elif path.startswith("/"):
                path = without_dots(path)
            elif base_authority is not None and not base_path:
                path = without_dots("/" + path)
            else:
                path = without_dots(base_path[:base_path.rfind("/") + 1] + path)
        else:
            path = without_dots(path)
    else:
        path = without_dots(path)
    return "".join(("" if scheme is None else scheme + ":", "" if authority is None else "//" + authority, path,
                    "" if query is None else "?" + query))
