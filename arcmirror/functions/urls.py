"""The address that an HTTP client really requests for a URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scheme, user, host (with port), path, and query of a web address.
WEB_ADDRESS = r"(?is)^[\s\p{Z}]*(https?)://([^/?#]*@)?([^/?#@:][^/?#@]*)([^?#]*)(\?[^#]*)?(?:#.*)?$"
#: Escapes of ASCII letters, digits and -._~, which need none.
NEEDLESS_ESCAPE = "(?i)^%(4[1-9a-f]|5[0-9a]|6[1-9a-f]|7[0-9a]|3[0-9]|2[de]|5f|7e)"
#: Signs that stand for themselves in a path or query, besides letters, digits and -._*
PLAIN_SIGNS = "~!$&'()+,;=:@/?"


def _escaped(part: Column) -> Column:
    """A path or query with exactly the escapes that it needs."""
    one = F.lit(1)

    def tidy(piece: Column) -> Column:
        sign = F.char(F.conv(piece.substr(F.lit(2), F.lit(2)), 16, 10).cast("int"))
        rest = piece.substr(F.lit(4), F.length(piece))
        return (F.when(piece.rlike(NEEDLESS_ESCAPE), F.concat(sign, rest))
                .when(piece.startswith("%"), F.concat(F.upper(piece.substr(one, F.lit(3))), rest)).otherwise(piece))

    kept = F.when(~part.contains("%"), part).when(part.rlike("%(?![0-9A-Fa-f]{2})"), F.replace(part, F.lit("%"), F.lit("%25"))) \
        .otherwise(F.array_join(F.transform(F.split(part, "(?=%)"), tidy), ""))
    # Form encoding escapes too much and turns spaces into '+'; undo both.
    encoded = F.replace(F.url_encode(kept), F.lit("+"), F.lit("%20"))
    for sign in PLAIN_SIGNS + "%":
        encoded = F.replace(encoded, F.lit(f"%{ord(sign):02X}"), F.lit(sign))
    return F.when(kept.rlike(r"[^A-Za-z0-9\-._~!$&'()*+,;=:@/?%]"), encoded).otherwise(kept)


def _without_dots(path: Column) -> Column:
    """A path whose '.' and '..' segments are resolved, never above its start."""
    def step(done: Column, segment: Column) -> Column:
        return (F.when(segment == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
                .when(segment == ".", done).otherwise(F.concat(done, F.array(segment))))

    segments = F.split(path.substr(F.lit(2), F.length(path)), "/", -1)
    ended = F.when(F.element_at(segments, -1).isin(".", ".."), F.concat(segments, F.array(F.lit("")))).otherwise(segments)
    resolved = F.concat(F.lit("/"), F.array_join(F.aggregate(ended, F.array().cast("array<string>"), step), "/"))
    return F.when(path.rlike(r"/\.\.?(/|$)"), resolved).otherwise(F.when(path == "", "/").otherwise(path))


def request_url(url: Column) -> Column:
    """``url`` as an HTTP client sends it, null unless it is a web address.

    Scheme and host are lower case (a host outside ASCII in its IDNA form), dot
    segments are resolved, and path and query are percent-encoded where needed.
    Escapes stay, in upper case, unless their sign needs none; a path or query with
    a stray '%' has all of its '%' encoded.  Dots are resolved as written, before
    any escape is decoded.  Fragments are dropped.
    """
    def part(k: int) -> Column:
        return F.regexp_extract(url, WEB_ADDRESS, k)

    host = F.when(part(3).rlike(r"[^\x00-\x7F]"), F.call_function("try_reflect", F.lit("java.net.IDN"), F.lit("toASCII"), part(3))).otherwise(part(3))
    return F.when(url.rlike(WEB_ADDRESS), F.concat(
        F.lower(part(1)), F.lit("://"), part(2), F.lower(host), _escaped(_without_dots(part(4))), _escaped(part(5))))
