"""Column expressions over URLs, evaluated inside the JVM.

Everything here is built from Spark's regular-expression and string
functions, so it runs in whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status codes that redirect when a Location header is present.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)

# Schemes the prober is allowed to request.
PROBED_SCHEMES = ("http", "https")

# Components of a URI reference, as in RFC 3986 appendix B.
_URI = r"^(([^:/?#]+):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"
_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scheme(url) -> Column:
    """Lower-cased scheme, or NULL when the URL has none."""
    u = _col(url)
    s = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    return F.when(s != "", F.lower(s))


def authority(url) -> Column:
    """Text after the first ``://`` up to the next ``/``, ``?``, ``#`` or the end.

    NULL when the URL contains no ``://``.
    """
    u = _col(url)
    return F.when(F.instr(u, "://") > 0, F.regexp_extract(u, r"://([^/?#]*)", 1))


def host(url) -> Column:
    """Lower-cased host: the authority without ``user@`` and ``:port``.

    ``www.`` is kept; a URL without ``://`` has a NULL host.
    """
    a = authority(url)
    no_user = F.regexp_replace(a, r"^.*@", "")
    return F.lower(F.regexp_replace(no_user, r":[0-9]*$", ""))


def is_probed_scheme(url) -> Column:
    return F.coalesce(scheme(url).isin(*PROBED_SCHEMES), F.lit(False))


def is_redirect(status, location) -> Column:
    """True when a response with this status and absolute location redirects."""
    return F.coalesce(_col(status).isin(*REDIRECT_STATUSES) & _col(location).isNotNull(), F.lit(False))


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4: drop ``.`` segments, and ``..`` with the one before it."""
    segments = F.split(path, "/")
    none = F.array().cast("array<string>")
    kept = F.aggregate(
        F.slice(segments, F.lit(2), F.size(segments) - 1),
        none,
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, F.lit(1), F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    # A dot segment at the end names a directory.
    closed = F.when(F.element_at(segments, -1).isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(closed, "/"))).otherwise(path)


def _split_path(ref: Column):
    """Path, and the ``?query#fragment`` tail, of a reference."""
    path = F.regexp_extract(ref, r"^([^?#]*)", 1)
    tail = F.regexp_extract(ref, r"^[^?#]*(.*)$", 1)
    return path, tail


def resolve_location(base, location) -> Column:
    """Absolute target of a ``Location`` header sent for ``base``.

    Follows RFC 3986 section 5.2: absolute references are kept unchanged;
    ``//host/path``, ``/path``, ``?query``, ``#frag`` and ``path`` forms are
    resolved against the base URL. NULL or empty locations give NULL.
    """
    b = _col(base)
    loc = _col(location)
    b_scheme = F.regexp_extract(b, _URI, 2)
    b_has_auth = F.regexp_extract(b, _URI, 3) != ""
    b_auth = F.regexp_extract(b, _URI, 4)
    b_path = F.regexp_extract(b, _URI, 5)
    b_no_frag = F.regexp_extract(b, r"^([^#]*)", 1)
    prefix = F.concat(b_scheme, F.lit(":"), F.when(b_has_auth, F.concat(F.lit("//"), b_auth)).otherwise(F.lit("")))

    loc_path, loc_tail = _split_path(loc)
    # "path" form: merge with the base path's directory.
    merged_dir = F.when(b_has_auth & (b_path == ""), F.lit("/")).otherwise(F.regexp_extract(b_path, r"^(.*/)?", 1))
    relative = F.concat(prefix, _remove_dot_segments(F.concat(merged_dir, loc_path)), loc_tail)
    # "//host/path" form keeps its authority and takes the base scheme.
    net_auth = F.regexp_extract(loc, r"^//([^/?#]*)", 1)
    net_rest = F.regexp_extract(loc, r"^//[^/?#]*(.*)$", 1)
    net_path, net_tail = _split_path(net_rest)
    network = F.concat(b_scheme, F.lit("://"), net_auth, _remove_dot_segments(net_path), net_tail)
    absolute_path = F.concat(prefix, _remove_dot_segments(loc_path), loc_tail)
    query_only = F.concat(prefix, b_path, loc)
    fragment_only = F.concat(b_no_frag, loc)
    return (
        F.when(loc.isNull() | (loc == ""), F.lit(None).cast("string"))
        .when(loc.rlike(_HAS_SCHEME), loc)
        .when(loc.startswith("//"), network)
        .when(loc.startswith("/"), absolute_path)
        .when(loc.startswith("?"), query_only)
        .when(loc.startswith("#"), fragment_only)
        .otherwise(relative)
    )


def normal_url(url) -> Column:
    """Trivial-spelling normal form of a posted URL.

    Trims white space; for URLs with ``://`` also lower-cases the scheme and
    host and removes one trailing ``/``. Path, query and fragment keep case.
    """
    u = F.regexp_replace(_col(url), r"^\s+|\s+$", "")
    head = F.regexp_extract(u, r"(?s)^(.*?://[^/?#]*)", 1)
    rest = F.regexp_extract(u, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    lowered = F.concat(F.lower(head), rest)
    no_slash = F.regexp_replace(lowered, r"/$", "")
    return F.when(F.instr(u, "://") > 0, no_slash).otherwise(u)


def media_type(content_type) -> Column:
    """Media type of a Content-Type header: before ``;``, trimmed, lower-cased.

    NULL or empty gives ``unknown``.
    """
    base = F.lower(F.regexp_replace(F.substring_index(_col(content_type), ";", 1), r"^\s+|\s+$", ""))
    return F.when(base.isNull() | (base == ""), F.lit("unknown")).otherwise(base)
