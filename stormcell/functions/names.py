"""Scan identity parsed from file names.

Scan files are named ``[processed_]PREFIX_YYMMDD_HHMMSS_STATION_...nc``.
Everything here is a native column expression, so it runs inside
whole-stage code generation and can be pushed next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROCESSED_PREFIX = "processed_"
# Station codes the batch scorer accepts start with one of these letters.
ACCEPTED_STATION_LETTERS = ("K", "P", "T")

_DATE_TOKEN = r"_(\d{6})_"
_DATE_TIME_TOKENS = r"_(\d{6})_(\d{6})_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_scan_file(name) -> Column:
    """True for names ending in ``.nc`` (case matters); side files are false."""
    return _col(name).endswith(".nc")


def scan_date(name) -> Column:
    """First ``_DDDDDD_`` group read as 20YY-MM-DD; NULL when absent or not a real date."""
    token = F.regexp_extract(_col(name), _DATE_TOKEN, 1)
    return F.when(token != "", F.try_to_date(F.concat(F.lit("20"), token), "yyyyMMdd"))


def scan_timestamp(name) -> Column:
    """First ``_DDDDDD_DDDDDD_`` pair as a UTC timestamp; NULL when absent or invalid."""
    c = _col(name)
    d = F.regexp_extract(c, _DATE_TIME_TOKENS, 1)
    t = F.regexp_extract(c, _DATE_TIME_TOKENS, 2)
    return F.when(d != "", F.try_to_timestamp(F.concat(F.lit("20"), d, t), F.lit("yyyyMMddHHmmss")))


def format_utc(ts) -> Column:
    """Timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` (the stored prediction format)."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def strip_processed(name) -> Column:
    return F.replace(_col(name), F.lit(PROCESSED_PREFIX), F.lit(""))


def station_token(name) -> Column:
    """Fourth ``_`` token of the name once every ``processed_`` is removed."""
    return F.get(F.split(strip_processed(name), "_"), 3)


def is_accepted_station(code) -> Column:
    """Exactly four characters, starting with K, P or T (upper case)."""
    c = _col(code)
    return (F.length(c) == 4) & F.substring(c, 1, 1).isin(*ACCEPTED_STATION_LETTERS)


def radar_id(name) -> Column:
    """Strict station code of a scan name: NULL unless it is an accepted code."""
    tok = station_token(name)
    return F.when(is_accepted_station(tok), tok)


def _lenient_tokens(name):
    c = _col(name)
    prefixed = F.when(c.startswith(PROCESSED_PREFIX), c).otherwise(F.concat(F.lit(PROCESSED_PREFIX), c))
    parts = F.split(prefixed, "_")
    return F.get(parts, 3), F.get(parts, 4)


def _valid_hhmmss(tok: Column) -> Column:
    return (tok.rlike(r"^\d{6}$")
            & (F.substring(tok, 1, 2).cast("int") < 24)
            & (F.substring(tok, 3, 2).cast("int") < 60)
            & (F.substring(tok, 5, 2).cast("int") < 60))


def lenient_ok(name) -> Column:
    time_tok, station = _lenient_tokens(name)
    return station.isNotNull() & time_tok.isNotNull() & _valid_hhmmss(time_tok)


def lenient_radar(name) -> Column:
    """Fifth token of the ``processed_``-prefixed name, unchecked; ``UNKNOWN`` on failure."""
    time_tok, station = _lenient_tokens(name)
    return F.when(lenient_ok(name), station).otherwise(F.lit("UNKNOWN"))


def lenient_time(name) -> Column:
    """Fourth token of the prefixed name as ``HH:MM:SS``; NULL on failure."""
    time_tok, _ = _lenient_tokens(name)
    return F.when(lenient_ok(name), F.concat_ws(":", F.substring(time_tok, 1, 2),
                                                 F.substring(time_tok, 3, 2),
                                                 F.substring(time_tok, 5, 2)))


def year_dir(path) -> Column:
    """The four-digit directory directly above the file name, as int (NULL if none)."""
    tok = F.regexp_extract(_col(path), r"(?:^|/)(\d{4})/[^/]*$", 1)
    return F.when(tok != "", tok.cast("int"))
