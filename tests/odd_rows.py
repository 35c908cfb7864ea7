"""Edge-case rows for every input table. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np

from tests.tables import history, listing, quote, rate, raw_file, study, text_row

SPECIAL_CHARS_NAME = ' a/b%2F, "é"+ '


def _random_walk(seed: int, n_days: int) -> list[float]:
    return (
        100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.01, n_days))
    ).tolist()


_HALTED_CLOSES = [
    *_random_walk(1, 60),
    *[77.7] * 45,
    0.0,
    0.0,
    *_random_walk(2, 50),
    1e9,
    *_random_walk(3, 640),
]
_DUPLICATE_QUOTE = quote("LOCAL", "2022-12-20", 91.0, late_by=40)

_FEED = [
    *history("LONG", "2021-01-01", _HALTED_CLOSES),
    *history("LOCAL", "2022-03-01", _random_walk(4, 170), step=2),
    *history("local", "2022-12-01", _random_walk(5, 45)),
    *history("FLAT", "2021-01-01", [0.1] * 9, step=100),
    *history("NEGATIVE", "2022-12-28", [-5.0, -4.0, 0.0, 3.0], step=3),
    *history(SPECIAL_CHARS_NAME, "2022-12-25", _random_walk(6, 12)),
    *history("", "2022-12-27", _random_walk(7, 6)),
    *history("OLD", "1969-12-25", _random_walk(8, 12)),
    # The session's time zone skipped 2011-12-30.
    *history("007", "2011-12-29", _random_walk(9, 3)),
    quote("ONE", "2022-12-30", 5.0, volume=2**40),
    quote("NEVER", "2022-12-30", 5.0, volume=None),
    quote("NEVER", "2023-01-03", math.nan, volume=7),
    # Multiple versions of a daily quote: duplicate, tied, intraday, and newer but incomplete.
    _DUPLICATE_QUOTE,
    _DUPLICATE_QUOTE,
    quote("LOCAL", "2022-12-20", 92.0, late_by=40),
    quote(
        "LOCAL", "2022-12-22", 93.0, quote_ts=datetime(2022, 12, 22, 23, 59, 59, 999999)
    ),
    quote("LOCAL", "2022-12-24", 94.0, late_by=90, high_px=math.inf),
    quote("LOCAL", "2022-12-24", 95.0, late_by=91, low_px=-math.inf, open_px=None),
    quote("LOCAL", "2022-12-25", 96.0, late_by=92, high_px=90.0, low_px=99.0),
    quote("LOCAL", "2022-02-20", 97.0, late_by=400),
    quote("ONE", "2009-12-31", math.nan),
    quote("ONE", "2010-01-01", math.nan),
    quote("ONE", "2023-12-31", math.nan),
]

_CATALOG = [
    listing("LONG", "global", "AAA", "Long " + "Индекс " * 40),
    listing("LOCAL", "local", "AAA", "Banks & Trusts/10%"),
    listing("local", "local", None, "BANKS_& TRUSTS/10%"),
    listing("FLAT", "global", "USD", ' "Flat",  Net '),
    listing("NEGATIVE", "local", "ENDED", "_hidden"),
    listing(SPECIAL_CHARS_NAME, "local", "NO RATES", "a=b:c*[d]\0\n"),
    listing("007", "local", "usd", "007"),
    listing("ONE", "local", "USD", ".."),
    listing("", "", ""),
    listing("UNQUOTED", "local", "AAA"),
]

_STUDIES = [
    study(1, "LOCAL", ["LONG", None, "LONG", "LOCAL", "FLAT"]),
    study(2, "LONG", None),
    study(3, "FLAT", []),
    study(4, "LOCAL", ["LONG", "MISTYPED"]),
    study(5, "MISTYPED", ["LONG"]),
    study(6, "LOCAL", ["OLD"]),
    study(7, "ONE", ["LONG", "local"]),
    study(8, SPECIAL_CHARS_NAME, ["NEGATIVE", "", "LONG"]),
    study(9, "FLAT", ["LONG"]),
    study(10, "NEVER", [None]),
]

_FX = [
    rate("AAA", "2022-06-01", None),
    rate("AAA", "2022-06-03", 0.5, fx_high=math.nan),
    rate("AAA", "2022-07-01T23:30", 0.4, fx_low=math.inf),
    rate("AAA", "2022-07-01T08:00", 0.3),
    rate("AAA", "2023-01-04", 0.25, fx_close=None),
    rate("AAA", "2023-01-04", 0.2, fx_close=math.nan, fx_open=None),
    rate("ENDED", "2020-02-29", 2.0),
]

_DATES = [
    "1/2/2023",
    " 01/03/2023 ",
    "2023-01-04T23:30:00-05:00",
    "02/30/2023",
    "1/5/23",
    "",
    None,
]
_NUMBERS = [
    "1,204.50",
    "-1.2k",
    "+.5E1M",
    "7.",
    "1e999",
    "1e308B",
    "NaN",
    "1 2",
    "12d",
    "",
    None,
]

_TEXT_QUOTES = [
    *(text_row("LOCAL", day, "101.5") for day in _DATES),
    *(
        text_row("TEXT ONLY", f"3/{day}/2021", value)
        for day, value in enumerate(_NUMBERS, 1)
    ),
    text_row("TEXT ONLY", "2021-03-01", "1.5B"),
]

_HEADER = "Date,Open,High,Low,Close,Volume"


def _csv_lines(month: int, seed: int) -> str:
    daily_closes = enumerate(_random_walk(seed, 20), 1)
    return "".join(
        f"2022-{month:02}-{day:02},1,2,0.5,{close:.2f},10\n"
        for day, close in daily_closes
    )


_FILES = [
    raw_file("LOCAL", "may.csv", f"{_HEADER}\n{_csv_lines(5, 10)}{_csv_lines(6, 11)}"),
    raw_file(
        "LOCAL", "_june (2).csv", f"{_HEADER}\n{_csv_lines(6, 12)}", landed="2023-01-01"
    ),
    raw_file("LOCAL", ".august.csv", f"{_HEADER}\n{_csv_lines(8, 13)}"),
    raw_file(
        "LONG", "all.csv", f"{_HEADER}\n{_csv_lines(6, 14)}{_csv_lines(8, 15)}" * 30
    ),
    raw_file(
        "FLAT", "flat.csv", f"{_HEADER}\n2022-01-01,1,1,1,1,0\n2022-12-31,1,1,1,1,0"
    ),
    raw_file(
        SPECIAL_CHARS_NAME,
        "100% [a]:b%25.csv",
        "\N{BYTE ORDER MARK}\r\n\n"
        '"Date","Price","Open","High","Low","Vol.","Change %","a ""b"", c"\r\n'
        '"01/08/2023","1,100.00","1,005.00","1,120.00","1,000.00","950K","10%",x,surplus\r\n\r\n'
        '"01/05/2023"," 1,000 ",990,"1,010.00","980.00","31.88M"\r\n'
        '"01/05/2023","999","990","1,010.00","980.00","1m"\r\n'
        '"01/04/2023","990.00","985.00","995.00","980.00",""\r\n'
        ' \r\n,,,\r\n"01/03/2023","990.00"',
    ),
    raw_file("", ".csv", f"{_HEADER}\n2023-01-01,1,2,3,4,5\n"),
    raw_file(
        "..",
        "types.csv",
        "a,b,c,d,e,\n+1,1,2023-01-01,2023-01-01,2023-02-30\n2,NaN,,2023-01-01T01:02:03Z",
    ),
    raw_file("ONE", "empty.csv", ""),
    raw_file("ONE", "mark.csv", "\N{BYTE ORDER MARK}\r\n"),
    raw_file("ONE", "header.csv", _HEADER),
    raw_file("ONE", "two closes.csv", f"{_HEADER},Price\n2023-01-01,1,2,3,4,5,6\n"),
    raw_file("ONE", "lower.csv", f"{_HEADER.lower()}\n2023-01-01,1,2,3,4,5\n"),
    raw_file("ONE", "UPPER.CSV", f"{_HEADER}\n2023-01-01,1,2,3,4,5\n"),
]

TABLES = {
    "feed_quotes": _FEED,
    "series_catalog": _CATALOG,
    "studies": _STUDIES,
    "fx_quotes": _FX,
    "text_quotes": _TEXT_QUOTES,
    "raw_files": _FILES,
}
