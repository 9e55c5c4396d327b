"""Small fuzzed market dataset with many ties, boundary values, retries and malformed messages.

Timestamps use coarse intervals around midnight so that every boundary is hit exactly.
"""

import json
from math import inf, nan
from pathlib import Path
from random import Random

from tests import market
from tests.market import (
    DAY,
    HOUR,
    MINUTE,
    ORIGIN_MS,
    SECOND,
    LandingZone,
    Message,
    timestamp_at,
)
from wickwork.sources.tables import TOPICS

SYMBOLS = ("AAA", "AAA", "AAA", "aaa", " AAA", "青雾", "", "12", "TRADEX")

_EDGE_CASE_VALUES = (
    None,
    "",
    "n/a",
    "NaN",
    "0",
    0,
    -3,
    " 1",
    "1e2",
    2.5,
    True,
    "true",
    [],
    {},
    [7],
)
_MALFORMED_PAYLOADS = (
    None,
    b"",
    b"  ",
    b"{}",
    b"[]",
    b"null",
    b"text",
    b'{"symbol": "A\xff"}',
    b"{'a': 1}",
)


def write_fuzzed_market_data(folder: Path, seed: int = 0) -> str:
    """Write each table as three files of shuffled rows and return the landing zone path."""
    rng = Random(seed)
    streams = (
        _generate_trades(rng),
        _generate_depth_updates(rng),
        _generate_klines(rng),
        _generate_other_messages(rng),
    )
    tables = {
        f"{topic}_topic": _records(rng, topic, messages)
        for topic, messages in zip(TOPICS, streams)
    }
    tables["collector_runs"], tables["socket_frames"] = _generate_runs_and_frames(rng)
    tables["group_commits"] = _commits(rng)
    tables["candle_history"] = _generate_history(rng)
    landing = LandingZone(folder)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            landing.add(name, rows[part::3])
    return landing.path


def _random_time(rng: Random) -> int:
    session_offset_ms = rng.choice([0, 0, 0, 0, 61 * MINUTE, DAY, -4 * DAY])
    jitter_ms = rng.choice([0, 0, 0, -1, 1, 100, 200, 301, SECOND])
    return session_offset_ms + rng.randrange(-24, 24) * 10 * SECOND + jitter_ms


def _generate_trades(rng: Random) -> list[Message]:
    messages = []
    for _ in range(900):
        ms = _random_time(rng)
        price = rng.choice(["100", "100.0", "100.25", "100.5", "101", "99.5"])
        quantity = rng.choice([0.5, 0.5, 1, 1, 1, 2, 2, 3] * 4 + [500, 1000, 30_000])
        delay = rng.choice(
            [0, 0, 0, 0, 40, -2 * MINUTE, 2 * MINUTE, 2 * MINUTE + 1, 2 * HOUR]
        )
        maker = rng.choice([True, True, True, False, None])
        symbol = rng.choice(SYMBOLS)
        messages.append(
            market.trade(ms, price, quantity, symbol, maker, sent=ms + delay)
        )
    sparse_trades = [
        market.trade(minute * MINUTE, 5, 2, "SOLO") for minute in (0, 1, 2, 63, 125)
    ]
    return messages + sparse_trades


def _generate_depth_updates(rng: Random) -> list[Message]:
    def generate_levels(prices: list[str]) -> list[tuple]:
        count = rng.randrange(4)
        return [
            (rng.choice(prices), rng.choice([0, 0, 1, 2.5, 5000])) for _ in range(count)
        ]

    bids = ["99", "99.0", "99.5", "100", "98"]
    asks = ["100", "100.5", "101", "101.00"]
    return [
        market.depth(
            _random_time(rng),
            generate_levels(bids),
            generate_levels(asks),
            rng.choice(SYMBOLS),
        )
        for _ in range(400)
    ]


def _generate_klines(rng: Random) -> list[Message]:
    messages = []
    for _ in range(300):
        interval = rng.choice(["1m"] * 5 + ["3m", "5m", "1h", "1w", "1M", "7m"])
        start = rng.randrange(-4, 6) * MINUTE + rng.choice([0] * 9 + [1_500])
        ohlcv = (5, 5, 5, 5, rng.choice([0, 2, 2, 2, 4, 6]))
        symbol = rng.choice((*SYMBOLS, "SOLO", "SOLO", "SOLO"))
        is_closed = rng.random() < 0.7
        sent_ms = start + rng.choice([1, 1, 2]) * MINUTE
        messages.append(
            market.make_kline(start, ohlcv, is_closed, interval, symbol, sent_ms)
        )
    return messages


def _generate_other_messages(rng: Random) -> list[Message]:
    def generate_message(ms: int, symbol: str) -> Message:
        price = rng.choice([99.5, 100, 100.5])
        funding = {
            "r": rng.choice(["0.0001", "-0.0002"]),
            "T": ORIGIN_MS + ms // HOUR * HOUR,
        }
        funding["T"] += rng.choice([0, HOUR, 8 * HOUR])
        payloads = {
            "markPrice@1s": {"p": price, **funding},
            "fundingRate": funding,
            "ticker": {"c": price, "v": "12", "P": "-1.5"},
            "miniTicker": {"c": price, "v": "12"},
            "openInterest": {"oi": rng.randrange(9)},
            "takerLongShortRatio": {"lsr": "1.25"},
            "bookticker": {"b": "1", "a": "2"},
        }
        return rng.choice(
            [
                market.make_quote(ms, price, 100, symbol),
                market.make_liquidation(
                    ms, price, 2, rng.choice(["SELL", "BUY", "sell"]), symbol
                ),
                market.make_envelope(ms, *rng.choice(list(payloads.items())), symbol),
            ]
        )

    return [
        generate_message(_random_time(rng), rng.choice(SYMBOLS)) for _ in range(900)
    ]


def _corrupt_payload(rng: Random, value: bytes) -> bytes | None:
    """Randomly truncate, extend, reformat or replace the payload, or drop or replace one field."""
    document = node = json.loads(value)
    while True:
        key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
        if not (node[key] and isinstance(node[key], dict | list)) or rng.random() < 0.2:
            break
        node = node[key]
    if rng.random() < 0.3:
        del node[key]
    else:
        node[key] = rng.choice(_EDGE_CASE_VALUES)
    mutated_json = json.dumps(
        document, ensure_ascii=False, indent=rng.choice([None, 1])
    ).encode()
    raw_mutations = (
        rng.choice(_MALFORMED_PAYLOADS),
        value[:-1],
        value + b"}",
        value + value,
        value + b"\n",
    )
    return mutated_json if rng.random() < 0.7 else rng.choice(raw_mutations)


def _records(rng: Random, topic: str, messages: list[Message]) -> list[tuple]:
    last_offsets = {0: 0, 1: 2**32 - 50, 5: 65_500}
    rows = []
    for message in sorted(
        messages, key=lambda message: message.ms + rng.randrange(SECOND)
    ):
        value = (
            _corrupt_payload(rng, message.value)
            if rng.random() < 0.15
            else message.value
        )
        key = rng.choice([message.key] * 20 + [None, b"\xff"])
        partition = rng.choice(list(last_offsets))
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            last_offsets[partition] += rng.choice([1] * 30 + [2, 200_000])
            rows.append(
                (
                    key,
                    value,
                    topic,
                    partition,
                    last_offsets[partition],
                    timestamp_at(message.ms),
                    0,
                )
            )
    return rows


def _generate_runs_and_frames(rng: Random) -> tuple[list[tuple], list[tuple]]:
    feeds = ["depth@100ms", "aggTrade", "kline_1m", "bookTicker", "Trade", None]
    runs = [
        (
            run_id,
            rng.choice(SYMBOLS),
            rng.choices(feeds, k=rng.randrange(4)),
            timestamp_at(0),
            rng.choice(
                [None, timestamp_at(0), timestamp_at(-5), timestamp_at(7_500.25)]
            ),
        )
        for run_id in range(12)
    ]
    frames = []
    for frame_id in range(400):
        stream = f"{rng.choice(SYMBOLS).lower()}@{rng.choice(feeds)}"
        data = {"z": 1, "p": "x" * rng.choice([1, 1, 600]), "b": [[1.5, None]]}
        payload = json.dumps(
            {"stream": stream, "data": data}, ensure_ascii=False
        ).encode()
        payload = _corrupt_payload(rng, payload) if rng.random() < 0.3 else payload
        received_at = timestamp_at(
            rng.randrange(-4, 40) * 250 + rng.choice([0, 0, 0.001, -0.001])
        )
        run_id = rng.choice([0, 0, 0, *range(10), 99])
        frame_text = None if payload is None else payload.decode(errors="replace")
        frames.append((frame_id, run_id, received_at, frame_text))
    return runs, frames


def _commits(rng: Random) -> list[tuple]:
    return [
        (
            commit_id,
            rng.choice(["candles-1m", "Candles-1m", "depth-reader"]),
            rng.choice(["trade", "trade", "depth", "gone"]),
            rng.choice([0, 1, 5, 9]),
            rng.choice([None, 0, 40, 65_536, 200_090, 2**32, 2**32 + 30, 2**40]),
            timestamp_at(_random_time(rng)),
        )
        for commit_id in range(200)
    ]


def _generate_history(rng: Random) -> list[tuple]:
    minutes = [
        start + step for start in (-60 * 1440 - 40, -30, 3 * 1440) for step in range(70)
    ]
    market_returns = {minute: rng.gauss(0, 0.002) for minute in minutes}
    rows = []
    exposures = {"AAA": 1, "aaa": 1, "青雾": 0.5, "BBB": -1, "FLAT": 0, None: 1}
    for symbol, beta in exposures.items():
        close = 100.0
        for minute in minutes:
            prev_close = close
            close *= 1 + beta * (market_returns[minute] + rng.gauss(0, 0.001))
            for batch_id in rng.choice([[5]] * 12 + [[], [2, 5]]):
                ohlcv = [
                    prev_close,
                    max(prev_close, close),
                    min(prev_close, close),
                    close,
                    batch_id,
                ]
                if rng.random() < 0.05:
                    ohlcv[rng.randrange(5)] = rng.choice([None, 0.0, nan, inf, -1.0])
                row = (
                    batch_id,
                    timestamp_at(minute * MINUTE),
                    symbol,
                    *ohlcv,
                    rng.randrange(9),
                )
                rows += [row] * rng.choice([1] * 12 + [2])
    return rows
