"""Keyed state machines for ``groupBy(key).transformWithStateInPandas``.

Within a micro-batch a key's rows may arrive in several chunks and in any
order, so each processor gathers the chunks and sorts them by the arrival
order column before replaying them against its state.  Input column names
must not start with an underscore (the grouped input drops such columns).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    chunks = [c for c in rows if len(c)]
    if not chunks:
        return pd.DataFrame()
    return pd.concat(chunks, ignore_index=True).sort_values(order, kind="stable", ignore_index=True)


class RunningCount(StatefulProcessor):
    """Count so far per key, emitted for every row: ``(*order, key, n)``."""

    def __init__(self, key: str, order: list[str]):
        self.key, self.order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, self.order)
        if pdf.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        n = start + np.arange(1, len(pdf) + 1, dtype=np.int64)
        self.count.update((int(n[-1]),))
        yield pd.DataFrame({**{c: pdf[c] for c in self.order}, self.key: pdf[self.key], "n": n})

    def close(self) -> None:
        pass


class PreviousValueAlert(StatefulProcessor):
    """Rows whose value differs from the key's previous value by more than ``threshold``.

    State: the key's last value.  Without a ``seed`` the first row never
    alerts; with one, the first row is compared with the seed.
    """

    def __init__(self, key: str, order: str, value: str, threshold: float, seed: float | None = None):
        self.key, self.order, self.value = key, order, value
        self.threshold, self.seed = threshold, seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        first = self.last.get()[0] if self.last.exists() else self.seed
        values = pdf[self.value].astype(float)
        prev = values.shift(1)
        prev.iloc[0] = np.nan if first is None else first
        self.last.update((float(values.iloc[-1]),))
        hit = prev.notna() & ((values - prev).abs() > self.threshold)
        yield pd.DataFrame({self.order: pdf[self.order][hit], self.key: pdf[self.key][hit],
                            f"prev_{self.value}": prev[hit], self.value: values[hit]})

    def close(self) -> None:
        pass


class BoundedHistory(StatefulProcessor):
    """The key's last ``n`` values (oldest first) attached to every row; state never holds more than ``n``."""

    def __init__(self, key: str, order: str, value: str, n: int):
        self.key, self.order, self.value, self.n = key, order, value, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState(
            "recent", StructType([StructField("values", ArrayType(DoubleType()))]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        window = list(self.recent.get()[0]) if self.recent.exists() else []
        out = []
        for v in pdf[self.value].astype(float):
            window = (window + [v])[-self.n:]
            out.append(list(window))
        self.recent.update((window,))
        yield pd.DataFrame({self.order: pdf[self.order], self.key: pdf[self.key], "history": out})

    def close(self) -> None:
        pass


class CountChangelog(StatefulProcessor):
    """A retract changelog of the running count: ``(false, k-1)`` then ``(true, k)`` per row."""

    def __init__(self, key: str, order: str):
        self.key, self.order = key, order

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        k0 = self.count.get()[0] if self.count.exists() else 0
        ks = k0 + np.arange(1, len(pdf) + 1, dtype=np.int64)
        self.count.update((int(ks[-1]),))
        adds = pd.DataFrame({self.order: pdf[self.order], self.key: pdf[self.key], "is_add": True, "cnt": ks})
        retracts = adds[ks > 1].assign(is_add=False, cnt=ks[ks > 1] - 1)
        yield pd.concat([retracts, adds], ignore_index=True)

    def close(self) -> None:
        pass


class RiseAlert(StatefulProcessor):
    """Rise alerts with a deadline per key, on a recorded processing-time clock.

    State: the last value (0.0 before the first row) and at most one deadline
    (microseconds).  Rows are replayed in arrival order; a deadline reached
    by a later row of the same key fires inline, one reached by another key's
    row fires as an event-time timer once the clock watermark passes it.
    Run with ``withWatermark(clock, "0 seconds")`` and time mode ``EventTime``.
    """

    def __init__(self, key: str, order: str, value: str, clock: str, interval_s: int):
        self.key, self.order, self.value, self.clock = key, order, value, clock
        self.interval_us = int(interval_s) * 1_000_000
        self.interval_s = int(interval_s)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("rise", StructType([
            StructField("last", DoubleType()), StructField("deadline", LongType()),
            StructField("armed", BooleanType())]))

    def _emit(self, key, deadlines: list[int]) -> pd.DataFrame:
        return pd.DataFrame({self.key: [key] * len(deadlines),
                             "fired_at": pd.to_datetime(deadlines, unit="us", utc=True),
                             "interval_s": np.full(len(deadlines), self.interval_s, dtype=np.int32)})

    def _timer_ms(self, deadline_us: int) -> int:
        return -(-deadline_us // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        last, deadline, armed = self.state.get() if self.state.exists() else (0.0, 0, False)
        fired = []
        old = deadline if armed else None
        clocks = pd.to_datetime(pdf[self.clock], utc=True).astype("int64") // 1000
        for t, v in zip(clocks.to_numpy(), pdf[self.value].astype(float).to_numpy()):
            t = int(t)
            if armed and t >= deadline:
                fired.append(deadline)
                armed = False
            if v > last and not armed:
                deadline, armed = t + self.interval_us, True
            elif v < last:
                armed = False
            last = float(v)
        if old is not None and (not armed or deadline != old):
            self.handle.deleteTimer(self._timer_ms(old))
        if armed and deadline != old:
            self.handle.registerTimer(self._timer_ms(deadline))
        self.state.update((last, int(deadline), armed))
        if fired:
            yield self._emit(key[0], fired)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.state.exists():
            return
        last, deadline, armed = self.state.get()
        if armed:
            self.state.update((last, int(deadline), False))
            yield self._emit(key[0], [int(deadline)])

    def close(self) -> None:
        pass


class PreviousValue(StatefulProcessor):
    """Every row with the key's previous value (value state: read, then update)."""

    def __init__(self, key: str, order: str, value: str):
        self.key, self.order, self.value = key, order, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        values = pdf[self.value].astype(float)
        prev = values.shift(1)
        prev.iloc[0] = self.last.get()[0] if self.last.exists() else np.nan
        self.last.update((float(values.iloc[-1]),))
        yield pd.DataFrame({self.order: pdf[self.order], self.key: pdf[self.key], self.value: values,
                            f"prev_{self.value}": prev})

    def close(self) -> None:
        pass


class LatestBySubkey(StatefulProcessor):
    """The latest value per sub-key of each key, kept in map state; emits the key's whole map."""

    def __init__(self, key: str, order: str, subkey: str, value: str):
        self.key, self.order, self.subkey, self.value = key, order, subkey, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import StringType
        self.latest = handle.getMapState("latest", StructType([StructField("sub", StringType())]),
                                         StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        last = pdf.groupby(self.subkey, sort=False)[self.value].last()
        for sub, v in last.items():
            self.latest.updateValue((str(sub),), (float(v),))
        entries = {k[0]: v[0] for k, v in self.latest.iterator()}
        yield pd.DataFrame({self.key: [key[0]], "latest": [entries]})

    def close(self) -> None:
        pass


class EventDeadlines(StatefulProcessor):
    """Event-time deadlines per key: register or delete ``ts + delay``; expired ones are emitted.

    Timers are registered in event time (milliseconds); a deadline whose last
    action was a registration fires once the watermark passes it.
    """

    def __init__(self, key: str, order: str, ts: str, register: str, delay: int):
        self.key, self.order, self.ts, self.register, self.delay = key, order, ts, register, delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        registered = set(self.handle.listTimers())
        for t, reg in zip(pdf[self.ts].astype("int64"), pdf[self.register].astype(bool)):
            ms = (int(t) + self.delay) * 1000
            if reg and ms not in registered:
                self.handle.registerTimer(ms)
                registered.add(ms)
            elif not reg and ms in registered:
                self.handle.deleteTimer(ms)
                registered.discard(ms)
        return
        yield

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        deadline = expiredTimerInfo.getExpiryTimeInMs() // 1000
        yield pd.DataFrame({self.key: [key[0]], "deadline": [int(deadline)]})

    def close(self) -> None:
        pass


def _running_extreme(values: pd.Series, kind: str, held) -> tuple[pd.Series, object]:
    """Running minimum or maximum of a batch after the value carried into it, and the value carried on.

    Integers stay exact; nulls and NaN are passed over; structs compare field by field.
    """
    lowest = kind.startswith("min")
    if values.dtype.kind in "iu":
        first = values.iloc[:0] if held is None else pd.Series([held], dtype=values.dtype)
        joined = pd.concat([first, values], ignore_index=True)
        upto = (joined.cummin() if lowest else joined.cummax()).astype(object).tolist()[len(first):]
    else:
        named = lambda x: x.asDict() if isinstance(x, Row) else x
        upto, best = [], named(held)
        values = values.map(named)
        sortable = lambda x: tuple(x.values()) if isinstance(x, dict) else x
        for value in values:
            if value is not None and value == value:
                if best is None or (sortable(value) < sortable(best)) == lowest and sortable(value) != sortable(best):
                    best = value
            upto.append(best)
    res = [held, *upto[:-1]] if kind.endswith("before") else upto
    integers = {"dtype": "Int64"} if values.dtype.kind in "iu" else {"dtype": object}
    return pd.Series(res, index=values.index, **integers), upto[-1]


class RunningScan(StatefulProcessor):
    """Running values per key in arrival order, for every row, from per-key value state.

    ``specs`` are ``(name, kind, column, n)`` with ``kind`` one of ``sum``,
    ``min``, ``max``, ``max_before``, ``min_before``, ``first``, ``count``,
    ``prev`` or ``last_n`` (see :class:`kestrel.operators.scan.Scan`).
    ``keep`` columns are passed through.  State holds one scalar per spec
    (and at most ``n`` values for ``last_n``), never the key's history.
    """

    def __init__(self, order: list[str], keep: list[str], specs: list[tuple[str, str, str, int]],
                 state_schema: StructType):
        self.order, self.keep, self.specs, self.state_schema = order, keep, specs, state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("scan", self.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, self.order)
        if pdf.empty:
            return
        carry = list(self.state.get()) if self.state.exists() else [None] * len(self.specs)
        out = {c: pdf[c] for c in self.keep}
        new_carry = []
        for (name, kind, col, n), held in zip(self.specs, carry):
            values = pdf[col]
            if kind == "sum":
                res = values.cumsum() + (held if held is not None else 0)
                new = res.iloc[-1]
            elif kind in ("min", "max", "min_before", "max_before"):
                res, new = _running_extreme(values, kind, held)
            elif kind == "first":
                first = held if held is not None else values.iloc[0]
                res = pd.Series([first] * len(values), index=values.index)
                new = first
            elif kind == "count":
                start = held or 0
                res = pd.Series(np.arange(start + 1, start + len(values) + 1, dtype=np.int64), index=values.index)
                new = int(res.iloc[-1])
            elif kind == "prev":
                res = values.shift(1).astype(object)
                res.iloc[0] = held
                new = values.iloc[-1]
            elif kind == "last_n":
                window = list(held) if held is not None else []
                res_list = []
                for v in values:
                    window = (window + [v])[-n:]
                    res_list.append(list(window))
                res = pd.Series(res_list, index=values.index)
                new = window
            else:
                raise ValueError(f"unknown scan kind {kind!r}")
            out[name] = res
            new_carry.append(new.item() if hasattr(new, "item") else new)
        self.state.update(tuple(new_carry))
        yield pd.DataFrame(out)

    def close(self) -> None:
        pass


class CallerFold(StatefulProcessor):
    """A caller's accumulator per key: folds each micro-batch's rows into it and emits it again."""

    def __init__(self, keys: list[str], order: str, fields: list[str], reducer: Callable[[dict, dict], dict],
                 state_schema: StructType):
        self.keys, self.order, self.fields = keys, order, fields
        self.reducer, self.state_schema = reducer, state_schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", self.state_schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        acc = dict(zip(self.fields, self.acc.get())) if self.acc.exists() else None
        for values in zip(*(pdf[f].tolist() for f in self.fields)):
            item = dict(zip(self.fields, values))
            acc = item if acc is None else self.reducer(acc, item)
        self.acc.update(tuple(acc[f] for f in self.fields))
        yield pd.DataFrame([dict(zip(self.keys, key)) | acc], columns=[*self.keys, *self.fields])

    def close(self) -> None:
        pass


class Smoothing(StatefulProcessor):
    """Exponentially smoothed value per key, for every row; state holds the last smoothed value."""

    def __init__(self, key: str, order: str, value: str, weight: float):
        self.key, self.order, self.value, self.weight = key, order, value, weight

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", StructType([StructField("v", DoubleType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        last, out = self.last.get()[0] if self.last.exists() else None, []
        for value in pdf[self.value].astype(float).tolist():
            last = value if last is None else (1 - self.weight) * last + self.weight * value
            out.append(last)
        self.last.update((last,))
        yield pd.DataFrame({self.order: pdf[self.order], self.key: pdf[self.key], self.value: pdf[self.value], "smoothed": out})

    def close(self) -> None:
        pass


class LineAssembler(StatefulProcessor):
    """Complete lines of each connection; state holds the text after the last newline."""

    def __init__(self, conn: str, order: str, chunk: str, arrived: str):
        self.conn, self.order, self.chunk, self.arrived = conn, order, chunk, arrived

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rest = handle.getValueState("rest", StructType([StructField("text", StringType()), StructField("lines", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        text, count = self.rest.get() if self.rest.exists() else ("", 0)
        parts, out = [text], []
        for chunk, at in zip(pdf[self.chunk], pdf[self.arrived]):
            first, *others = chunk.split("\n")
            parts.append(first)
            for part in others:
                count += 1
                out.append((key[0], count, "".join(parts).removesuffix("\r"), at))
                parts = [part]
        self.rest.update(("".join(parts), count))
        yield pd.DataFrame(out, columns=[self.conn, "line_no", "line", self.arrived])

    def close(self) -> None:
        pass
