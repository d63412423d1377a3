"""Keyed stateful processors for ``transformWithStateInPandas``.

Each processor keeps a small value per key in the checkpointed state store and handles one
micro-batch of a key's rows at a time. Rows of a batch reach a key in no particular order,
so every processor sorts them by the arrival sequence first; order between batches is the
order in which the feed delivered them. Copies are removed before the state, by id, so a
processor takes every row it gets, also one with a lower sequence than an earlier batch had.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle


def _rows(batches: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    pdf = pd.concat(list(batches), ignore_index=True)
    return pdf.sort_values(order, kind="stable").drop_duplicates(subset=order[:1], keep="first")


class LatestVersion(StatefulProcessor):
    """Changelog of the latest row per key: a row with ``time`` at or after the current one's
    replaces it (``-U`` old, ``+U`` new); the first row is ``+I``; older rows emit nothing."""

    def __init__(self, seq: str, time: str, payload: list[str], key: str):
        self.seq, self.time, self.payload, self.key = seq, time, payload, key

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState(
            "latest", "tick_id long, conversion_rate decimal(32,2), update_time timestamp")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, [self.seq])
        cur = self.state.get() if self.state.exists() else None
        out = []
        for row in pdf.itertuples(index=False):
            seq, rate, t = getattr(row, self.seq), getattr(row, self.payload[0]), getattr(row, self.time)
            if cur is None:
                out.append((seq, "+I", seq, key[0], rate, t))
            elif pd.Timestamp(t) >= pd.Timestamp(cur[2]):
                out.append((seq, "-U", cur[0], key[0], cur[1], cur[2]))
                out.append((seq, "+U", seq, key[0], rate, t))
            else:
                continue
            cur = (seq, rate, t)
        if cur is not None:
            self.state.update(cur)
        yield pd.DataFrame(out, columns=["trigger_id", "op", "tick_id", self.key, "conversion_rate", "update_time"])

    def close(self) -> None:
        pass


class TopN(StatefulProcessor):
    """Keeps the n best rows per key (value descending, earlier seq first) as a changelog.

    A row entering the top n emits ``+I`` of itself (sub 0) and, if the top was full,
    ``-D`` of the row it pushed out (sub 1).
    """

    def __init__(self, seq: str, value: str, key: str, n: int = 5):
        self.seq, self.value, self.key, self.n = seq, value, key, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("top", "seqs array<bigint>, vals array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, [self.seq])
        if self.state.exists():
            seqs, vals = self.state.get()
            top = list(zip((int(v) for v in vals), (int(s) for s in seqs)))
        else:
            top = []
        out = []
        for seq, value in zip(pdf[self.seq].tolist(), pdf[self.value].tolist()):
            seq, value = int(seq), int(value)
            if len(top) < self.n:
                top.append((value, seq))
                out.append((seq, 0, "+I", key[0], seq, value))
            else:
                worst = min(top, key=lambda r: (r[0], -r[1]))
                if value > worst[0] or (value == worst[0] and seq < worst[1]):
                    top.remove(worst)
                    top.append((value, seq))
                    out.append((seq, 0, "+I", key[0], seq, value))
                    out.append((seq, 1, "-D", key[0], worst[1], worst[0]))
        self.state.update(([s for _, s in top], [v for v, _ in top]))
        yield pd.DataFrame(out, columns=["trigger_id", "sub", "op", self.key, "report_id", self.value])

    def close(self) -> None:
        pass


class TotalsChangelog(StatefulProcessor):
    """Per-key live count and total of a changelog, emitted as an updating changelog.

    Each change adds (+I, +U) or retracts (-U, -D) one row of ``value``. A key coming alive
    emits ``+I`` of its total, a change to a live key ``-U`` of the old and ``+U`` of the
    new total, and a key whose rows are all retracted ``-D`` of its old total.
    """

    def __init__(self, seq: str, value: str):
        self.seq, self.value = seq, value

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("totals", "live long, total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _rows(rows, [self.seq])
        live, total = self.state.get() if self.state.exists() else (0, 0)
        out = []
        for seq, op, value in zip(pdf[self.seq].tolist(), pdf["op"].tolist(), pdf[self.value].tolist()):
            weight = 1 if op in ("+I", "+U") else -1
            new_live, new_total = live + weight, total + weight * int(value)
            if live <= 0 < new_live:
                out.append((int(seq), 0, "+I", key[0], new_total))
            elif live > 0 and new_live > 0:
                out.append((int(seq), 0, "-U", key[0], total))
                out.append((int(seq), 1, "+U", key[0], new_total))
            elif live > 0 >= new_live:
                out.append((int(seq), 0, "-D", key[0], total))
            live, total = new_live, new_total
        self.state.update((live, total))
        yield pd.DataFrame(out, columns=[self.seq, "sub", "op", "name", "total"])

    def close(self) -> None:
        pass
