"""Scoring through a predictor that can fail, without losing rows.

The predictor is any batch function running on the executors, for example
a client of a model service.  It receives a pandas frame of feature rows
and the attempt number (1-based) and answers with one outcome per row:

* ``status`` ``"ok"`` with a ``label`` (null when the answer had no label,
  which counts as ``Non-alert``);
* ``status`` ``"transient"`` (timeouts, refused connections): retried;
* ``status`` ``"permanent"`` (the service rejected the request): not retried.

A predictor that raises an exception, or answers with another number of rows,
has failed for all rows of that call, which counts as transient.

Each row is tried at most ``max_calls`` times.  Rows that end without an
answer keep a null label.  Retrying works on whole Arrow batches, so a
waiting period is paid once per batch and attempt, not once per row.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from rasflow.schemas import NON_ALERT

OK, TRANSIENT, PERMANENT = "ok", "transient", "permanent"

log = logging.getLogger(__name__)

Predictor = Callable[[pd.DataFrame, int], pd.DataFrame]


def _answer(predictor: Predictor, rows: pd.DataFrame, attempt: int) -> pd.DataFrame:
    try:
        answer = predictor(rows, attempt)
        if len(answer) == len(rows):
            return answer
        log.warning("call %d answered %d of %d rows", attempt, len(answer), len(rows))
    except Exception:
        log.warning("call %d failed for %d rows", attempt, len(rows), exc_info=True)
    return pd.DataFrame({"status": [TRANSIENT] * len(rows), "label": [None] * len(rows)})


def score_with_fallback(df: DataFrame, predictor: Predictor, key: str = "id",
                        max_calls: int = 3, backoff_s: float = 2.0) -> DataFrame:
    """``key, label, calls`` for every input row (narrow, via ``mapInPandas``)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = len(batch)
            labels = pd.Series([None] * n, dtype=object)
            calls = pd.Series([0] * n, dtype="int32")
            pending = pd.Series([True] * n)
            for attempt in range(1, max_calls + 1):
                idx = pending[pending].index
                if len(idx) == 0:
                    break
                answer = _answer(predictor, batch.loc[idx].reset_index(drop=True), attempt)
                answer.index = idx
                calls.loc[idx] += 1
                ok = answer["status"] == OK
                labels.loc[idx[ok.to_numpy()]] = answer.loc[ok, "label"].fillna(NON_ALERT).to_numpy()
                transient = answer["status"] == TRANSIENT
                pending.loc[idx] = transient.to_numpy()
                if transient.any() and attempt < max_calls and backoff_s > 0:
                    time.sleep(backoff_s)
            yield pd.DataFrame({key: batch[key].to_numpy(), "label": labels.to_numpy(),
                                "calls": calls.to_numpy()})

    key_type = dict(df.dtypes)[key]
    return df.mapInPandas(run, f"{key} {key_type}, label string, calls int")
