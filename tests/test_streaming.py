"""The reply stream: attempts arriving in several files, a restart from the checkpoint, and a
replayed file all end in the same staged lines as one batch pass."""

from __future__ import annotations

import datetime as dt
import json

from tallyhouse.plans import ledger
from tallyhouse.streaming.ledger_stream import REPLY_SCHEMA, run_reply_stream

RUN = dt.date(2024, 4, 14)


def _body(*codes):
    return json.dumps([{"itens": [[{"conta": c, "descricao": c, "idplanocontas": "1",
                                    "valor": "1.00"} for c in codes]]}])


def _attempt(ent, day, minute, status, body):
    return (ent, dt.date(2024, 4, day), RUN, f"u{ent}-{day}",
            dt.datetime(2024, 4, 14, 3, minute), status, body)


def _lines(df):
    return sorted((r["run_date"], r["src_condominio"], r["src_dia"], r["group_pos"],
                   r["item_pos"], r["conta"]) for r in df.collect())


def test_restart_and_replay_equal_one_batch_pass(spark, tmp_path):
    first = [_attempt(1, 1, 0, 500, "erro"), _attempt(1, 2, 1, 200, _body("2.01", "2.02")),
             _attempt(2, 1, 2, 200, _body("1.1"))]
    second = [_attempt(1, 1, 5, 200, _body("2.03")),          # retry succeeds later
              _attempt(2, 1, 6, 200, _body("1.2", "1.3")),     # a later success replaces
              _attempt(2, 2, 7, 200, "[]")]                    # empty reply adds nothing
    source, root = tmp_path / "replies", str(tmp_path / "stream")
    spark.createDataFrame(first, REPLY_SCHEMA).write.parquet(str(source / "a"))
    run_reply_stream(spark, f"{source}/*", root)
    spark.createDataFrame(second, REPLY_SCHEMA).write.parquet(str(source / "b"))
    run_reply_stream(spark, f"{source}/*", root)
    spark.createDataFrame(first, REPLY_SCHEMA).write.parquet(str(source / "c"))
    streamed = run_reply_stream(spark, f"{source}/*", root)

    every = spark.createDataFrame(first + second + first, REPLY_SCHEMA)
    batch = ledger.staged_lines(ledger.counted_replies(every))
    assert _lines(streamed) == _lines(batch)
    assert [r[-1] for r in _lines(streamed)] == ["2.03", "2.01", "2.02", "1.2", "1.3"]
