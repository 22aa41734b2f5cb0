"""Versions read back whole from records stored once, also after a stop and with late reads."""

from __future__ import annotations

import pytest

from snapdock.sinks import record_store
from test_history import tables  # a made-up table with one read a day


def text(record) -> tuple:
    return tuple(sorted(record.items()))


def test_late_read_and_stop(spark, tables, tmp_path, monkeypatch):
    payloads, docs, _ = tables
    result = lambda part, root: sorted(map(tuple, record_store.incremental_versions(part, docs, root).collect()))
    whole = result(payloads, str(tmp_path / "whole"))
    root, late = str(tmp_path / "late"), payloads.filter("request_id <> 1003")
    with monkeypatch.context() as m:  # stopped after the records, before the versions
        write = record_store.append_state
        m.setattr(record_store, "append_state", lambda spark, root, added: write(
            spark, root, {"records": added["records"]}) or (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            result(late, root)
    assert len(result(late, root)) == len(whole) - 1
    assert result(payloads, root) == whole
