"""The sampling rule where the share is tiny, and languages without any labelled text."""

from __future__ import annotations

from snapdock.llm import language
from snapdock.llm.draws import fraction


def test_a_tiny_share_still_draws(spark):
    keys = spark.range(3_000_000)
    assert 2 <= keys.where(fraction("id") < 20_000 / 5_000_000_000).count() <= 40
    assert abs(keys.where(fraction("id") < 0.25).count() / 3_000_000 - 0.25) < 0.002
    assert keys.where(fraction("id") < 1.0).count() == 3_000_000


def test_no_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "id long, text string, language string")
    for frame in (docs, docs.limit(0)):
        model = language.fit_languages(frame)
        found = frame.select(language.detect_language(frame, model).alias("found")).collect()
        assert [tuple(r.found) for r in found] == [("und", 0.0, True)] * frame.count()
