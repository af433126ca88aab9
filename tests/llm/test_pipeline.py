from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.conftest import words
from tripmart.llm.mixing import mix_sources, repeat_to_mix
from tripmart.session import checkpoint_dir

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def prose(i: int) -> str:
    """Made-up English with enough stop words to pass the quality rules."""
    rng = random.Random(i)
    return "\n".join(" ".join(rng.choice(["the", "of", "and", "to", f"{rng.choice('bcdfgh')}a{rng.choice('lmnrst')}e{rng.randrange(99)}"]) for _ in range(15)) + "." for _ in range(8))


def test_a_stopped_run_goes_on_behind_its_last_finished_stage(spark, tmp_path, monkeypatch):
    rows = [(i, prose(i), "en", "web", 0) for i in range(30)] + [(40, prose(3), "en", "web", 0), (41, "junk", "en", "web", 0), (42, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    stages, begun = corpus_pipeline.STAGES, []

    def noted(name, step):
        def stage(*given):
            begun.append(name)
            if name == "source_mix" and begun.count(name) == 1:
                raise InterruptedError("stopped for the test")
            return step(*given)
        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in stages])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path), name=tmp_path.name)
    ids = corpus_pipeline.run(spark, str(tmp_path), name=tmp_path.name).collect()
    assert begun == ["quality", "near_duplicates", "repeated_passages", "source_mix", "source_mix", "token_ids"]
    assert {r.doc_id for r in ids} <= set(range(30)) and len(ids) >= 30 and all(r.restored for r in ids)
    folder = checkpoint_dir(spark).removeprefix("file:")
    assert not [d for d in os.listdir(folder) if d.startswith(("tripmart-families", "tripmart-anchors", "tripmart-mix"))
                and os.path.getmtime(f"{folder}/{d}") > os.path.getmtime(f"{tmp_path}/documents.parquet")]


def test_rows_with_one_key_or_none_are_taken_as_the_mix_says(docs):
    table = docs([(1, words(0, 50), "a"), (1, words(100, 7), "a"), (None, words(0, 9), "b"), (None, words(0, 9), "b"), (None, words(0, 31), None)]
                 + [(i, words(i, i), "a") for i in range(60, 90)])
    mixed, taken = mix_sources(table).collect(), repeat_to_mix(table)
    assert taken.columns == table.columns
    sizes = {}
    for r in taken.collect():
        sizes[r.source] = sizes.get(r.source, 0) + len(r.text.split())
    for source in ("a", "b", None):
        assert sizes[source] == sum(r.size * r.copies for r in mixed if r.source == source)
