"""Test that each corpus pipeline stage handles its injected test cases and leaves clean documents unchanged."""

import random
from collections import Counter
from pathlib import Path

import corpus_pipeline
from evenbooks.scratch import get_checkpoint_dir
from tests.llm.corpus import make_documents_df, prose
from tests.llm.test_tokens import encode_with_reference_tokenizer


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(0)
    clean = [(doc_id, prose(rng, 120), "one", "ab"[doc_id % 2]) for doc_id in range(60)]
    clean += [(None, prose(rng, 20_000), None, None), (0, prose(rng, 50), "one", "a")]
    passage = prose(rng, 60)
    prefixes = [prose(rng, 100) + last_char for last_char in "ab"]
    rejected = [
        (100, None, "one", "a"),
        (101, "", "one", "a"),
        (102, prose(rng, 80, "бвгдж"), None, "a"),
    ]
    duplicates = [
        clean[1],
        (103, clean[2][1], "one", "b"),
        (104, clean[3][1] + " abc", "one", "a"),
    ]
    overlapping = [
        (105 + i, prefix + passage, "one", "a") for i, prefix in enumerate(prefixes)
    ]

    docs_df = make_documents_df(spark, clean + rejected + duplicates + overlapping)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())
    *filter_results, mixed_rows, chunks = results

    def count_docs(rows) -> Counter:
        return Counter(tuple(row[:2]) for row in rows)

    trimmed = list(zip((105, 106), prefixes))
    assert list(map(count_docs, filter_results)) == [
        count_docs(clean + duplicates + overlapping),
        count_docs(clean + overlapping),
        count_docs(clean + trimmed),
    ]
    assert all(
        tuple(rows[0].asDict()) == corpus_pipeline.COLUMNS for rows in results[:-1]
    )
    assert all(row.n_chars == len(row.text) and row.lang == "one" for row in mixed_rows)

    # Of 27,450 words, source a is capped at three epochs of its 3,850, and the other sources split the rest 2:1.
    assert Counter(row.source for row in mixed_rows for _ in row.text.split()) == {
        "a": 11_550,
        "b": 10_600,
        None: 5300,
    }
    assert sum(chunk.length for chunk in chunks) == sum(
        map(len, encode_with_reference_tokenizer([row.text for row in mixed_rows], 0))
    )


def test_run_handles_empty_corpus_and_keeps_only_final_checkpoint(spark, tmp_path):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_tables = set(checkpoint_dir.glob("table-*"))
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(checkpoint_dir.glob("table-*")) - existing_tables) == 1
