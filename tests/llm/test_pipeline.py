"""End-to-end pipeline tests on synthetic documents, plus empty-input tests for the pipeline and each query."""

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import rows
from tillsight.llm import queries
from tillsight.llm.frames import materialize


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    texts = {n: corpus.generate_text(n, 100 + n) for n in range(400)}
    toxic_ids = set(range(0, 400, 10))
    low_quality_ids = set(range(1, 400, 10))
    duplicate_ids = {500, 501}
    texts |= {
        n: f"You stupid idiot. {texts[n]} Worthless moron, pathetic loser."
        for n in toxic_ids
    }
    texts |= {n: texts[n].replace(" ", "### ") for n in low_quality_ids}
    passage = corpus.generate_text(999, 120)
    texts |= {
        500: texts[2],
        501: texts[3].replace(" ", "  "),
        4: texts[4] + passage,
        5: passage + texts[5],
        502: None,
    }
    data_dir = corpus.write_tables(
        tmp_path,
        documents=[
            (n, text, None, "web", text and len(text)) for n, text in texts.items()
        ],
        labels=[
            (n, int(n not in low_quality_ids), int(n in toxic_ids)) for n in range(300)
        ],
    )
    source_df = docs = queries.read_table(spark, data_dir, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [toxic_ids, low_quality_ids | {502}, duplicate_ids, set()],
    ):
        input_df, docs = docs, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == source_df.dtypes
        assert {row[0] for row in rows(input_df)} - {
            row[0] for row in rows(docs)
        } == dropped_ids
    assert all(
        text == texts[n].replace(passage, "") and len(text) == n_chars
        for n, text, *_, n_chars in rows(docs)
    )
    assert {row[0] for row in rows(corpus_pipeline.run(spark, data_dir))} == {
        row[0] for row in rows(docs)
    }


def test_removes_repeats_of_at_least_51_words_or_400_bytes(spark, tmp_path):
    words = [f"é{n}" for n in range(101)]
    long_word = "".join(map(str, range(200)))
    passage_50_words = " ".join(words[:50])
    passage_51_words = " ".join(words[50:])
    assert len(passage_51_words.encode()) < 400 < len(long_word)
    cases = {
        f"a {passage_51_words} b": "a  b",
        "c\t" + passage_51_words.replace(" ", "\n"): "c\t",
        f"{passage_51_words} d{long_word}e": " de",
        f"f{long_word}g": "fg",
        f"h {passage_50_words} i": f"h {passage_50_words} i",
        f"j {passage_50_words} k": f"j {passage_50_words} k",
    }
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark, corpus.documents(spark, list(cases)), str(tmp_path)
    )
    assert sorted(rows(deduped_df)) == list(enumerate(cases.values()))


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.drop_toxic, [0, 1, 1, 2, 2, 5]),
        (corpus_pipeline.drop_low_quality, [0, 1, 1, 2, 2]),
        (corpus_pipeline.drop_near_duplicates, [0, 1, 2, 2, 5]),
        (corpus_pipeline.remove_repeated_passages, [0, 1, 1, 2, 2, 5]),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_column_name_conflicts(
    spark, tmp_path, stage, survivors
):
    data_dir = corpus.write_tables(
        tmp_path, labels=[(1, 1, 0), (1, 1, 0), (2, None, None), (None, 0, 1)]
    )
    docs = corpus.make_edge_case_documents(
        spark, ["label", "score", "document", "votes", "statistics", "identity", "runs"]
    )
    result = materialize(stage(spark, docs, data_dir))
    assert result.dtypes == docs.dtypes
    assert sorted(row[0] or 0 for row in rows(result)) == survivors


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.license_scan,
        queries.url_verdicts,
        queries.simhash_groups,
        queries.toxicity_scores,
        queries.packed_pieces,
        queries.token_round_trip,
        queries.repeated_bytes,
        queries.embedding_groups,
        queries.quality_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, corpus.write_tables(tmp_path))) == []
