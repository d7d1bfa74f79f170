import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm import corpus
from tests.support import rows
from tillsight.llm import queries, simhash
from tillsight.operators.relational import create_local_df


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(
    fingerprints: list[int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return corpus.connected_components(range(len(fingerprints)), edges)


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    originals = [corpus.generate_text(seed, 400) for seed in range(8)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *originals * 2,
        *(corpus.mutate_text(originals[n % 8], n) for n in range(60)),
    ]
    texts.append(corpus.generate_text(9, simhash.SHINGLES_AT_ONCE + 3))
    fingerprints = [reference_simhash(text) for text in texts]
    groups = brute_force_groups(fingerprints)
    assert len(set(groups.values())) < len(set(fingerprints))
    result = queries.simhash_groups(
        spark, corpus.write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    assert sorted(rows(result)) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in range(len(texts))
    ]


def test_simhash_includes_shingles_across_batch_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 4)
    assert all(
        simhash.simhash(t.encode()) % 2**64 == reference_simhash(t)
        for t in (corpus.generate_text(n, n) for n in range(20))
    )


@pytest.mark.parametrize(("distance", "crowd"), [(3, 6), (4, 20), (1, 256), (0, 256)])
def test_groups_match_brute_force_with_skewed_buckets(
    spark, monkeypatch, distance, crowd
):
    rng, fingerprints = random.Random(distance), []
    for base in [rng.getrandbits(64) for _ in range(30)] + [
        rng.getrandbits(28) for _ in range(40)
    ]:
        fingerprints += [
            base,
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 1))
            ),
        ]
    signed_records = [
        (n, value - 2**64 * (value >> 63)) for n, value in enumerate(fingerprints)
    ]
    monkeypatch.setattr(simhash, "with_fingerprint", lambda docs, _: docs)
    docs = create_local_df(spark, signed_records, "doc_id long, fingerprint long")
    result = simhash.near_duplicate_groups(docs, max_distance=distance, crowd=crowd)
    assert dict(rows(result.select("doc_id", "component_id"))) == brute_force_groups(
        fingerprints, distance
    )


def test_deduplication_handles_duplicate_and_null_ids(spark):
    docs = corpus.make_edge_case_documents(
        spark, ["fingerprint", "component_id", "place", "identity", "group"]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(rows(deduped_df)) == Counter(set(rows(docs)))
    groups_df = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert Counter(rows(groups_df)) == Counter((row[0], row[0]) for row in rows(docs))


def test_keeps_exactly_one_row_per_group_regardless_of_ids(spark):
    duplicate, unique, null_id_text, original = sorted(
        corpus.generate_text(seed, 3000) for seed in range(4)
    )
    near_duplicate = corpus.mutate_text(original, 1, 2)
    assert (
        reference_simhash(original) ^ reference_simhash(near_duplicate)
    ).bit_count() <= 3
    records = [
        (1, duplicate),
        (2, duplicate),
        (2, unique),
        (None, duplicate),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs = create_local_df(
        spark,
        [*records, (3, original), (3, near_duplicate)],
        "doc_id long, text string",
    )
    actual = rows(
        simhash.drop_near_duplicates(
            docs.selectExpr("*", "map('a', 1) AS unordered")
        ).drop("unordered")
    )
    assert len(actual) == 4
    assert {row for row in actual if row[0] != 3} == {
        (1, duplicate),
        (2, unique),
        (None, null_id_text),
    }


def test_texts_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    deduped_df = simhash.drop_near_duplicates(
        corpus.documents(spark, corpus.EDGE_CASE_TEXTS)
    )
    plan = deduped_df._sc._jvm.PythonSQLUtils.explainString(
        deduped_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
