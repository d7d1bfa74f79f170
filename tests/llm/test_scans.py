"""Tests for license detection and URL filtering."""

import duckdb
import pytest

from tests.llm import corpus
from tests.support import assert_same_rows, rows
from tillsight.llm import licenses, queries, queries_sql, urls
from tillsight.llm.license_templates import NOTICES, LicenseTemplate
from tillsight.operators.relational import create_local_df

MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")
LABELS_BY_TEXT = {
    "Released under the MIT License.": "mit",
    "GNU  general\npublic-LICENSE, version 3; cc cc by cc_by-NC apache license": "apache,cc-by,cc-by-nc,gpl,gpl-3.0",
    "public license gnu general": "",
    "submit licenses, mit licenseé, ccby, MİT license, mit license": "",
    f"{corpus.generate_text(0, 20_000)} {MIT_NOTICE.replace('any person', 'any natural or legal person')}": "mit",
    MIT_NOTICE.replace("without restriction", "with some limits"): "",
    "license mit " * 5000: "mit",
    **dict.fromkeys(corpus.EDGE_CASE_TEXTS, ""),
}
# These URLs are synthetic test data.
VERDICTS_BY_URL = {
    "https://casino.example.com/de/1": "allow",
    "https://m.EXAMPLE.com/en/1?x=/fr/": "block",
    "https://a.www.example.com/en/#top": "allow",
    "https://notexample.com/en/": "allow",
    "http://example.net/es/": "block",
    "http://example.net/ES/": "allow",
    "http://example.net:80/fr/": "allow",
    "http://casino.com": "block",
    "http://x.org?next=http://example.net/fr/": "allow",
    "http://CASINO777.example.org/": "block",
    "http://example.org/%63asino": "block",
    "http://free-bets.example.org/": "block",
    "http://cheappills.example.org/": "block",
    "http://example.org/free/free/free": "allow",
    "http://example.org/win-cash": "allow",
    "http://example.org/win-cash-prize": "block",
    "http://essex.example.org/alphabets/specialists": "allow",
    f"http://Ü.example.org/{'a/' * 20_000}\n": "allow",
    "example.net/fr/": "allow",
    "": "allow",
    None: "allow",
}


def assert_sql_columns_match(result, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(sql)
    assert_same_rows(rows(result.select(*expected.columns)), expected.fetchall())


def test_detects_licenses_by_name_and_notice(spark, tmp_path):
    data_dir = corpus.write_tables(tmp_path, documents=list(enumerate(LABELS_BY_TEXT)))
    result = queries.license_scan(spark, data_dir)
    assert_sql_columns_match(result, queries_sql.BASE_LICENSE_MATCHES, data_dir)
    actual = sorted(rows(result.select("doc_id", "labels", "score")))
    assert [labels for _, labels, _ in actual] == list(LABELS_BY_TEXT.values())
    assert all(
        0.9 < score <= 1 if labels else score == 0 for _, labels, score in actual
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_license_scan_with_custom_templates_handles_edge_case_rows(spark):
    docs = corpus.make_edge_case_documents(spark, ["words", "rare", "matches"])
    actual = rows(
        licenses.scan_licenses(
            docs, [LicenseTemplate("own", corpus.generate_text(1, 9))]
        )
    )
    match_counts = sorted((doc_id or 0, len(matches)) for doc_id, _, matches in actual)
    assert match_counts == [(n, n == 1) for n in (0, 1, 1, 2, 2, 5)]
    with pytest.raises(ValueError, match="key phrase"):
        licenses.scan_licenses(
            docs, [LicenseTemplate("own", "some text", ("other words",))]
        )


def test_url_rules_take_precedence_over_vocabulary(spark, tmp_path):
    data_dir = corpus.write_tables(tmp_path, pages=list(enumerate(VERDICTS_BY_URL)))
    result = queries.url_verdicts(spark, data_dir)
    assert_sql_columns_match(result, queries_sql.LONGEST_URL_RULE, data_dir)
    assert sorted(rows(result.select("page_id", "verdict"))) == list(
        enumerate(VERDICTS_BY_URL.values())
    )


def test_classify_urls_handles_duplicates_and_column_name_conflicts_without_rules_or_terms(
    spark,
):
    pages = create_local_df(
        spark,
        [("http://a.org/b", 1, 2, 3)] * 2,
        "url string, host int, Verdict int, weight int",
    )
    classified_df = urls.classify_urls(pages, vocabulary={})
    assert (
        rows(classified_df.select("host", "rule", "verdict", "weight"))
        == [("a.org", None, "allow", 0.0)] * 2
    )


def test_scans_match_reference_sql_on_sample_tables(spark, sample_shop):
    assert_sql_columns_match(
        queries.license_scan(spark, sample_shop),
        queries_sql.BASE_LICENSE_MATCHES,
        sample_shop,
    )
    assert_sql_columns_match(
        queries.url_verdicts(spark, sample_shop),
        queries_sql.LONGEST_URL_RULE,
        sample_shop,
    )
