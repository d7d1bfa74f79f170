"""DuckDB reference queries, used by the tests to verify the parts of the corpus queries expressible in SQL."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BASE_LICENSE_MATCHES = rf"""
    WITH names(label, phrase) AS (
        VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
               ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
    split AS (
        SELECT doc_id, regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
               AS words
        FROM documents),
    places AS (
        SELECT doc_id, label,
               unnest(list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS place
        FROM split, names WHERE list_has_all(words, phrase))
    SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
           min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id"""

LONGEST_URL_RULE = f"""
    WITH rules(domain, prefix) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
    tails AS (
        SELECT page_id, if(contains(url, '://'), split_part(split_part(url[strpos(url, '://') + 3 :], '#', 1), '?', 1),
                           '') AS tail
        FROM pages),
    parts AS (
        SELECT page_id, {_LOWER.format("split_part(tail, '/', 1)")} AS host,
               tail[length(split_part(tail, '/', 1)) + 1 :] AS path
        FROM tails)
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY ALL"""
