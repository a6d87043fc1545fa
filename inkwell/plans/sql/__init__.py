"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

The statements run over the landed tables registered as views under their
own names. They are written independently of the Spark plans (DuckDB's own
JSON functions, windows over whole tables) and serve as the tests' second
opinion. The common steps are shared as CTE text.
"""

from __future__ import annotations

from inkwell.sources.warehouse import SCHEMAS

# Landed fetches, each repeated landing once, with the reason a fetch is unusable.
FETCHES = """
pages AS (
  SELECT DISTINCT page_id, crawl_id, query_state, page_number, fetched_at, http_status, body FROM search_pages
),
fetches AS (
  SELECT *,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
         WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.response.docs'), '') <> 'ARRAY'
           THEN 'no_docs'
    END AS reason
  FROM pages
)"""

# Every document of a usable fetch, with its article id (null when rejected).
DOCS = FETCHES + """,
raw_docs AS (
  SELECT page_id, crawl_id, query_state, page_number, fetched_at, CAST(pos AS INTEGER) AS position,
         json_extract(body, '$.response.docs[' || pos || ']') AS doc
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.response.docs') AS BIGINT))) AS pos FROM fetches WHERE reason IS NULL)
),
all_docs AS (
  SELECT *,
    CASE WHEN json_extract_string(doc, '$._id') LIKE '%/%' AND json_extract_string(doc, '$._id') NOT LIKE '%/'
         THEN regexp_extract(json_extract_string(doc, '$._id'), '[^/]*$') END AS article_id
  FROM raw_docs
),
docs AS (SELECT * FROM all_docs WHERE article_id IS NOT NULL)"""

# First-seen copy of each article and its dense fact id.
ARTICLES = DOCS + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY fetched_at, page_id, position) AS rn FROM docs
  ) WHERE rn = 1
),
articles AS (
  SELECT 999 + dense_rank() OVER (ORDER BY fetched_at, page_id, position) AS fact_id, * FROM firsts
)"""

# Nearest dimension id of a label: exact name, else least edit distance, ties to the lowest id.
LABELS_PART = """
labelled AS (
  SELECT fact_id, f.field, json_extract_string(doc, '$.' || f.field) AS raw_label
  FROM articles, (VALUES ('type_of_material'), ('news_desk'), ('section_name')) AS f(field)
),
seeds AS (
  SELECT 'type_of_material' AS field, article_type_id AS id, article_type AS name FROM article_types
  UNION ALL SELECT 'news_desk', news_desk_id, news_desk FROM news_desks
  UNION ALL SELECT 'section_name', section_name_id, section_name FROM section_names
),
distinct_labels AS (
  SELECT DISTINCT field, raw_label FROM labelled WHERE raw_label IS NOT NULL AND raw_label NOT IN ('', 'None')
),
nearest AS (
  SELECT field, raw_label, id AS dimension_id, name AS dimension_name, distance FROM (
    SELECT l.field, l.raw_label, s.id, s.name, levenshtein(l.raw_label, s.name) AS distance,
           row_number() OVER (PARTITION BY l.field, l.raw_label ORDER BY levenshtein(l.raw_label, s.name), s.id) AS rn
    FROM distinct_labels l JOIN seeds s ON l.field = s.field
  ) WHERE rn = 1
)"""

FACTS_PART = """
facts AS (
  SELECT a.fact_id,
    CASE WHEN regexp_matches(substr(json_extract_string(doc, '$.pub_date'), 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
         THEN TRY_CAST(substr(json_extract_string(doc, '$.pub_date'), 1, 10) AS DATE) END AS publication_date,
    TRY_CAST(json_extract_string(doc, '$.word_count') AS INTEGER) AS word_count,
    CAST(json_array_length(doc, '$.keywords') AS INTEGER) AS total_keywords,
    CAST(json_array_length(doc, '$.byline.person') AS INTEGER) AS total_authors,
    CAST(len(string_split(json_extract_string(doc, '$.headline.main'), ' ')) AS INTEGER) AS words_in_headline,
    list_contains(json_keys(doc), 'print_page') AND list_contains(json_keys(doc), 'print_section') AS in_print,
    CAST(CASE WHEN list_contains(json_keys(doc), 'print_page') AND list_contains(json_keys(doc), 'print_section')
              AND json_extract_string(doc, '$.print_page') <> ''
         THEN coalesce(TRY_CAST(json_extract_string(doc, '$.print_page') AS FLOAT),
                       TRY_CAST(left(json_extract_string(doc, '$.print_page'), length(json_extract_string(doc, '$.print_page')) - 1) AS FLOAT))
         END AS FLOAT) AS print_page,
    CASE WHEN list_contains(json_keys(doc), 'print_page') AND list_contains(json_keys(doc), 'print_section')
         THEN json_extract_string(doc, '$.print_section') END AS print_section,
    (SELECT dimension_id FROM nearest n WHERE n.field = 'type_of_material' AND n.raw_label = json_extract_string(doc, '$.type_of_material')) AS article_type_id,
    (SELECT dimension_id FROM nearest n WHERE n.field = 'news_desk' AND n.raw_label = json_extract_string(doc, '$.news_desk')) AS news_desk_id,
    (SELECT dimension_id FROM nearest n WHERE n.field = 'section_name' AND n.raw_label = json_extract_string(doc, '$.section_name')) AS section_name_id
  FROM articles a
)"""

FACTS = ARTICLES + "," + LABELS_PART + "," + FACTS_PART

# Keywords of first-seen copies with their position in the keywords array.
KEYWORDS_PART = """
keywords AS (
  SELECT fact_id, CAST(k AS INTEGER) AS kpos,
    json_extract_string(doc, '$.keywords[' || k || '].name') AS name,
    json_extract_string(doc, '$.keywords[' || k || '].value') AS value,
    TRY_CAST(json_extract_string(doc, '$.keywords[' || k || '].rank') AS INTEGER) AS rank,
    json_extract_string(doc, '$.keywords[' || k || '].major') AS major
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.keywords'), 0) AS BIGINT))) AS k FROM articles)
)"""

KEYWORDS = ARTICLES + "," + KEYWORDS_PART

OTHERS_PART = """
others AS (
  SELECT CAST(fact_id * 1000 + row_number() OVER (PARTITION BY fact_id ORDER BY rank NULLS LAST, kpos) AS DECIMAL(22,0)) / 1000 AS table_id,
    fact_id,
    CASE name WHEN 'organizations' THEN 2 WHEN 'glocations' THEN 3 WHEN 'subject' THEN 4 END AS subject_id,
    rank AS subject_rank, coalesce(major = 'Y', false) AS major_subject, upper(value) AS subject
  FROM keywords WHERE name IN ('organizations', 'glocations', 'subject')
)"""

OTHERS = KEYWORDS + "," + OTHERS_PART

# Title case: each maximal run of letters gets an upper-case first letter, the rest lower case.
STATES_PART = """
mentions AS (
  SELECT o.fact_id, r.region_name AS state FROM (
    SELECT fact_id, list_aggregate(list_transform(range(1, length(subject) + 1), lambda i:
        CASE WHEN regexp_matches(substr(subject, i, 1), '\\p{L}')
              AND (i = 1 OR NOT regexp_matches(substr(subject, i - 1, 1), '\\p{L}'))
             THEN upper(substr(subject, i, 1)) ELSE lower(substr(subject, i, 1)) END), 'string_agg', '') AS state_text
    FROM others WHERE subject_id = 3
  ) o JOIN regions r ON r.region_name = o.state_text
)"""

STATES = OTHERS + "," + STATES_PART

SCORES = """
valid AS (
  SELECT article_id, CAST(score AS DOUBLE) AS s FROM score_exports
  WHERE regexp_matches(score, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
    AND CAST(score AS DOUBLE) BETWEEN 0 AND 1 AND article_id IS NOT NULL
),
scores AS (SELECT article_id, min(s) AS headline_score, count(*) AS exports FROM valid GROUP BY article_id)"""

SCORED_PART = """
scored AS (
  SELECT f.*, s.headline_score AS headline_sentiment_score
  FROM facts f JOIN articles a USING (fact_id) LEFT JOIN scores s ON s.article_id = a.article_id
)"""

SCORED = FACTS + "," + SCORES + "," + SCORED_PART

PEOPLE = KEYWORDS + """,
people AS (
  SELECT fact_id, value,
    upper(split_part(value, ',', 1)) AS last_name,
    list_filter(string_split_regex(trim(regexp_replace(upper(CASE WHEN contains(value, ',') THEN regexp_extract(value, '[^,]*$') ELSE value END), '[^A-Z ]', '', 'g')), ' +'), lambda x: x <> '') AS toks
  FROM keywords WHERE name = 'persons'
),
people_parts AS (
  SELECT fact_id, value, last_name,
    CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[len(toks)] END AS qualifier,
    CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[1:len(toks) - 1] ELSE toks END AS names
  FROM people
),
person_rows AS (
  SELECT fact_id, value, names[1] AS first_name, CASE WHEN len(names) >= 2 THEN names[len(names)] END AS middle, last_name, qualifier,
    concat_ws(' ', names[1], CASE WHEN len(names) >= 2 THEN names[len(names)] END, last_name, qualifier) AS full_name
  FROM people_parts
)"""


def _with(ctes: str, select: str) -> str:
    return "WITH " + ctes.strip() + "\n" + select.strip() + "\n"


READ_SEARCH_PAGES = _with(DOCS, """
SELECT page_id, position, query_state, fetched_at, article_id, json_extract_string(doc, '$.headline.main') AS headline
FROM docs""")

REJECT_BAD_PAGES = _with(FETCHES, """
SELECT page_id, query_state, page_number, fetched_at, reason FROM fetches WHERE reason IS NOT NULL""")

EXTRACT_ARTICLES = _with(ARTICLES, """
SELECT a.fact_id, a.article_id, a.page_id AS first_page_id, a.position AS first_position, count(*) AS occurrences
FROM articles a JOIN docs d USING (article_id)
GROUP BY a.fact_id, a.article_id, a.page_id, a.position""")

BUILD_ARTICLE_IDS = _with(ARTICLES, "SELECT fact_id, article_id FROM articles")

BUILD_ARTICLE_TEXT = _with(ARTICLES, """
SELECT fact_id, article_id, json_extract_string(doc, '$.headline.main') AS headline,
  json_extract_string(doc, '$.abstract') AS abstract, json_extract_string(doc, '$.lead_paragraph') AS lead_paragraph,
  json_extract_string(doc, '$.web_url') AS web_url
FROM articles""")

BUILD_FACTS = _with(FACTS, "SELECT * FROM facts")

BUILD_SUBJECT_OTHERS = _with(OTHERS, "SELECT * FROM others")

PEOPLE_TABLE_PART = """
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY fact_id ORDER BY rank NULLS LAST, kpos) AS n FROM keywords WHERE name = 'persons'
),
parsed AS (
  SELECT n.*, upper(split_part(value, ',', 1)) AS last_name,
    list_filter(string_split_regex(trim(regexp_replace(upper(CASE WHEN contains(value, ',') THEN regexp_extract(value, '[^,]*$') ELSE value END), '[^A-Z ]', '', 'g')), ' +'), lambda x: x <> '') AS toks
  FROM numbered n
),
parts AS (
  SELECT *, CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[len(toks)] END AS qualifier,
    CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[1:len(toks) - 1] ELSE toks END AS names
  FROM parsed
),
people_t AS (
  SELECT CAST(fact_id * 1000 + n AS DECIMAL(22,0)) / 1000 AS table_id, fact_id, 1 AS subject_id, rank AS subject_rank,
    coalesce(major = 'Y', false) AS major_subject,
    CASE WHEN value IS NULL THEN NULL ELSE names[1] END AS first_name,
    CASE WHEN value IS NOT NULL AND len(names) >= 2 THEN names[len(names)] END AS middle,
    last_name, CASE WHEN value IS NOT NULL THEN qualifier END AS qualifier
  FROM parts
)"""

BUILD_SUBJECT_PEOPLE = _with(KEYWORDS + "," + PEOPLE_TABLE_PART, "SELECT * FROM people_t")

AUTHORS_PART = """
persons AS (
  SELECT fact_id, CAST(p AS INTEGER) AS ppos,
    json_extract_string(doc, '$.byline.person[' || p || '].role') AS author_role,
    TRY_CAST(json_extract_string(doc, '$.byline.person[' || p || '].rank') AS INTEGER) AS role_rank,
    upper(json_extract_string(doc, '$.byline.person[' || p || '].firstname')) AS first_name,
    upper(json_extract_string(doc, '$.byline.person[' || p || '].middlename')) AS middle,
    upper(json_extract_string(doc, '$.byline.person[' || p || '].lastname')) AS last_name,
    json_extract_string(doc, '$.byline.person[' || p || '].qualifier') AS qualifier
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.byline.person'), 0) AS BIGINT))) AS p FROM articles)
),
authors_t AS (
  SELECT CAST(fact_id * 1000 + row_number() OVER (PARTITION BY fact_id ORDER BY role_rank NULLS LAST, ppos) AS DECIMAL(22,0)) / 1000 AS table_id,
    fact_id, author_role, role_rank, first_name, middle, last_name, qualifier
  FROM persons
)"""

BUILD_AUTHORS = _with(ARTICLES + "," + AUTHORS_PART, "SELECT * FROM authors_t")

CRAWL_COVERAGE_BY_STATE = _with(DOCS, """
SELECT f.query_state, count(*) AS fetches, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
  count(*) FILTER (WHERE reason IS NOT NULL) AS unusable,
  count(DISTINCT CASE WHEN reason IS NULL THEN crawl_id || '|' || page_number END) AS usable_pages,
  coalesce(sum(CASE WHEN reason IS NULL THEN json_array_length(body, '$.response.docs') END), 0) AS documents,
  coalesce(max(a.articles), 0) AS articles,
  CAST(max(CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(body, '$.response.meta.hits') AS INTEGER) END) AS INTEGER) AS max_hits
FROM fetches f LEFT JOIN (SELECT query_state, count(DISTINCT article_id) AS articles FROM docs GROUP BY query_state) a USING (query_state)
GROUP BY f.query_state""")

ARTICLE_STATE_OVERLAP = _with(DOCS, """
SELECT CAST(states AS INTEGER) AS states_per_article, count(*) AS articles, sum(n) AS documents
FROM (SELECT article_id, count(DISTINCT query_state) AS states, count(*) AS n FROM docs GROUP BY article_id)
GROUP BY states""")

PRINT_PAGE_VALUES = _with(DOCS, """
SELECT raw_page,
  CAST(CASE WHEN raw_page <> '' THEN coalesce(TRY_CAST(raw_page AS FLOAT), TRY_CAST(left(raw_page, length(raw_page) - 1) AS FLOAT)) END AS FLOAT) AS page,
  count(*) AS documents
FROM (SELECT json_extract_string(doc, '$.print_page') AS raw_page FROM docs
      WHERE list_contains(json_keys(doc), 'print_page') AND list_contains(json_keys(doc), 'print_section'))
WHERE raw_page IS NOT NULL
GROUP BY raw_page""")

KEYWORD_COUNTS_BY_KIND = _with(KEYWORDS, """
SELECT name AS kind, count(*) AS keywords, count(DISTINCT fact_id) AS articles, count(DISTINCT value) AS distinct_values
FROM keywords GROUP BY name""")

STANDARDIZE_DESK_LABELS = _with(DOCS + """,
seeds AS (
  SELECT 'type_of_material' AS field, article_type_id AS id, article_type AS name FROM article_types
  UNION ALL SELECT 'news_desk', news_desk_id, news_desk FROM news_desks
  UNION ALL SELECT 'section_name', section_name_id, section_name FROM section_names
),
labels AS (
  SELECT DISTINCT f.field, json_extract_string(doc, '$.' || f.field) AS raw_label
  FROM docs, (VALUES ('type_of_material'), ('news_desk'), ('section_name')) AS f(field)
)""", """
SELECT field, raw_label, id AS dimension_id, name AS dimension_name, CAST(distance AS INTEGER) AS distance FROM (
  SELECT l.field, l.raw_label, s.id, s.name, levenshtein(l.raw_label, s.name) AS distance,
    row_number() OVER (PARTITION BY l.field, l.raw_label ORDER BY levenshtein(l.raw_label, s.name), s.id) AS rn
  FROM labels l JOIN seeds s USING (field)
  WHERE l.raw_label IS NOT NULL AND l.raw_label NOT IN ('', 'None')
) WHERE rn = 1""")

UNMATCHED_DIMENSION_VALUES = _with(DOCS + """,
seeds AS (
  SELECT 'type_of_material' AS field, article_type AS name FROM article_types
  UNION ALL SELECT 'news_desk', news_desk FROM news_desks
  UNION ALL SELECT 'section_name', section_name FROM section_names
),
labels AS (
  SELECT f.field, json_extract_string(doc, '$.' || f.field) AS raw_label
  FROM docs, (VALUES ('type_of_material'), ('news_desk'), ('section_name')) AS f(field)
)""", """
SELECT field, raw_label, count(*) AS documents FROM labels l
WHERE raw_label IS NOT NULL AND raw_label NOT IN ('', 'None')
  AND NOT EXISTS (SELECT 1 FROM seeds s WHERE s.field = l.field AND s.name = l.raw_label)
GROUP BY field, raw_label""")

READ_SCORE_EXPORTS = _with(SCORES, "SELECT article_id, headline_score, exports FROM scores")

OVERALL_SENTIMENT = _with(SCORED, """
SELECT count(*) AS facts, count(headline_sentiment_score) AS scored_facts, avg(headline_sentiment_score) AS mean_score FROM scored""")

SENTIMENT_BY_YEAR = _with(SCORED, """
SELECT CAST(year(publication_date) AS INTEGER) AS publication_year, count(*) AS facts,
  count(headline_sentiment_score) AS scored_facts, avg(headline_sentiment_score) AS mean_score
FROM scored GROUP BY 1""")

SENTIMENT_BY_STATE = _with(STATES + "," + SCORES + """,
fact_scores AS (SELECT a.fact_id, s.headline_score FROM articles a LEFT JOIN scores s USING (article_id))""", """
SELECT m.state, count(*) AS mentions, avg(f.headline_score) AS mean_score
FROM mentions m JOIN fact_scores f USING (fact_id) GROUP BY m.state""")

COUNT_REGIONS = _with(STATES, "SELECT count(DISTINCT state) AS regions FROM mentions")

SENTIMENT_BY_DESK = _with(SCORED + "," + KEYWORDS_PART + "," + OTHERS_PART + "," + STATES_PART, """
SELECT d.news_desk, count(*) AS mention_rows, avg(s.headline_sentiment_score) AS mean_score
FROM mentions m JOIN scored s USING (fact_id) JOIN news_desks d ON d.news_desk_id = s.news_desk_id
GROUP BY d.news_desk HAVING count(*) >= 25""")

MOST_MENTIONED_PEOPLE = _with(PEOPLE, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, full_name) AS INTEGER) AS rank, full_name, n AS article_count
FROM (SELECT full_name, count(*) AS n FROM person_rows GROUP BY full_name)
QUALIFY rank <= 10""")

SEARCH_FILTER_HITS = _with(ARTICLES + """,
states AS (SELECT DISTINCT upper(region_name) AS state FROM regions WHERE region_name NOT IN ('Puerto Rico', 'District of Columbia')),
locs AS (
  SELECT article_id, doc, upper(trim(json_extract_string(doc, '$.keywords[' || k || '].value'))) AS state
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.keywords'), 0) AS BIGINT))) AS k FROM articles)
  WHERE json_extract_string(doc, '$.keywords[' || k || '].name') = 'glocations'
    AND json_extract_string(doc, '$.source') = 'The Morning Ledger'
    AND TRY_CAST(substr(json_extract_string(doc, '$.pub_date'), 1, 10) AS DATE) >= DATE '2000-01-01'
    AND regexp_matches(substr(json_extract_string(doc, '$.pub_date'), 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
)""", """
SELECT DISTINCT l.state, l.article_id,
  CAST(coalesce(try_strptime(json_extract_string(doc, '$.pub_date'), '%Y-%m-%dT%H:%M:%S%z'),
           CASE WHEN regexp_matches(json_extract_string(doc, '$.pub_date'), '^\\d{4}-\\d{2}-\\d{2}$')
                THEN CAST(TRY_CAST(json_extract_string(doc, '$.pub_date') AS DATE) AS TIMESTAMPTZ) END) AS TIMESTAMPTZ) AS pub_ts
FROM locs l JOIN states s USING (state)""")

SENTIMENT_BY_SECTION = _with(SCORED, """
SELECT s.section_name, count(*) AS facts, count(f.headline_sentiment_score) AS scored_facts,
  avg(f.headline_sentiment_score) AS mean_score
FROM scored f JOIN section_names s ON s.section_name_id = f.section_name_id
GROUP BY s.section_name_id, s.section_name""")

REFETCH_REVISIONS = _with(DOCS + """,
vals AS (
  SELECT DISTINCT article_id, fetched_at, page_id, position, f.field,
    CASE f.field WHEN 'headline' THEN json_extract_string(doc, '$.headline.main')
                 ELSE json_extract_string(doc, '$.' || f.field) END AS value
  FROM docs, (VALUES ('word_count'), ('headline'), ('news_desk'), ('section_name'), ('type_of_material')) AS f(field)
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY article_id, field ORDER BY fetched_at, page_id, position) AS r_first,
    row_number() OVER (PARTITION BY article_id, field ORDER BY fetched_at DESC, page_id DESC, position DESC) AS r_last
  FROM vals
)""", """
SELECT article_id, field,
  first(value) FILTER (WHERE r_first = 1) AS first_value,
  first(value) FILTER (WHERE r_last = 1) AS latest_value,
  count(*) AS copies,
  count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS variants
FROM ranked GROUP BY article_id, field
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1""")


def _title(col: str) -> str:
    """DuckDB expression: title case of ``col`` (each run of letters capitalised), null for null."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE coalesce(list_aggregate(list_transform(range(1, length({col}) + 1), lambda i: "
        f"CASE WHEN regexp_matches(substr({col}, i, 1), '\\p{{L}}') "
        f"AND (i = 1 OR NOT regexp_matches(substr({col}, i - 1, 1), '\\p{{L}}')) "
        f"THEN upper(substr({col}, i, 1)) ELSE lower(substr({col}, i, 1)) END), 'string_agg', ''), '') END"
    )


FACT_SCORES_PART = """
fact_scores AS (SELECT a.fact_id, s.headline_score FROM articles a LEFT JOIN scores s USING (article_id))"""

DESK_MEANS_PART = """
desk_means AS (
  SELECT d.news_desk, avg(s.headline_sentiment_score) AS mean_score
  FROM mentions m JOIN scored s USING (fact_id) JOIN news_desks d ON d.news_desk_id = s.news_desk_id
  GROUP BY d.news_desk HAVING count(*) >= 25
)"""

HITS_PART = """
states AS (SELECT DISTINCT upper(region_name) AS state FROM regions WHERE region_name NOT IN ('Puerto Rico', 'District of Columbia')),
locs AS (
  SELECT article_id, doc, upper(trim(json_extract_string(doc, '$.keywords[' || k || '].value'))) AS state
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.keywords'), 0) AS BIGINT))) AS k FROM articles)
  WHERE json_extract_string(doc, '$.keywords[' || k || '].name') = 'glocations'
    AND json_extract_string(doc, '$.source') = 'The Morning Ledger'
    AND TRY_CAST(substr(json_extract_string(doc, '$.pub_date'), 1, 10) AS DATE) >= DATE '2000-01-01'
    AND regexp_matches(substr(json_extract_string(doc, '$.pub_date'), 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
),
hits AS (
  SELECT DISTINCT l.state, l.article_id,
    CAST(coalesce(try_strptime(json_extract_string(doc, '$.pub_date'), '%Y-%m-%dT%H:%M:%S%z'),
             CASE WHEN regexp_matches(json_extract_string(doc, '$.pub_date'), '^\\d{4}-\\d{2}-\\d{2}$')
                  THEN CAST(TRY_CAST(json_extract_string(doc, '$.pub_date') AS DATE) AS TIMESTAMPTZ) END) AS TIMESTAMPTZ) AS pub_ts
  FROM locs l JOIN states s USING (state)
)"""

PARTS_OF = """
  upper(split_part({v}, ',', 1)) AS last_name,
  list_filter(string_split_regex(trim(regexp_replace(upper(CASE WHEN contains({v}, ',') THEN regexp_extract({v}, '[^,]*$') ELSE {v} END), '[^A-Z ]', '', 'g')), ' +'), lambda x: x <> '') AS toks"""

CHILD_TABLES_PART = """
author_rows AS (
  SELECT CAST(fact_id * 1000 + row_number() OVER (PARTITION BY fact_id ORDER BY TRY_CAST(json_extract_string(doc, '$.byline.person[' || p || '].rank') AS INTEGER) NULLS LAST, p) AS DECIMAL(22,0)) / 1000 AS table_id
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.byline.person'), 0) AS BIGINT))) AS p FROM articles)
),
people_rows AS (
  SELECT CAST(fact_id * 1000 + row_number() OVER (PARTITION BY fact_id ORDER BY rank NULLS LAST, kpos) AS DECIMAL(22,0)) / 1000 AS table_id
  FROM keywords WHERE name = 'persons'
)"""

LOCATION_NAME_MATCHES = _with(OTHERS + """,
vals AS (SELECT subject AS stored_value, count(*) AS mentions FROM others WHERE subject_id = 3 GROUP BY subject)""", f"""
SELECT v.stored_value, {_title('v.stored_value')} AS title_cased, r.region_name, v.mentions
FROM vals v LEFT JOIN regions r ON r.region_name = {_title('v.stored_value')}""")

NEWEST_ARTICLES_PREVIEW = _with(FACTS, """
SELECT CAST(row_number() OVER (ORDER BY f.publication_date DESC, f.fact_id DESC) AS INTEGER) AS rank, f.fact_id,
  f.publication_date, json_extract_string(a.doc, '$.headline.main') AS headline, d.news_desk
FROM facts f JOIN articles a USING (fact_id) LEFT JOIN news_desks d ON d.news_desk_id = f.news_desk_id
WHERE f.publication_date IS NOT NULL
QUALIFY rank <= 20""")

EXTREME_DESKS = _with(SCORED + "," + KEYWORDS_PART + "," + OTHERS_PART + "," + STATES_PART + "," + DESK_MEANS_PART, """
SELECT * FROM (
  SELECT 'positive' AS direction, CAST(row_number() OVER (ORDER BY mean_score DESC, news_desk) AS INTEGER) AS rank, news_desk, mean_score
  FROM desk_means WHERE mean_score IS NOT NULL
) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'negative' AS direction, CAST(row_number() OVER (ORDER BY mean_score, news_desk) AS INTEGER) AS rank, news_desk, mean_score
  FROM desk_means WHERE mean_score IS NOT NULL
) WHERE rank <= 5""")

SENTIMENT_BY_TOP_PEOPLE = _with(PEOPLE + "," + SCORES + "," + FACT_SCORES_PART + """,
top AS (SELECT full_name, count(*) AS n FROM person_rows GROUP BY full_name ORDER BY n DESC, full_name LIMIT 10),
means AS (
  SELECT p.full_name, t.n AS article_count, avg(f.headline_score) AS mean_score
  FROM person_rows p JOIN top t USING (full_name) JOIN fact_scores f USING (fact_id)
  GROUP BY p.full_name, t.n
)""", """
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, full_name) AS INTEGER) AS rank, full_name, article_count, mean_score
FROM means""")

STATE_MAP_DATA = _with(STATES + "," + SCORES + "," + FACT_SCORES_PART, """
SELECT m.state, count(*) AS mentions, avg(f.headline_score) AS mean_score, r.postal_code, r.region_fips, r.division, r.land_area_km2
FROM mentions m JOIN fact_scores f USING (fact_id) JOIN regions r ON r.region_name = m.state
WHERE m.state NOT IN ('Puerto Rico', 'Alaska', 'Hawaii')
GROUP BY m.state, r.postal_code, r.region_fips, r.division, r.land_area_km2""")

PARSE_PERSON_NAMES = _with(DOCS + """,
vals AS (
  SELECT DISTINCT json_extract_string(doc, '$.keywords[' || k || '].value') AS raw_value
  FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(doc, '$.keywords'), 0) AS BIGINT))) AS k FROM docs)
  WHERE json_extract_string(doc, '$.keywords[' || k || '].name') = 'persons'
),
parsed AS (SELECT raw_value, """ + PARTS_OF.format(v="raw_value") + """ FROM vals WHERE raw_value IS NOT NULL),
parts AS (
  SELECT *, CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[len(toks)] END AS qualifier,
    CASE WHEN len(toks) > 0 AND toks[len(toks)] IN ('JR', 'SR', 'II', 'III', 'IV', 'V') THEN toks[1:len(toks) - 1] ELSE toks END AS names
  FROM parsed
)""", """
SELECT raw_value, names[1] AS first_name, CASE WHEN len(names) >= 2 THEN names[len(names)] END AS middle, last_name, qualifier
FROM parts""")

PAGINATE_SEARCH_RESULTS = _with(ARTICLES + "," + HITS_PART, """
SELECT state, CAST((rn - 1) // 10 AS INTEGER) AS page, CAST((rn - 1) % 10 AS INTEGER) AS position, article_id
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY pub_ts DESC, article_id) AS rn FROM hits WHERE pub_ts IS NOT NULL)
WHERE rn <= 100""")

MERGE_HEADLINE_SCORES = _with(ARTICLES + "," + SCORES, """
SELECT a.fact_id, s.headline_score AS headline_sentiment_score FROM articles a LEFT JOIN scores s USING (article_id)""")

UNSCORED_FACTS_AUDIT = _with(ARTICLES + "," + SCORES, """
SELECT a.fact_id, a.article_id FROM articles a LEFT JOIN scores s USING (article_id) WHERE s.headline_score IS NULL""")

STREAM_FETCH_ERRORS_BY_HOUR = _with(FETCHES, """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMPTZ) AS window_start, count(*) AS fetches,
  count(*) FILTER (WHERE http_status = 429) AS rate_limited, count(*) FILTER (WHERE reason = 'invalid_json') AS invalid_json,
  count(DISTINCT (crawl_id, query_state, page_number)) AS distinct_pages
FROM fetches GROUP BY 1""")

INCREMENTAL_INGEST = _with(DOCS + """,
stored AS (SELECT article_id, min(crawl_id) AS crawl_id FROM docs GROUP BY article_id),
firsts AS (
  SELECT * FROM (
    SELECT d.article_id, d.crawl_id, d.fetched_at, d.page_id, d.position,
      row_number() OVER (PARTITION BY d.article_id ORDER BY d.fetched_at, d.page_id, d.position) AS rn
    FROM docs d JOIN stored s ON s.article_id = d.article_id AND s.crawl_id = d.crawl_id
  ) WHERE rn = 1
)""", """
SELECT article_id, 999 + row_number() OVER (ORDER BY crawl_id, fetched_at, page_id, position) AS fact_id, crawl_id FROM firsts""")

LOAD_DIMENSION_SEEDS = """
SELECT DISTINCT 'article_type' AS dimension, CAST(article_type_id AS INTEGER) AS id, article_type AS name FROM article_types
UNION ALL SELECT DISTINCT 'news_desk', CAST(news_desk_id AS INTEGER), news_desk FROM news_desks
UNION ALL SELECT DISTINCT 'section_name', CAST(section_name_id AS INTEGER), section_name FROM section_names
UNION ALL SELECT * FROM (VALUES ('subject', 1, 'persons'), ('subject', 2, 'organizations'), ('subject', 3, 'glocations'), ('subject', 4, 'subject'))
"""

INGEST_SEARCH_PAGES = _with(OTHERS + "," + CHILD_TABLES_PART, """
SELECT 'article_ids' AS table_name, count(*) AS rows, count(DISTINCT fact_id) AS distinct_keys FROM articles
UNION ALL SELECT 'facts', count(*), count(DISTINCT fact_id) FROM articles
UNION ALL SELECT 'authors', count(*), count(DISTINCT table_id) FROM author_rows
UNION ALL SELECT 'subject_people', count(*), count(DISTINCT table_id) FROM people_rows
UNION ALL SELECT 'subject_others', count(*), count(DISTINCT table_id) FROM others""")

QUALITY_GATE = _with(OTHERS + "," + CHILD_TABLES_PART, """
SELECT 'facts' AS table_name, 'fact_id' AS key_column, count(*) AS rows, count(DISTINCT fact_id) AS distinct_keys,
  count(*) = count(DISTINCT fact_id) AS passed FROM articles
UNION ALL SELECT 'authors', 'table_id', count(*), count(DISTINCT table_id), count(*) = count(DISTINCT table_id) FROM author_rows
UNION ALL SELECT 'subject_people', 'table_id', count(*), count(DISTINCT table_id), count(*) = count(DISTINCT table_id) FROM people_rows
UNION ALL SELECT 'subject_others', 'table_id', count(*), count(DISTINCT table_id), count(*) = count(DISTINCT table_id) FROM others
UNION ALL SELECT 'article_ids', 'fact_id', count(*), count(DISTINCT fact_id), count(*) = count(DISTINCT fact_id) FROM articles
UNION ALL SELECT 'article_ids', 'article_id', count(*), count(DISTINCT article_id), count(*) = count(DISTINCT article_id) FROM articles""")


# Tokens: lower case, ASCII punctuation removed, split on Unicode white space ([\t-\r], U+0085 and separators).
TOKENS = r"""
lines AS (SELECT DISTINCT line_no, headline_text FROM headline_corpus),
toks AS (
  SELECT line_no, CASE WHEN headline_text IS NULL THEN NULL ELSE
    list_filter(string_split_regex(regexp_replace(lower(headline_text), '[!-/:-@\[-`{-~]', '', 'g'), '[\t-\r\x{85}\p{Z}]+'), lambda x: x <> '') END AS tokens
  FROM lines
)"""

VOCABULARY = TOKENS + """,
counts AS (SELECT t AS token, count(*) AS occurrences FROM (SELECT unnest(tokens) AS t FROM toks) GROUP BY t),
ranked AS (
  SELECT token, CAST(row_number() OVER (ORDER BY occurrences DESC, token) + 1 AS INTEGER) AS token_id, occurrences FROM counts
),
vocab AS (
  SELECT '' AS token, 0 AS token_id, CAST(NULL AS BIGINT) AS occurrences
  UNION ALL SELECT '[UNK]', 1, NULL
  UNION ALL SELECT * FROM ranked WHERE token_id <= 4999
)"""

TOKENIZE_HEADLINES = _with(TOKENS, "SELECT line_no, tokens FROM toks")

BUILD_VOCABULARY = _with(VOCABULARY, "SELECT token, token_id, occurrences FROM vocab")

ENCODE_SEQUENCES = _with(VOCABULARY + """,
positions AS (
  SELECT line_no, tokens, unnest(range(1, least(len(tokens), 10) + 1)) AS i FROM toks WHERE tokens IS NOT NULL
),
encoded AS (
  SELECT p.line_no, list(coalesce(v.token_id, 1) ORDER BY p.i) AS ids
  FROM positions p LEFT JOIN vocab v ON v.token = p.tokens[p.i] AND v.token_id >= 2
  GROUP BY p.line_no
)""", """
SELECT t.line_no, CASE WHEN t.tokens IS NULL THEN NULL ELSE
  list_concat(coalesce(e.ids, []), list_transform(range(10 - coalesce(len(e.ids), 0)), lambda x: 0)) END AS ids
FROM toks t LEFT JOIN encoded e USING (line_no)""")


def _schema_checks() -> str:
    """One SELECT per declared column: nulls and violations (nulls where required, over-long text)."""
    sources = {
        "article_ids": "articles",
        "facts": "facts",
        "authors": "authors_t",
        "subject_people": "people_t",
        "subject_others": "others",
    }
    parts = []
    for table, columns in SCHEMAS.items():
        for col, _, required, max_len in columns:
            nulls = f"count(*) FILTER (WHERE {col} IS NULL)"
            violations = nulls if required else "0"
            if max_len:
                violations += f" + count(*) FILTER (WHERE length({col}) > {max_len})"
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, {nulls} AS nulls, "
                f"CAST({violations} AS BIGINT) AS violations FROM {sources[table]}"
            )
    return "\nUNION ALL ".join(parts)


DISTINCTIVE_SUBJECTS_BY_STATE = _with(STATES, """,
s AS (SELECT DISTINCT fact_id, state FROM mentions),
t AS (SELECT DISTINCT fact_id, subject FROM others WHERE subject_id = 4 AND subject IS NOT NULL),
together AS (
  SELECT state, subject, count(*) AS articles, (SELECT count(*) FROM articles) AS total,
    (SELECT count(*) FROM s AS x WHERE x.state = s.state) AS of_state,
    (SELECT count(*) FROM t AS x WHERE x.subject = t.subject) AS of_subject
  FROM s JOIN t USING (fact_id) GROUP BY state, subject
)
SELECT state, CAST(rank AS INTEGER) AS rank, subject, articles, of_state * of_subject / total AS expected_articles FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY articles * total - of_state * of_subject DESC, subject) AS rank FROM together
) WHERE rank <= 10""")

DESK_LABEL_VARIANTS = _with(DOCS + ", articles AS (SELECT *, page_id * 1000 + position AS fact_id FROM docs)," + LABELS_PART, """,
counted AS (SELECT field, raw_label, count(*) AS n FROM labelled GROUP BY field, raw_label),
matched AS (SELECT * FROM nearest JOIN counted USING (field, raw_label))
SELECT s.field, s.id AS dimension_id, s.name AS dimension_name,
  CAST(coalesce(sum(n) FILTER (distance = 0), 0) AS BIGINT) AS exact_documents,
  coalesce(list(raw_label ORDER BY n DESC, raw_label) FILTER (distance > 0), []) AS variants,
  coalesce(list(n ORDER BY n DESC, raw_label) FILTER (distance > 0), []) AS variant_documents,
  coalesce(list(distance ORDER BY n DESC, raw_label) FILTER (distance > 0), []) AS distances
FROM seeds s LEFT JOIN matched m ON m.field = s.field AND m.dimension_id = s.id
GROUP BY s.field, s.id, s.name""")

MERGE_SCORE_RUNS = _with(ARTICLES, """,
usable AS (
  SELECT DISTINCT score_row, run_id, scored_at, article_id, TRY_CAST(trim(score) AS DOUBLE) AS s FROM score_runs
  WHERE isfinite(TRY_CAST(trim(score) AS DOUBLE)) AND TRY_CAST(trim(score) AS DOUBLE) BETWEEN 0 AND 1
),
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY scored_at DESC, score_row DESC) AS rn FROM usable) WHERE rn = 1
)
SELECT a.fact_id, s AS headline_sentiment_score, run_id, scored_at FROM articles a LEFT JOIN newest USING (article_id)""")

PUBLISH_FLAT_ARTICLES = _with(
    SCORED + "," + KEYWORDS_PART + "," + OTHERS_PART + "," + STATES_PART + "," + PEOPLE_TABLE_PART + "," + AUTHORS_PART, """
SELECT f.fact_id, json_extract_string(a.doc, '$.headline.main') AS headline, publication_date, word_count,
  (SELECT article_type FROM article_types d WHERE d.article_type_id = f.article_type_id) AS article_type,
  (SELECT news_desk FROM news_desks d WHERE d.news_desk_id = f.news_desk_id) AS news_desk,
  (SELECT section_name FROM section_names d WHERE d.section_name_id = f.section_name_id) AS section_name,
  headline_sentiment_score,
  coalesce((SELECT list(concat_ws(' ', first_name, middle, last_name, qualifier) ORDER BY table_id) FROM authors_t x WHERE x.fact_id = f.fact_id), []) AS authors,
  coalesce((SELECT list(concat_ws(' ', first_name, middle, last_name, qualifier) ORDER BY table_id) FROM people_t x WHERE x.fact_id = f.fact_id), []) AS people,
  coalesce((SELECT list(DISTINCT state ORDER BY state) FROM mentions x WHERE x.fact_id = f.fact_id), []) AS states
FROM scored f JOIN articles a USING (fact_id)""")

AUTHOR_PROFILES = _with(SCORED + "," + AUTHORS_PART, """,
listed AS (
  SELECT s.*, full_name FROM scored s
  JOIN (SELECT DISTINCT fact_id, concat_ws(' ', first_name, middle, last_name, qualifier) AS full_name FROM authors_t) USING (fact_id)
),
desks AS (
  SELECT full_name, news_desk_id, row_number() OVER (PARTITION BY full_name ORDER BY count(*) DESC, news_desk_id) AS place
  FROM listed WHERE news_desk_id IS NOT NULL GROUP BY full_name, news_desk_id
)
SELECT full_name, count(*) AS articles, min(publication_date) AS first_published, max(publication_date) AS last_published,
  (SELECT d.news_desk FROM desks JOIN news_desks d USING (news_desk_id) WHERE place = 1 AND desks.full_name = listed.full_name) AS main_desk,
  count(headline_sentiment_score) AS scored_articles, avg(headline_sentiment_score) AS mean_score
FROM listed GROUP BY full_name""")

STATE_SENTIMENT_TRENDS = _with(SCORED + "," + KEYWORDS_PART + "," + OTHERS_PART + "," + STATES_PART, """,
points AS (
  SELECT state, year(publication_date) AS x, headline_sentiment_score AS y
  FROM (SELECT DISTINCT fact_id, state FROM mentions) JOIN scored USING (fact_id)
  WHERE publication_date IS NOT NULL AND headline_sentiment_score IS NOT NULL
),
means AS (SELECT state, avg(x) AS mx, avg(y) AS my FROM points GROUP BY state),
spreads AS (SELECT state, mx, my, sum((x - mx) ** 2) AS sxx, sum((x - mx) * (y - my)) AS sxy FROM points JOIN means USING (state) GROUP BY state, mx, my),
fits AS (
  SELECT state, count(*) AS articles, CAST(min(x) AS INTEGER) AS first_year, CAST(max(x) AS INTEGER) AS last_year,
    CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
    CASE WHEN sxx > 0 AND count(*) > 2 THEN sqrt(sum((y - my - sxy / sxx * (x - mx)) ** 2) / (count(*) - 2) / sxx) END AS error
  FROM points JOIN spreads USING (state) GROUP BY state, sxx, sxy
)
SELECT state, articles, first_year, last_year, CASE WHEN abs(slope) < 1e-9 THEN 0 ELSE slope END AS slope_per_year,
  CASE WHEN error < 1e-9 THEN 0 ELSE error END AS standard_error FROM fits""")

ENFORCE_SCHEMA = _with(
    FACTS + "," + KEYWORDS_PART + "," + OTHERS_PART + "," + PEOPLE_TABLE_PART + "," + AUTHORS_PART, _schema_checks()
)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "read_search_pages": READ_SEARCH_PAGES,
        "reject_bad_pages": REJECT_BAD_PAGES,
        "crawl_coverage_by_state": CRAWL_COVERAGE_BY_STATE,
        "article_state_overlap": ARTICLE_STATE_OVERLAP,
        "read_score_exports": READ_SCORE_EXPORTS,
        "overall_sentiment": OVERALL_SENTIMENT,
        "sentiment_by_year": SENTIMENT_BY_YEAR,
        "sentiment_by_state": SENTIMENT_BY_STATE,
        "count_regions": COUNT_REGIONS,
        "sentiment_by_desk": SENTIMENT_BY_DESK,
        "most_mentioned_people": MOST_MENTIONED_PEOPLE,
        "search_filter_hits": SEARCH_FILTER_HITS,
        "sentiment_by_section": SENTIMENT_BY_SECTION,
        "refetch_revisions": REFETCH_REVISIONS,
        "location_name_matches": LOCATION_NAME_MATCHES,
        "newest_articles_preview": NEWEST_ARTICLES_PREVIEW,
        "extreme_desks": EXTREME_DESKS,
        "sentiment_by_top_people": SENTIMENT_BY_TOP_PEOPLE,
        "state_map_data": STATE_MAP_DATA,
        "paginate_search_results": PAGINATE_SEARCH_RESULTS,
        "merge_headline_scores": MERGE_HEADLINE_SCORES,
        "stream_merge_scores": MERGE_HEADLINE_SCORES,
        "unscored_facts_audit": UNSCORED_FACTS_AUDIT,
        "stream_fetch_errors_by_hour": STREAM_FETCH_ERRORS_BY_HOUR,
        "tokenize_headlines": TOKENIZE_HEADLINES,
        "build_vocabulary": BUILD_VOCABULARY,
        "encode_sequences": ENCODE_SEQUENCES,
        "distinctive_subjects_by_state": DISTINCTIVE_SUBJECTS_BY_STATE,
        "merge_score_runs": MERGE_SCORE_RUNS,
        "publish_flat_articles": PUBLISH_FLAT_ARTICLES,
        "author_profiles": AUTHOR_PROFILES,
        "state_sentiment_trends": STATE_SENTIMENT_TRENDS,
    }
